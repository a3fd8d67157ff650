"""The stats table on disk: parquet partitioned by day.

Batch writes replace whole days with dynamic partition overwrite, so a rerun
of a backfill or a merge leaves the same table and days outside the input are
untouched. Streaming writers use their own folder (see ``roadcast.streaming``),
because readers of a streaming sink folder only see the files in its log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast import schemas
from roadcast.operators.stats import STATS_COLUMNS, merge_stats
from roadcast.functions.timefmt import instant
from roadcast.sources.workspace import read_written

_WITH_SOURCE = T.StructType(schemas.STATS.fields + [T.StructField("source", T.StringType())])


def _writer(df: DataFrame):
    return (df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day"))


def replace_days(stats: DataFrame, table_dir: str) -> None:
    """Write stats, replacing exactly the days present in ``stats``.

    Rows are gathered by day; Spark splits large days over several tasks and
    joins small ones by their size in bytes, so files stay near one size.
    """
    _writer(stats.hint("rebalance", "day")).parquet(table_dir)


def add_days(spark: SparkSession, stats: DataFrame, table_dir: str) -> None:
    """Write the days of ``stats`` that the table does not hold yet and leave the others alone."""
    held = read_written(spark, _WITH_SOURCE, table_dir).select("day").distinct()
    replace_days(stats.join(held, "day", "left_anti").select(stats.columns).checkpoint(eager=True), table_dir)


def read(spark: SparkSession, table_dir: str, with_source: bool = False) -> DataFrame:
    schema = _WITH_SOURCE if with_source else schemas.STATS
    cols = STATS_COLUMNS + (["source"] if with_source else [])
    return spark.read.schema(schema).parquet(table_dir).select(*cols)


def read_window(spark: SparkSession, table_dir: str, monitors: DataFrame | None = None,
                start=None, end=None) -> DataFrame:
    """Stats of the chosen monitors in [start, end).

    The bounds also filter the ``day`` partition column, so only the days in
    range are listed and read; the monitors are applied as a semi-join.
    """
    stats = read(spark, table_dir)
    if start is not None:
        stats = stats.where((F.col("day") >= F.to_date(instant(start))) & (F.col("bucket_ts") >= instant(start)))
    if end is not None:
        stats = stats.where((F.col("day") <= F.to_date(instant(end))) & (F.col("bucket_ts") < instant(end)))
    if monitors is not None:
        stats = stats.join(monitors.select("monitor_id").distinct(), "monitor_id", "left_semi")
    return stats


def upsert(spark: SparkSession, fresh: DataFrame, table_dir: str) -> None:
    """Merge fresh stats into the table; the fresh row replaces the stored one.

    Only the days that receive fresh rows are read, merged and rewritten. The
    merged days are checkpointed to the shared checkpoint folder before the
    overwrite, so the write never reads the files it replaces.
    """
    current = read(spark, table_dir, with_source=True)
    days = fresh.select("day").distinct()
    touched = current.join(days, "day", "left_semi").select(*STATS_COLUMNS, "source")
    merged = merge_stats(touched, fresh).checkpoint(eager=True)
    replace_days(merged, table_dir)
