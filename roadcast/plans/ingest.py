"""Ingest jobs: topic records to readings, rejects and minute statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.config import DEFAULT, RoadConfig
from roadcast.operators import readings as rd
from roadcast.operators import stats as st
from roadcast.sources import stats_table
from roadcast.sources.tables import RoadTables
from roadcast.sources.workspace import fresh_dir, written


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.parse_readings(RoadTables(spark, data_dir).speed_messages)


def minute_stats(spark: SparkSession, data_dir: str, cfg: RoadConfig = DEFAULT) -> DataFrame:
    """Minute statistics computed from the whole topic (copies removed)."""
    valid = rd.valid_readings(RoadTables(spark, data_dir).speed_messages)
    return st.bucket_stats(valid, cfg.bucket_seconds, deduplicate=True)


def parse_speed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings, one per distinct topic record with a valid payload.

    Invalid records are set aside by ``message_rejects`` with their reason.
    """
    return readings(spark, data_dir)


def message_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine table of the records that yield no reading, with the reason."""
    rejects = rd.reject_records(RoadTables(spark, data_dir).speed_messages)
    out_dir = out_dir or fresh_dir(spark, "message_rejects")
    rejects.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def message_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each topic record once, with the number of delivered copies, as a table."""
    records = rd.deduplicate_records(RoadTables(spark, data_dir).speed_messages)
    out_dir = out_dir or fresh_dir(spark, "message_dedup")
    records.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def publish_speed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings re-published as keyless canonical JSON messages in a text folder.

    The folder holds one JSON message per line, which a file stream or a topic
    producer can pick up; the returned frame carries each message with the
    record it came from.
    """
    messages = written(rd.encode_readings(readings(spark, data_dir)), "encoded-readings")
    out_dir = out_dir or fresh_dir(spark, "published_messages")
    messages.select("value").write.mode("overwrite").text(out_dir)
    return messages


def minute_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed sum and vehicle count per monitor and minute; non-positive sums dropped."""
    return minute_stats(spark, data_dir)


def hourly_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistic with one-hour buckets, filtered on the hour's own sum."""
    return minute_stats(spark, data_dir, DEFAULT.with_(bucket_seconds=3600))


def minute_congestion_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed class and clear-or-congested verdict of every monitor minute."""
    return st.congestion_levels(minute_stats(spark, data_dir))


def batch_backfill_stats(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild minute statistics from the whole topic and replace the affected days.

    The topic is read with its explicit schema, invalid records go to a
    quarantine table beside the stats table, and the stats are written
    partitioned by day with dynamic partition overwrite, so days absent from
    the input stay as they were and a rerun leaves the same table. The table
    folder is a backfill table, kept apart from any streaming output folder.
    """
    table_dir = table_dir or fresh_dir(spark, "stats_backfill")
    messages = RoadTables(spark, data_dir).speed_messages
    rd.reject_records(messages).write.mode("overwrite").parquet(table_dir + "_rejects")
    stats = st.bucket_stats(rd.valid_readings(messages), DEFAULT.bucket_seconds, deduplicate=True)
    stats_table.replace_days(stats, table_dir)
    return stats_table.read(spark, table_dir)


def stats_upsert_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge fresh minute stats over the stored stats; the fresh row wins.

    The merged table is written partitioned by day. Stored days are added once;
    after that only days that received fresh rows are rewritten, so a rerun
    gives the same table.
    """
    from roadcast.operators import store as so

    tables = RoadTables(spark, data_dir)
    stored = so.import_stats(tables.store_snapshot)
    fresh = written(minute_stats(spark, data_dir), "minute-stats")
    table_dir = table_dir or fresh_dir(spark, "stats_merged")
    stats_table.add_days(spark, stored.withColumn("source", F.lit("store")), table_dir)
    stats_table.upsert(spark, fresh, table_dir)
    return stats_table.read(spark, table_dir, with_source=True)
