"""Jobs over the speed store: import, export and validation of its layouts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import store as so
from roadcast.plans import ingest
from roadcast.sources.hashstore import FolderHashStore
from roadcast.sources.tables import RoadTables
from roadcast.sources.workspace import fresh_dir
from roadcast.functions.timefmt import instant

WINDOW_START = datetime(2026, 3, 7, 0, 0)
WINDOW_END = datetime(2026, 3, 8, 12, 0)


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.import_stats(RoadTables(spark, data_dir).store_snapshot)


def import_store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics entries of the store dump as one stats row per monitor and minute."""
    return store_stats(spark, data_dir)


def import_store_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier forecasts of the store dump: a speed class per target and minute."""
    return so.import_forecasts(RoadTables(spark, data_dir).store_snapshot)


def store_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump entries valid in no layout, named by the layout their form matches."""
    return so.reject_entries(RoadTables(spark, data_dir).store_snapshot)


def stats_for_monitors_window(spark: SparkSession, data_dir: str, start: datetime = WINDOW_START,
                              end: datetime = WINDOW_END) -> DataFrame:
    """Store stats of every monitor linked to any target, in [start, end)."""
    tables = RoadTables(spark, data_dir)
    monitors = tables.monitor_links.select("monitor_id").distinct()
    stats = store_stats(spark, data_dir).where(
        (F.col("bucket_ts") >= instant(start)) & (F.col("bucket_ts") < instant(end)))
    return stats.join(monitors, "monitor_id", "left_semi")


def export_stats_to_store(spark: SparkSession, data_dir: str, store: FolderHashStore | None = None) -> DataFrame:
    """Write minute stats into the hash store's statistics layout and read the store back."""
    entries = so.stats_entries(ingest.minute_stats(spark, data_dir))
    store = store or FolderHashStore(fresh_dir(spark, "hash_store"))
    store.write(entries)
    return store.read(spark)
