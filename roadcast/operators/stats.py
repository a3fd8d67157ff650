"""Per-monitor bucket statistics and the measures derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions.speed import mean_speed, speed_class, verdict
from roadcast.operators.readings import RECORD_KEY

STATS_COLUMNS = ["monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "avg_speed", "day"]


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the clock-aligned bucket [start, start + seconds) holding ts."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(int(seconds) * 1_000_000)))


def with_stats_columns(df: DataFrame) -> DataFrame:
    """Add avg_speed and day to (monitor_id, bucket_ts, speed_sum, vehicle_count)."""
    return df.select(
        "monitor_id", "bucket_ts",
        F.col("speed_sum").cast("long").alias("speed_sum"),
        F.col("vehicle_count").cast("long").alias("vehicle_count"),
        mean_speed(F.col("speed_sum"), F.col("vehicle_count")).alias("avg_speed"),
        F.to_date("bucket_ts").alias("day"),
    )


def bucket_stats(readings: DataFrame, bucket_seconds: int = 60, deduplicate: bool = True) -> DataFrame:
    """Speed sum and vehicle count per monitor and bucket, empty buckets dropped.

    A bucket is kept only when its speed **sum** is positive, so zero and
    negative readings still count in kept buckets. With ``deduplicate`` the
    input may hold replayed copies of a record. Copies agree in monitor and
    time, so the readings are sent once, to the task of their monitor and
    bucket, which removes the copies and adds up what is left. A bucket holds
    no more records than vehicles passed one monitor in that time, so even the
    busiest monitor is spread over all tasks.
    """
    bucketed = readings.select(*(RECORD_KEY if deduplicate else []), "monitor_id",
                               bucket_start(F.col("ts"), bucket_seconds).alias("bucket_ts"), "speed")
    if deduplicate:
        bucketed = bucketed.repartition("monitor_id", "bucket_ts").distinct()
    agg = (bucketed.groupBy("monitor_id", "bucket_ts")
           .agg(F.sum("speed").alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count")))
    return drop_empty_buckets(with_stats_columns(agg))


def drop_empty_buckets(stats: DataFrame) -> DataFrame:
    """Keep buckets whose speed sum is above zero; applied after the aggregate."""
    return stats.where(F.col("speed_sum") > 0)


def congestion_levels(stats: DataFrame, class_width: float = 10.0, num_classes: int = 7,
                      clear_above: int = 3) -> DataFrame:
    """Speed class and verdict of every stats row."""
    cls = speed_class(F.col("avg_speed"), class_width, num_classes)
    return stats.select("monitor_id", "bucket_ts", "avg_speed",
                        cls.alias("speed_class"),
                        verdict(cls, clear_above).alias("verdict"))


def merge_stats(base: DataFrame, fresh: DataFrame) -> DataFrame:
    """Union two stats tables; for a monitor and bucket in both, the fresh row wins.

    Values are replaced, never added. Adds ``source``: 'topic' for rows from
    ``fresh``, 'store' for rows kept from ``base``.
    """
    kept = base.join(fresh.select("monitor_id", "bucket_ts"), ["monitor_id", "bucket_ts"], "left_anti")
    kept_source = F.col("source") if "source" in base.columns else F.lit("store")
    return (fresh.select(*STATS_COLUMNS, F.lit("topic").alias("source"))
            .unionByName(kept.select(*STATS_COLUMNS, kept_source.alias("source"))))
