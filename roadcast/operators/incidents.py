"""Traffic incidents: jams that spread over the network, and traffic unusually slow for the hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.operators.components import components
from roadcast.operators.quality import bucket_runs


def network_jams(episodes: DataFrame, topology: DataFrame) -> DataFrame:
    """Congestion episodes of neighbouring monitors that share a minute, joined into jams.

    Episodes are compared hour by hour: two that share a minute share its hour,
    so the join grows with the length of the episodes, not with its square. An
    episode is known by its start and monitor; the smallest of a jam is where
    the jam began.
    """
    episode = F.struct(F.col("start_ts").alias("start_ts"), F.col("monitor_id").alias("monitor_id"))
    named = episodes.withColumn("episode", episode)
    hours = F.sequence(F.date_trunc("hour", "start_ts"), F.date_trunc("hour", "end_ts"), F.expr("INTERVAL 1 HOUR"))
    hourly = named.select("episode", "monitor_id", "start_ts", "end_ts", F.explode(hours).alias("hour"))
    links = topology.select(F.col("target_id").alias("monitor_id"), F.col("monitor_id").alias("near_id")).where(
        "monitor_id <> near_id").distinct()
    near = hourly.select(F.col("episode").alias("near"), F.col("monitor_id").alias("near_id"), "hour",
                         F.col("start_ts").alias("near_start"), F.col("end_ts").alias("near_end"))
    touching = (hourly.join(links, "monitor_id").join(near, ["near_id", "hour"])
                .where("start_ts <= near_end AND near_start <= end_ts")
                .select(F.col("episode").alias("a"), F.col("near").alias("b")))
    jams = named.join(components(touching), F.col("episode") == F.col("node"), "left")
    return (jams.groupBy(F.coalesce("component", "episode").alias("first"))
            .agg(F.max("end_ts").alias("end_ts"), F.count_distinct("monitor_id").alias("n_monitors"),
                 F.count("*").alias("n_episodes"), F.sum("vehicles").alias("vehicles"))
            .select(F.col("first.monitor_id").alias("first_monitor"), "first.start_ts", "end_ts", "n_monitors",
                    "n_episodes", "vehicles"))


def unusual_slowdowns(stats: DataFrame, history: DataFrame, share: float = 0.5, min_buckets: int = 5,
                      bucket_seconds: int = 60) -> DataFrame:
    """Runs of at least ``min_buckets`` buckets slower than ``share`` of the monitor's typical speed at that hour.

    The typical speed is the mean over all vehicles of the history in that hour
    of day. A monitor and hour without history has none and is never slow.
    """
    typical = history.groupBy("monitor_id", F.hour("bucket_ts").alias("hour")).agg(
        (F.sum("speed_sum") / F.sum("vehicle_count")).alias("typical_speed"))
    slow = (stats.withColumn("hour", F.hour("bucket_ts")).join(typical, ["monitor_id", "hour"])
            .where(F.col("avg_speed") < F.col("typical_speed") * share))
    runs = bucket_runs(slow, {"speed_sum": F.sum, "vehicle_count": F.sum}, bucket_seconds)
    return (runs.where(F.col("n_minutes") >= min_buckets).withColumn("hour", F.hour("start_ts"))
            .join(typical, ["monitor_id", "hour"])
            .select("monitor_id", "start_ts", "end_ts", "n_minutes", F.col("vehicle_count").alias("vehicles"),
                    (F.col("speed_sum") / F.col("vehicle_count")).alias("mean_speed"), "typical_speed"))
