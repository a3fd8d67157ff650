"""Monitoring reports over readings, topic records and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import features as fe
from roadcast.operators import incidents
from roadcast.operators import quality as q
from roadcast.operators import readings as rd
from roadcast.operators import store as so
from roadcast.operators import topology as tp
from roadcast.plans import ingest
from roadcast.sources.tables import RoadTables
from roadcast.sources.workspace import written


def monitor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporting monitor with first and last reading, counts and mean speed."""
    return q.monitor_inventory(ingest.readings(spark, data_dir))


def nonstandard_monitor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor ids that are not six ASCII digits, with a normalised form."""
    return q.nonstandard_monitor_ids(ingest.readings(spark, data_dir))


def sensor_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and zero speed readings per monitor and day."""
    return q.sensor_fault_counts(ingest.readings(spark, data_dir))


def top_monitors_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten monitors with most readings per day."""
    return q.top_monitors_by_volume(ingest.readings(spark, data_dir), 10)


def daily_monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active minutes, vehicles, mean speed and congested minutes per monitor and day."""
    return q.daily_monitor_summary(ingest.minute_stats(spark, data_dir))


def daily_class_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per speed class per monitor and day."""
    return q.daily_class_minutes(ingest.minute_stats(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive congested minutes per monitor."""
    return q.congestion_episodes(ingest.minute_stats(spark, data_dir))


def network_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion episodes of neighbouring monitors joined into jams: where each began and how far it spread."""
    topology = tp.valid_topology(RoadTables(spark, data_dir).monitor_links)
    episodes = written(congestion_episodes(spark, data_dir), "congestion-episodes")
    return incidents.network_jams(episodes, topology)


def unusual_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a monitor's traffic was far slower than the stored days show for that hour."""
    history = so.import_stats(RoadTables(spark, data_dir).store_snapshot)
    return incidents.unusual_slowdowns(ingest.minute_stats(spark, data_dir), history)


def silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of ten or more minutes without any reading, per monitor."""
    return q.silent_gaps(ingest.readings(spark, data_dir), 10)


def monitor_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 85th-percentile speed per monitor and day."""
    return q.exact_percentiles(ingest.readings(spark, data_dir), {"p50": 50, "p85": 85})


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 85th-percentile speed per monitor and day."""
    return q.approx_percentiles(ingest.readings(spark, data_dir), {"p50": 0.5, "p85": 0.85})


def approx_distinct_monitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting monitors per hour."""
    return q.approx_distinct_monitors_hourly(ingest.readings(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors sending at least 5% of a day's readings, with their share."""
    return q.heavy_hitters(ingest.readings(spark, data_dir), 0.05)


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, records that arrived behind newer ones and by how much."""
    records = RoadTables(spark, data_dir).speed_messages.select(*rd.RECORD_KEY, "record_ts").distinct()
    return q.late_records(records)


def watermark_loss_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a stream would drop as too late under several watermark delays."""
    return q.watermark_loss(ingest.readings(spark, data_dir), (1, 5, 15, 60))


def sender_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered under two or more offsets with the same record time."""
    return q.sender_retries(rd.deduplicate_records(RoadTables(spark, data_dir).speed_messages))


def rush_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and volume per monitor by hour of day, weekdays and weekends apart."""
    return q.rush_hour_profile(so.import_stats(RoadTables(spark, data_dir).store_snapshot))


def lagged_neighbour_correlation(spark: SparkSession, data_dir: str, max_lag: int = 5) -> DataFrame:
    """Correlation of each target's speed with each neighbour's speed L minutes earlier."""
    tables = RoadTables(spark, data_dir)
    stats = so.import_stats(tables.store_snapshot)
    topology = tp.valid_topology(tables.monitor_links).persist()
    series = fe.neighbour_series(stats, topology)
    lagged = series.select("target_id", "position",
                           F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_minutes"),
                           "bucket_ts", F.col("avg_speed").alias("x"))
    lagged = lagged.select("target_id", "position", "lag_minutes", "x",
                           (F.col("bucket_ts") + fe.minutes(F.col("lag_minutes"))).alias("bucket_ts"))
    own = stats.select(F.col("monitor_id").alias("target_id"), "bucket_ts", F.col("avg_speed").alias("y"))
    pairs = lagged.join(own, ["target_id", "bucket_ts"])
    g = pairs.groupBy("target_id", "position", "lag_minutes").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.corr("x", "y").alias("_corr"),
        F.stddev_pop("x").alias("_sx"), F.stddev_pop("y").alias("_sy"))
    grid = topology.select("target_id", "position",
                           F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_minutes"))
    full = grid.join(g, ["target_id", "position", "lag_minutes"], "left")
    n_pairs = F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long")
    ok = (n_pairs >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return full.select("target_id", F.col("position").cast("int"), F.col("lag_minutes").cast("int"),
                       n_pairs.alias("n_pairs"), F.when(ok, F.col("_corr")).alias("corr"))
