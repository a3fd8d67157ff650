"""Health and traffic reports over readings, records and minute statistics."""

from __future__ import annotations

from collections.abc import Callable

import sys
import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.speed import speed_class
from roadcast.operators.ordering import prefix_max_before, top_k
from roadcast.operators.readings import RECORD_KEY

MINUTES_PER_DAY = 1440


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII digit, built from the character database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def monitor_inventory(readings: DataFrame) -> DataFrame:
    return readings.groupBy("monitor_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_readings"),
        F.countDistinct(F.to_date("ts")).alias("n_days"),
        F.avg("speed").alias("mean_speed"))


def nonstandard_monitor_ids(readings: DataFrame, width: int = 6) -> DataFrame:
    """Ids that are not exactly ``width`` ASCII digits, with a normalised form."""
    counts = (readings.where(~F.col("monitor_id").rlike(f"^[0-9]{{{width}}}\\z"))
              .groupBy("monitor_id").agg(F.count(F.lit(1)).alias("n_readings")))
    digits_only = F.col("monitor_id").rlike(r"^\p{Nd}+\z")
    ascii_digits = F.translate("monitor_id", _DIGITS_FROM, _DIGITS_TO)
    normalised = F.when(digits_only & (F.length(ascii_digits) <= width), F.lpad(ascii_digits, width, "0"))
    return counts.select("monitor_id", "n_readings", digits_only.alias("digits_only"),
                         normalised.alias("normalised"))


def sensor_fault_counts(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("monitor_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_if(F.col("speed") < 0).alias("n_negative"),
                 F.count_if(F.col("speed") == 0).alias("n_zero"))
            .withColumn("negative_share", F.col("n_negative") / F.col("n_readings")))


def top_monitors_by_volume(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k monitors with most readings per day; ties by monitor_id ascending."""
    counts = readings.groupBy(F.to_date("ts").alias("day"), "monitor_id").agg(
        F.count(F.lit(1)).alias("n_readings"))
    day_total = counts.groupBy("day").agg(F.sum("n_readings").alias("_day_total"))
    top = top_k(counts, ["day"], [F.desc("n_readings"), F.asc("monitor_id")], k, salt_col="monitor_id")
    return (top.join(day_total, "day")
            .select("day", F.col("rank").cast("int"), "monitor_id", "n_readings",
                    (F.col("n_readings") / F.col("_day_total")).alias("share")))


def daily_monitor_summary(stats: DataFrame, class_width: float = 10.0, num_classes: int = 7,
                          clear_above: int = 3) -> DataFrame:
    cls = speed_class(F.col("avg_speed"), class_width, num_classes)
    return (stats.groupBy("monitor_id", "day")
            .agg(F.count(F.lit(1)).alias("active_minutes"),
                 F.sum("vehicle_count").alias("vehicles"),
                 F.sum("speed_sum").alias("_speed_total"),
                 F.count_if(cls <= clear_above).alias("congested_minutes"))
            .select("monitor_id", "day", "active_minutes", "vehicles",
                    (F.col("_speed_total") / F.col("vehicles")).alias("mean_speed"),
                    "congested_minutes",
                    (F.col("active_minutes") / F.lit(MINUTES_PER_DAY)).alias("uptime_share")))


def daily_class_minutes(stats: DataFrame, class_width: float = 10.0, num_classes: int = 7) -> DataFrame:
    cls = speed_class(F.col("avg_speed"), class_width, num_classes)
    counts = stats.groupBy("monitor_id", "day", cls.alias("speed_class")).agg(
        F.count(F.lit(1)).alias("minutes"))
    per_day = Window.partitionBy("monitor_id", "day")
    return counts.withColumn("share", F.col("minutes") / F.sum("minutes").over(per_day))


def bucket_runs(rows: DataFrame, measures: dict[str, Callable], bucket_seconds: int = 60) -> DataFrame:
    """Maximal runs of consecutive buckets per monitor: start_ts, end_ts, n_minutes and the measures.

    ``rows`` has one row per monitor and bucket; ``measures`` maps its columns
    to the aggregate that sums up a run (``F.sum``, ``F.min``). Runs are found
    inside each (monitor, day), so no window holds more than one day. Runs that
    touch midnight are then chained in a second, small window.
    """
    per_day = MINUTES_PER_DAY * 60 // bucket_seconds
    n = F.floor(F.unix_seconds("bucket_ts") / F.lit(bucket_seconds)).cast("long")
    numbered = rows.select("monitor_id", n.alias("_n"), F.floor(n / per_day).alias("_day"), *measures)
    summed = [total(name).alias(name) for name, total in measures.items()]
    w = Window.partitionBy("monitor_id", "_day").orderBy("_n")
    islands = (numbered.withColumn("_island", F.col("_n") - F.row_number().over(w))
               .groupBy("monitor_id", "_day", "_island")
               .agg(F.min("_n").alias("_first"), F.max("_n").alias("_last"), *summed))
    touches = (F.pmod(F.col("_first"), F.lit(per_day)) == 0) | (F.pmod(F.col("_last"), F.lit(per_day)) == per_day - 1)
    chain = Window.partitionBy("monitor_id").orderBy("_first")
    starts = F.coalesce(F.lag("_last").over(chain) != F.col("_first") - 1, F.lit(True))
    chained = (islands.where(touches).withColumn("_new", F.when(starts, 1).otherwise(0))
               .withColumn("_chain", F.sum("_new").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("monitor_id", "_chain")
               .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), *summed))
    cols = ["monitor_id", "_first", "_last", *measures]
    runs = islands.where(~touches).select(*cols).unionByName(chained.select(*cols))
    return runs.select("monitor_id",
                       F.timestamp_seconds(F.col("_first") * bucket_seconds).alias("start_ts"),
                       F.timestamp_seconds(F.col("_last") * bucket_seconds).alias("end_ts"),
                       (F.col("_last") - F.col("_first") + 1).alias("n_minutes"), *measures)


def congestion_episodes(stats: DataFrame, bucket_seconds: int = 60, class_width: float = 10.0,
                        num_classes: int = 7, clear_above: int = 3) -> DataFrame:
    """Maximal runs of consecutive congested buckets per monitor."""
    congested = stats.where(speed_class(F.col("avg_speed"), class_width, num_classes) <= clear_above)
    return bucket_runs(congested, {"vehicle_count": F.sum, "avg_speed": F.min}, bucket_seconds).withColumnsRenamed(
        {"vehicle_count": "vehicles", "avg_speed": "min_avg_speed"})


def silent_gaps(readings: DataFrame, min_silent: int = 10, bucket_seconds: int = 60) -> DataFrame:
    """Stretches of at least ``min_silent`` buckets without a reading, per monitor.

    Consecutive active buckets are paired inside each (monitor, day); the
    pair that spans days joins a day's first active bucket with the last
    active bucket of the monitor's previous active day, found in a window over
    one row per monitor and day. No window ever holds more than one day.
    """
    per_day = MINUTES_PER_DAY * 60 // bucket_seconds
    n = F.floor(F.unix_seconds("ts") / F.lit(bucket_seconds)).cast("long")
    active = readings.select("monitor_id", n.alias("_n")).distinct().withColumn("_day", F.floor(F.col("_n") / per_day))
    w = Window.partitionBy("monitor_id", "_day").orderBy("_n")
    within = active.select("monitor_id", F.lag("_n").over(w).alias("_prev"), "_n")
    days = active.groupBy("monitor_id", "_day").agg(F.min("_n").alias("_first"), F.max("_n").alias("_last"))
    dw = Window.partitionBy("monitor_id").orderBy("_day")
    across = days.select("monitor_id", F.lag("_last").over(dw).alias("_prev"), F.col("_first").alias("_n"))
    pairs = within.unionByName(across).where(F.col("_prev").isNotNull())
    silent = F.col("_n") - F.col("_prev") - 1
    return (pairs.where(silent >= min_silent)
            .select("monitor_id",
                    F.timestamp_seconds((F.col("_prev") + 1) * bucket_seconds).alias("gap_start"),
                    F.timestamp_seconds(F.col("_n") * bucket_seconds).alias("gap_end"),
                    silent.cast("long").alias("silent_minutes")))


def exact_percentiles(readings: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Exact percentiles of speed per monitor and day.

    For percent p, the smallest speed s with at least p% of the group's
    readings at or below s (integer arithmetic, no rounding). Readings are
    first counted per distinct speed, map-side, so a group's work is bounded
    by its number of distinct speeds, not by its readings.
    """
    per_speed = readings.groupBy("monitor_id", F.to_date("ts").alias("day"), "speed").agg(
        F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy("monitor_id", "day")
    running = group.orderBy("speed").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_speed.select("monitor_id", "day", "speed",
                           F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(group).alias("_n"))
    picks = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col("speed"))).alias(name)
             for name, p in percents.items()]
    return cum.groupBy("monitor_id", "day").agg(F.max("_n").alias("n_readings"), *picks)


def approx_percentiles(readings: DataFrame, percents: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of speed per monitor and day (rank error ~1/accuracy)."""
    names = list(percents)
    q = F.percentile_approx("speed", [percents[n] for n in names], accuracy)
    g = readings.groupBy("monitor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
    return g.select("monitor_id", "day", "n_readings",
                    *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_distinct_monitors_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (readings.groupBy(F.date_trunc("hour", "ts").alias("hour_ts"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.approx_count_distinct("monitor_id", rsd).alias("approx_monitors")))


def heavy_hitters(readings: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Monitors with at least ``min_share`` of a day's readings, with their share.

    Counts per (day, monitor) combine map-side, so a monitor sending a third
    of all readings costs no more than any other.
    """
    counts = readings.groupBy(F.to_date("ts").alias("day"), "monitor_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("day").agg(F.sum("_n").alias("_total"))
    shares = counts.join(totals, "day").select("day", "monitor_id", (F.col("_n") / F.col("_total")).alias("est_share"))
    return shares.where(F.col("est_share") >= min_share)


def late_records(records: DataFrame) -> DataFrame:
    """Per topic partition: records, late records and their lateness in seconds.

    ``records`` are distinct records. A record is late when an earlier offset
    of its partition carries a later record_ts.
    """
    ordered = prefix_max_before(records.select(*RECORD_KEY, "record_ts"), "topic_partition", "msg_offset",
                                "record_ts")
    lateness = (F.unix_micros("prev_max") - F.unix_micros("record_ts")) / F.lit(1e6)
    late = F.col("prev_max") > F.col("record_ts")
    return ordered.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, lateness)), F.lit(0.0)).alias("max_lateness_s"),
        F.avg(F.when(late, lateness)).alias("mean_lateness_s"))


def watermark_loss(readings: DataFrame, delays_minutes=(1, 5, 15, 60)) -> DataFrame:
    """Per partition and delay, readings that a stream with that watermark delay would drop."""
    ordered = prefix_max_before(readings.select(*RECORD_KEY, "ts"), "topic_partition", "msg_offset", "ts")
    behind = F.unix_micros("prev_max") - F.unix_micros("ts")
    aggs = [F.count_if(behind > F.lit(d * 60_000_000)).alias(f"_lost{d}") for d in delays_minutes]
    per = ordered.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("n_readings"), *aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(d).alias("delay_minutes"), F.col(f"_lost{d}").alias("n_lost"))
                                  for d in delays_minutes])).alias("_d")
    return per.select("topic_partition", "n_readings", stacked).select(
        "topic_partition", F.col("_d.delay_minutes").cast("int").alias("delay_minutes"), "n_readings",
        F.col("_d.n_lost").alias("n_lost"),
        (F.col("_d.n_lost") / F.col("n_readings")).alias("lost_share"))


def sender_retries(records: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct records with the same record_ts."""
    return (records.where(F.col("value").isNotNull())
            .groupBy("value", "record_ts")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sort_array(F.collect_set("topic_partition")).alias("partitions"),
                 F.min("msg_offset").alias("first_offset"))
            .where(F.col("n_records") >= 2))


def rush_hour_profile(stats: DataFrame) -> DataFrame:
    dow = F.dayofweek("bucket_ts")
    day_type = F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (stats.groupBy("monitor_id", day_type.alias("day_type"), F.hour("bucket_ts").alias("hour"))
            .agg(F.sum("vehicle_count").alias("vehicles"), F.sum("speed_sum").alias("_speed_total"),
                 F.countDistinct(F.to_date("bucket_ts")).alias("n_days"))
            .select("monitor_id", "day_type", F.col("hour").cast("int"), "vehicles",
                    (F.col("_speed_total") / F.col("vehicles")).alias("mean_speed"), "n_days",
                    (F.col("vehicles") / F.col("n_days")).alias("vehicles_per_day")))
