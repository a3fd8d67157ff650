"""The speed store's three hash layouts, read from a dump and written back.

Layouts, as (hash key, field, value):

* statistics: ``yyyyMMdd_<monitor_id>``, ``HHmm``, ``<speed sum>_<vehicle count>``
* model pointers: ``model``, ``<target_id>``, ``<model_uri>``
* forecasts: ``yyyy-MM-dd HH:mm``, ``<target_id>``, the class as text such as ``4.0``

A hash holds one value per key and field; a dump may return an entry twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions import timefmt
from roadcast.functions.speed import verdict
from roadcast.operators.stats import with_stats_columns

MODEL_KEY = "model"
ENTRY_KEY = ["hash_key", "field"]


def distinct_entries(snapshot: DataFrame) -> DataFrame:
    """One row per (hash_key, field). Repeated entries are equal in all columns,
    so a distinct over the three columns (a hash aggregate) removes them."""
    return snapshot.select("hash_key", "field", "value").distinct()


def _stats_minute(hash_key: Column, field: Column) -> Column:
    shaped = hash_key.rlike(r"^[0-9]{8}_(?s:.+)\z")
    return F.when(shaped, timefmt.parse_store_day_minute(F.substring(hash_key, 1, 8), field))


def _stats_numbers(value: Column):
    shaped = value.rlike(r"^[0-9]+_[0-9]+\z")
    total = F.when(shaped, F.split_part(value, F.lit("_"), F.lit(1)).try_cast("long"))
    count = F.when(shaped, F.split_part(value, F.lit("_"), F.lit(2)).try_cast("long"))
    return total, count


def _forecast_class(value: Column) -> Column:
    """Whole number 0-6 written as decimal text (4, 4.0), else null."""
    shaped = value.rlike(r"^[0-9]+(\.[0-9]+)?\z")
    number = F.when(shaped, value.try_cast("decimal(38,18)"))
    whole = (number == F.floor(number)) & (number >= 0) & (number <= 6)
    return F.when(whole, number.cast("int"))


def classify_entries(snapshot: DataFrame) -> DataFrame:
    """Distinct entries with their layout (by key and field form) and validity."""
    # The minute parsed from the key is produced by a one-element generator, so
    # filters on layout and validity stay above it instead of being rewritten
    # in terms of the raw key and parsed again.
    e = distinct_entries(snapshot).withColumn(
        "_ts", F.explode(F.array(F.struct(
            _stats_minute(F.col("hash_key"), F.col("field")).alias("stats"),
            F.when(F.length("field") > 0, timefmt.parse_forecast_key(F.col("hash_key"))).alias("forecast")))))
    stats_ts = F.col("_ts.stats")
    total, count = _stats_numbers(F.col("value"))
    forecast_ts = F.col("_ts.forecast")
    is_model = (F.col("hash_key") == MODEL_KEY) & (F.length("field") > 0)
    layout = (F.when(stats_ts.isNotNull(), F.lit("stats"))
              .when(forecast_ts.isNotNull(), F.lit("forecast"))
              .when(is_model, F.lit("model"))
              .otherwise(F.lit("unknown")))
    cls = _forecast_class(F.col("value"))
    valid = (F.when(layout == "stats", (total > 0) & (count > 0))
             .when(layout == "forecast", cls.isNotNull())
             .when(layout == "model", F.length("value") > 0)
             .otherwise(F.lit(False)))
    return e.select(
        "hash_key", "field", "value", layout.alias("layout"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.coalesce(stats_ts, forecast_ts).alias("minute_ts"),
        total.alias("speed_sum"), count.alias("vehicle_count"), cls.alias("speed_class"),
    )


def import_stats(snapshot: DataFrame) -> DataFrame:
    """Store statistics: one stats row per valid statistics entry."""
    e = classify_entries(snapshot).where((F.col("layout") == "stats") & F.col("valid"))
    rows = e.select(F.substring("hash_key", 10, 1 << 30).alias("monitor_id"),
                    F.col("minute_ts").alias("bucket_ts"), "speed_sum", "vehicle_count")
    return with_stats_columns(rows)


def import_forecasts(snapshot: DataFrame, clear_above: int = 3) -> DataFrame:
    """Earlier forecasts: one speed class per target and minute."""
    e = classify_entries(snapshot).where((F.col("layout") == "forecast") & F.col("valid"))
    return e.select(F.col("field").alias("target_id"), F.col("minute_ts").alias("bucket_ts"),
                    "speed_class", verdict(F.col("speed_class"), clear_above).alias("verdict"))


def forecast_entries(snapshot: DataFrame) -> DataFrame:
    """Valid forecast-layout entries with their text as in the dump."""
    e = classify_entries(snapshot).where((F.col("layout") == "forecast") & F.col("valid"))
    return e.select("hash_key", "field", "value")


def model_pointers(snapshot: DataFrame) -> DataFrame:
    """Target to model URI pointers of the dump (hash key 'model')."""
    return (distinct_entries(snapshot).where(F.col("hash_key") == MODEL_KEY)
            .select(F.col("field").alias("target_id"), F.col("value").alias("store_uri")))


def reject_entries(snapshot: DataFrame) -> DataFrame:
    """Entries that are valid in no layout, named by the layout their form matches."""
    return (classify_entries(snapshot).where(~F.col("valid"))
            .select("hash_key", "field", "value", "layout"))


def stats_entries(stats: DataFrame) -> DataFrame:
    """Stats rows in the statistics layout."""
    return stats.select(
        timefmt.stats_hash_key(F.col("bucket_ts"), F.col("monitor_id")).alias("hash_key"),
        timefmt.stats_field(F.col("bucket_ts")).alias("field"),
        F.concat_ws("_", F.col("speed_sum").cast("string"), F.col("vehicle_count").cast("string")).alias("value"),
    )


def forecast_entries_of(forecasts: DataFrame) -> DataFrame:
    """Forecasts with a class in the forecast layout; null classes write nothing."""
    return (forecasts.where(F.col("speed_class").isNotNull())
            .select(timefmt.forecast_hash_key(F.col("bucket_ts")).alias("hash_key"),
                    F.col("target_id").alias("field"),
                    F.concat(F.col("speed_class").cast("string"), F.lit(".0")).alias("value")))


def pointer_entries(models: DataFrame) -> DataFrame:
    """Published models (target_id, model_uri) in the model pointer layout."""
    return models.select(F.lit(MODEL_KEY).alias("hash_key"), F.col("target_id").alias("field"),
                         F.col("model_uri").alias("value"))


def overwrite_entries(base: DataFrame, writes: DataFrame) -> DataFrame:
    """Entries after ``writes`` replace any base entry with the same key and field."""
    kept = base.join(writes.select(*ENTRY_KEY), ENTRY_KEY, "left_anti")
    return writes.select("hash_key", "field", "value").unionByName(kept.select("hash_key", "field", "value"))
