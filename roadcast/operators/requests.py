"""Typed forecast requests to the (target, minute) pairs to forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.timefmt import parse_request_minute, strip_space
from roadcast.operators.joins import pair_with_all

NO_TIME = "no_time"
BAD_TIME = "bad_time"
UNKNOWN_TARGET = "unknown_target"


def classify_requests(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct requests with their minute (bucket_ts) and rejection reason."""
    r = requests.dropDuplicates(["request_id"])
    known = targets.select(F.col("target_id").alias("_known")).distinct()
    r = r.join(known, r["target_id"] == known["_known"], "left")
    minute = parse_request_minute(F.col("at_text"))
    blank = F.col("at_text").isNull() | (F.length(strip_space(F.col("at_text"))) == 0)
    reason = (F.when(blank, F.lit(NO_TIME))
              .when(minute.isNull(), F.lit(BAD_TIME))
              .when(F.col("target_id").isNotNull() & F.col("_known").isNull(), F.lit(UNKNOWN_TARGET)))
    return r.select("request_id", "submitted_at", "at_text", "target_id",
                    minute.alias("bucket_ts"), reason.alias("reason"))


def request_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("request_id", "at_text", "target_id", "reason")


def request_minutes(classified: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct (target_id, bucket_ts) asked by valid requests, with counts.

    A request without a target asks for every valid target. Such requests are
    first reduced to one row per minute, so pairing with the targets produces
    exactly the output rows and nothing more.
    """
    ok = classified.where(F.col("reason").isNull())
    named = (ok.where(F.col("target_id").isNotNull())
             .groupBy("target_id", "bucket_ts")
             .agg(F.count(F.lit(1)).alias("n_requests"), F.min("submitted_at").alias("first_submitted")))
    every = (ok.where(F.col("target_id").isNull()).groupBy("bucket_ts")
             .agg(F.count(F.lit(1)).alias("n_requests"), F.min("submitted_at").alias("first_submitted")))
    spread = pair_with_all(every, targets.select("target_id").distinct())
    both = named.unionByName(spread.select("target_id", "bucket_ts", "n_requests", "first_submitted"))
    return both.groupBy("target_id", "bucket_ts").agg(
        F.sum("n_requests").cast("long").alias("n_requests"), F.min("first_submitted").alias("first_submitted"))
