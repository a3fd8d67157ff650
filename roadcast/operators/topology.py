"""Neighbour lists of target monitors and their validation.

A target is valid when its distinct link rows give exactly one monitor at
each position 0 .. positions-1. Only valid targets are used for features,
training and forecasts; the others are reported with the first problem found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAD_POSITION = "bad_position"
CONFLICTING_POSITION = "conflicting_position"
MISSING_POSITION = "missing_position"
VALID = "valid"


def link_status(links: DataFrame, positions: int = 5) -> DataFrame:
    """Per target: n_rows, n_links (distinct rows) and status.

    The links are partitioned by target once; the three aggregation levels
    then reuse that partitioning without further shuffles.
    """
    by_target = links.repartition("target_id")
    rows = by_target.groupBy("target_id", "position", "monitor_id").agg(F.count(F.lit(1)).alias("copies"))
    per_position = rows.groupBy("target_id", "position").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("monitors"))
    in_range = (F.col("position") >= 0) & (F.col("position") < positions)
    per_target = per_position.groupBy("target_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("monitors").alias("n_links"),
        F.max(F.when(~in_range, 1).otherwise(0)).alias("bad"),
        F.max(F.when(F.col("monitors") > 1, 1).otherwise(0)).alias("conflict"),
        F.count(F.when(in_range, 1)).alias("present"),
    )
    status = (F.when(F.col("bad") == 1, F.lit(BAD_POSITION))
              .when(F.col("conflict") == 1, F.lit(CONFLICTING_POSITION))
              .when(F.col("present") < positions, F.lit(MISSING_POSITION))
              .otherwise(F.lit(VALID)))
    return per_target.select("target_id", F.col("n_rows").cast("long"), F.col("n_links").cast("long"),
                             status.alias("status"))


def valid_topology(links: DataFrame, positions: int = 5) -> DataFrame:
    """Distinct (target_id, position, monitor_id) rows of the valid targets."""
    valid = link_status(links, positions).where(F.col("status") == VALID).select("target_id")
    return links.select("target_id", "position", "monitor_id").distinct().join(valid, "target_id", "left_semi")


def valid_targets(links: DataFrame, positions: int = 5) -> DataFrame:
    return link_status(links, positions).where(F.col("status") == VALID).select("target_id")


def silent_neighbours(links: DataFrame, reporting_monitors: DataFrame) -> DataFrame:
    """Per target, how many of its distinct neighbours never report.

    ``reporting_monitors`` holds one column ``monitor_id`` of every monitor
    with any statistics row or reading.
    """
    neighbours = links.select("target_id", "monitor_id").distinct()
    seen = reporting_monitors.select("monitor_id").distinct().withColumn("seen", F.lit(True))
    flagged = neighbours.join(seen, "monitor_id", "left")
    return flagged.groupBy("target_id").agg(
        F.count(F.when(F.col("seen").isNull(), 1)).cast("long").alias("silent_neighbours"))


def validate_topology(links: DataFrame, reporting_monitors: DataFrame, positions: int = 5) -> DataFrame:
    """Full topology report: counts, status and silent neighbours per target."""
    return (link_status(links, positions)
            .join(silent_neighbours(links, reporting_monitors), "target_id", "left")
            .select("target_id", "n_rows", "n_links", "status",
                    F.coalesce("silent_neighbours", F.lit(0)).cast("long").alias("silent_neighbours")))
