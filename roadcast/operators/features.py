"""Lagged neighbour features, labels and anchors.

For a target with neighbours at positions p = 0 .. n-1 and an anchor minute T,
slot (lags - k) * n + p of the feature vector holds the mean speed of the
neighbour at position p in bucket T - k, for k = 1 .. lags, so the oldest
bucket comes first. A slot whose bucket has no statistics row holds the
``missing`` value. Data at T or later never enters the vector.

Stats are sparse in time, so the lags are addressed by clock bucket, never by
row order. Every stats row is sent once to each target that it is a neighbour
of. There the rows of one bucket become one row of speeds, and a window over the
target's buckets, in order of time, hands each anchor the rows before it. What is
shuffled therefore grows with stats rows and anchors, not with the slots.

``assemble_features`` builds the same vectors from speeds that already come with
their anchor and slot.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.config import DEFAULT, RoadConfig
from roadcast.functions.speed import speed_class
from roadcast.functions.timefmt import instant

ANCHOR_KEY = ["target_id", "bucket_ts"]
ITSELF = -1  # position of a target among its own neighbours, for its label


def minutes(n: Column | int, bucket_seconds: int = 60) -> Column:
    n = F.lit(n) if isinstance(n, int) else n
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), n * F.lit(bucket_seconds))


def slot_index(k: Column, position: Column, lags: int, positions: int) -> Column:
    """Feature slot of the neighbour at ``position`` k buckets before the anchor."""
    return ((F.lit(lags) - k) * F.lit(positions) + position).cast("int")


def training_window(as_of: datetime, lookback: int, lags: int, bucket_seconds: int = 60):
    """First and last label bucket: [as_of - (lookback - lags) buckets, as_of]."""
    step = timedelta(seconds=bucket_seconds)
    return as_of - (lookback - lags) * step, as_of


def range_anchors(targets: DataFrame, start: datetime, end: datetime, bucket_seconds: int = 60) -> DataFrame:
    """One anchor per target and bucket from ``start`` to ``end`` inclusive."""
    seq = F.sequence(instant(start), instant(end), minutes(1, bucket_seconds))
    return targets.select("target_id", F.explode(seq).alias("bucket_ts"))


def neighbour_series(stats: DataFrame, topology: DataFrame) -> DataFrame:
    """Each target's neighbours' stats rows: target, position, monitor, bucket, mean."""
    return stats.select("monitor_id", "bucket_ts", "avg_speed").join(topology, "monitor_id").select(
        "target_id", "position", "monitor_id", "bucket_ts", "avg_speed")


def _with_features(rows: DataFrame, cfg: RoadConfig, **carry: Column) -> DataFrame:
    """One row per anchor with the ``carry`` aggregates of its rows and its ordered feature array.

    ``rows`` holds target_id, bucket_ts and either position and avg_speed of a
    neighbour, or a true ``is_anchor``, or both.
    """
    at_position = [F.max(F.when(F.col("position") == p, F.col("avg_speed"))) for p in range(cfg.positions)]
    buckets = (rows.repartition("target_id").groupBy(*ANCHOR_KEY)
               .agg(F.max("is_anchor").alias("is_anchor"), F.array(*at_position).alias("_speeds"),
                    *[value.alias(name) for name, value in carry.items()]))
    in_time = Window.partitionBy("target_id").orderBy(F.unix_micros("bucket_ts"))
    step = cfg.bucket_seconds * 1_000_000
    before = {f"_before{k}": F.first("_speeds").over(in_time.rangeBetween(-k * step, -k * step))
              for k in range(cfg.lags, 0, -1)}
    features = F.array(*[F.coalesce(F.get(name, F.lit(p)), F.lit(float(cfg.missing)))
                         for name in before for p in range(cfg.positions)])
    return buckets.withColumns(before).where("is_anchor").select(*ANCHOR_KEY, *carry, features.alias("features"))


def assemble_features(anchors: DataFrame, contributions: DataFrame, cfg: RoadConfig = DEFAULT,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per anchor with its ordered feature array.

    ``anchors`` holds target_id, bucket_ts and the ``carry`` columns, which
    are passed through (one value per anchor). Contributions for buckets
    that are not anchors are discarded after the aggregation.
    """
    n = cfg.n_slots
    a = anchors.select(*ANCHOR_KEY, *carry, F.lit(None).cast("int").alias("slot"),
                       F.lit(None).cast("double").alias("value"), F.lit(True).alias("_anchor"))
    c = contributions.select(*ANCHOR_KEY, *[F.lit(None).alias(x) for x in carry], "slot", "value",
                             F.lit(False).alias("_anchor"))
    for x in carry:
        c = c.withColumn(x, F.col(x).cast(anchors.schema[x].dataType))
    slots = [F.max(F.when(F.col("slot") == i, F.col("value"))).alias(f"_s{i}") for i in range(n)]
    g = (a.unionByName(c).groupBy(*ANCHOR_KEY)
         .agg(F.max("_anchor").alias("_anchor"), *[F.max(x).alias(x) for x in carry], *slots))
    features = F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(float(cfg.missing))) for i in range(n)])
    return g.where(F.col("_anchor")).select(*ANCHOR_KEY, *carry, features.alias("features"))


def requested_features(anchors: DataFrame, stats: DataFrame, topology: DataFrame,
                       cfg: RoadConfig = DEFAULT) -> DataFrame:
    """Feature vectors of given (target_id, bucket_ts) anchors; one asked for twice gives one row."""
    speeds = neighbour_series(stats, topology).drop("monitor_id")
    asked = anchors.select(*ANCHOR_KEY, F.lit(True).alias("is_anchor"))
    return _with_features(asked.unionByName(speeds, allowMissingColumns=True), cfg)


def stats_between(stats: DataFrame, start: datetime | None, end: datetime | None, cfg: RoadConfig = DEFAULT) -> DataFrame:
    """The stats rows that an anchor in [start, end] can need: its own bucket and those that feed it."""
    if start is not None:
        stats = stats.where(F.col("bucket_ts") >= instant(start - cfg.lags * timedelta(seconds=cfg.bucket_seconds)))
    if end is not None:
        stats = stats.where(F.col("bucket_ts") <= instant(end))
    return stats


def feature_vectors(stats: DataFrame, topology: DataFrame, start: datetime, end: datetime,
                    cfg: RoadConfig = DEFAULT) -> DataFrame:
    """Feature vector of every valid target at every bucket of [start, end]."""
    targets = topology.select("target_id").distinct()
    anchors = range_anchors(targets, start, end, cfg.bucket_seconds)
    return requested_features(anchors, stats_between(stats, start, end, cfg), topology, cfg)


def training_samples(stats: DataFrame, topology: DataFrame, start: datetime | None = None,
                     end: datetime | None = None, cfg: RoadConfig = DEFAULT) -> DataFrame:
    """Labelled feature vectors: anchors in [start, end] where the target has its own row.

    The label is the speed class of the target's own mean speed at the anchor.
    The target is linked to itself at a position of its own, so that labels and
    features come from one pass over the stats.
    """
    itself = topology.select("target_id", F.lit(ITSELF).alias("position"), F.col("target_id").alias("monitor_id")).distinct()
    is_label = F.col("position") == ITSELF
    in_range = F.lit(True) if start is None else F.col("bucket_ts") >= instant(start)
    rows = (neighbour_series(stats_between(stats, start, end, cfg), topology.unionByName(itself)).drop("monitor_id")
            .withColumn("is_anchor", is_label & in_range))
    label = speed_class(F.max(F.when(is_label, F.col("avg_speed"))), cfg.class_width, cfg.num_classes)
    return _with_features(rows, cfg, label=label)
