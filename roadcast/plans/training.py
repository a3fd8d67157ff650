"""Training jobs: topology checks, anchors, features, samples, split and fits.

The store's statistics feed the features. Training uses the anchor minutes
[as_of - (lookback - lags), as_of]; the default job covers the whole stored
week before 2026-03-09 (lookback 10080 minutes) rather than the configured
one-hour default.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.config import DEFAULT, RoadConfig
from roadcast.functions.split import is_train
from roadcast.operators import features as fe
from roadcast.operators import fitting
from roadcast.operators import readings as rd
from roadcast.operators import store as so
from roadcast.operators import topology as tp
from roadcast.sources.tables import RoadTables

STORE_WEEK_AS_OF = datetime(2026, 3, 8, 23, 59)
STORE_WEEK_LOOKBACK = 10080
ANCHOR_DEMO_AS_OF = datetime(2026, 3, 8, 18, 0)


@dataclass(frozen=True)
class TrainingWindow:
    as_of: datetime = STORE_WEEK_AS_OF
    lookback: int = STORE_WEEK_LOOKBACK

    def bounds(self, cfg: RoadConfig = DEFAULT):
        return fe.training_window(self.as_of, self.lookback, cfg.lags, cfg.bucket_seconds)


STORE_WEEK = TrainingWindow()
ALL_TRAFFIC = TrainingWindow(datetime(2026, 3, 10, 23, 59), 12960)  # the stored week and the two days of the topic


class TrainingInputs:
    """The inputs every training job shares, read once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, window: TrainingWindow = STORE_WEEK,
                 cfg: RoadConfig = DEFAULT, stats: DataFrame | None = None):
        self.spark, self.data_dir, self.window, self.cfg = spark, data_dir, window, cfg
        self._stats = stats
        self.tables = RoadTables(spark, data_dir)
        self._topology = None

    @property
    def topology(self) -> DataFrame:
        """Valid neighbour lists, computed once per job."""
        if self._topology is None:
            self._topology = tp.valid_topology(self.tables.monitor_links, self.cfg.positions).persist()
        return self._topology

    @property
    def targets(self) -> DataFrame:
        return self.topology.select("target_id").distinct()

    @property
    def stats(self) -> DataFrame:
        """The minute stats given, by default those of the store dump."""
        return so.import_stats(self.tables.store_snapshot) if self._stats is None else self._stats

    def feature_vectors(self) -> DataFrame:
        start, end = self.window.bounds(self.cfg)
        return fe.feature_vectors(self.stats, self.topology, start, end, self.cfg)

    def samples(self) -> DataFrame:
        start, end = self.window.bounds(self.cfg)
        return fe.training_samples(self.stats, self.topology, start, end, self.cfg)

    def split(self) -> DataFrame:
        s = self.samples()
        return s.withColumn("is_train", is_train(F.col("target_id"), F.col("bucket_ts"),
                                                 self.cfg.seed, self.cfg.train_share))

    def train_rows(self, split: DataFrame | None = None) -> DataFrame:
        split = self.split() if split is None else split
        return split.where("is_train")


def topology_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every target's neighbour list and how many neighbours never report."""
    tables = RoadTables(spark, data_dir)
    stats_monitors = so.import_stats(tables.store_snapshot).select("monitor_id")
    # Which monitors ever sent a valid reading does not depend on replayed
    # copies, so the readings need no deduplication here.
    reading_monitors = rd.valid_readings(tables.speed_messages).select("monitor_id").distinct()
    reporting = stats_monitors.unionByName(reading_monitors)
    return tp.validate_topology(tables.monitor_links, reporting)


def training_anchors(spark: SparkSession, data_dir: str, as_of: datetime = ANCHOR_DEMO_AS_OF,
                     lookback: int = 60) -> DataFrame:
    """Label minutes of every valid target inside the lookback (58 with the defaults)."""
    inputs = TrainingInputs(spark, data_dir, TrainingWindow(as_of, lookback))
    start, end = inputs.window.bounds()
    return fe.range_anchors(inputs.targets, start, end)


def neighbour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store stats of the monitor at each position of each valid target."""
    inputs = TrainingInputs(spark, data_dir)
    return fe.neighbour_series(inputs.stats, inputs.topology)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-slot lagged speed vector of every valid target at every minute of the store week."""
    return TrainingInputs(spark, data_dir).feature_vectors()


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors labelled with the target's own speed class at the anchor minute."""
    return TrainingInputs(spark, data_dir).samples()


def sample_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows by the seeded hash of target and minute."""
    return TrainingInputs(spark, data_dir).split().select("target_id", "bucket_ts", "label", "is_train")


def trainable_counts(split: DataFrame) -> DataFrame:
    return (split.groupBy("target_id")
            .agg(F.count(F.lit(1)).alias("n_samples"), F.count_if("is_train").alias("n_train"))
            .where(F.col("n_train") > 0)
            .withColumn("n_test", F.col("n_samples") - F.col("n_train")))


def trainable_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid targets with training rows, with their sample counts."""
    return trainable_counts(TrainingInputs(spark, data_dir).split())


def label_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each target's training labels spread over the speed classes."""
    from pyspark.sql import Window

    s = TrainingInputs(spark, data_dir).samples()
    counts = s.groupBy("target_id", "label").agg(F.count(F.lit(1)).alias("n_samples"))
    return counts.withColumn("share", F.col("n_samples") / F.sum("n_samples").over(Window.partitionBy("target_id")))


def feature_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and slot, how often the neighbour's speed was missing."""
    inputs = TrainingInputs(spark, data_dir)
    cfg = inputs.cfg
    v = inputs.feature_vectors()
    n = cfg.n_slots
    per_target = v.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_vectors"),
        F.array(*[F.count_if(F.get("features", i) == F.lit(cfg.missing)) for i in range(n)]).alias("_miss"))
    slots = per_target.select("target_id", "n_vectors", F.posexplode("_miss").alias("slot", "n_missing"))
    return slots.select(
        "target_id", F.col("slot").cast("int"),
        (F.col("slot") % cfg.positions).cast("int").alias("position"),
        (F.lit(cfg.lags) - F.floor(F.col("slot") / cfg.positions)).cast("int").alias("lag_minutes"),
        "n_vectors", F.col("n_missing").cast("long"),
        (F.col("n_missing") / F.col("n_vectors")).alias("missing_share"))


def _fit(spark, data_dir, method: str, fit_intercept: bool = False) -> DataFrame:
    inputs = TrainingInputs(spark, data_dir)
    rows = inputs.train_rows()
    if method == "batched":
        return fitting.fit_batched(rows, inputs.cfg.num_classes)
    return fitting.fit_per_target(rows, inputs.cfg.num_classes, fit_intercept)


def fit_target_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seven-class model per trainable target, without intercept (the default model)."""
    return _fit(spark, data_dir, "per_target")


def fit_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-target model with intercepts, which can tell slow roads from fast ones."""
    return _fit(spark, data_dir, "per_target", fit_intercept=True)


def batched_multi_target_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trainable targets' models in one combined Spark ML training run."""
    return _fit(spark, data_dir, "batched")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain each target on all earlier days and score the next, day by day."""
    s = TrainingInputs(spark, data_dir).samples()
    return fitting.walk_forward(s).withColumnRenamed("eval_day", "day")
