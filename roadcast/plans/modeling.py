"""Model jobs: gate, registry, scoring, evaluation, history and the training run."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.config import DEFAULT
from roadcast.functions import numfmt
from roadcast.functions.speed import is_clear
from roadcast.operators import features as fe
from roadcast.operators import fitting
from roadcast.operators import models as mo
from roadcast.operators import store as so
from roadcast.operators import topology as tp
from roadcast.plans import ingest
from roadcast.plans.training import ALL_TRAFFIC, STORE_WEEK, TrainingInputs, TrainingWindow, trainable_counts
from roadcast.sources import model_store
from roadcast.sources.hashstore import FolderHashStore
from roadcast.sources.tables import RoadTables
from roadcast.sources.workspace import fresh_dir, written
from roadcast.functions.timefmt import instant

MODEL_COLUMNS = ["target_id", "model_uri", "trained_at", "n_train", "accuracy", "weights", "intercepts"]


def model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every candidate model passes the gate of accuracy strictly above 0.6."""
    return mo.gate(RoadTables(spark, data_dir).model_store, DEFAULT.min_accuracy)


def current_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-wins registry: each target's newest model that passed the gate."""
    return mo.current_registry(RoadTables(spark, data_dir).model_store, DEFAULT.min_accuracy)


def model_accuracy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training run with accuracy, gate, previous accuracy and current flag."""
    return mo.model_history(RoadTables(spark, data_dir).model_store, DEFAULT.min_accuracy)


def model_weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each run's weights moved from the target's previous run."""
    return mo.weight_drift(RoadTables(spark, data_dir).model_store)


def in_service_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model, while in service, forecast the topic's traffic better than assuming no change."""
    tables = RoadTables(spark, data_dir)
    stats = written(ingest.minute_stats(spark, data_dir), "minute-stats")
    samples = fe.training_samples(stats, tp.valid_topology(tables.monitor_links))
    return mo.in_service_skill(samples, stats, tables.model_store, DEFAULT.min_accuracy)


def publish_model_pointers(spark: SparkSession, data_dir: str, store: FolderHashStore | None = None) -> DataFrame:
    """The store's model pointers after writing every current model's location over the dump's."""
    tables = RoadTables(spark, data_dir)
    store = store or FolderHashStore(fresh_dir(spark, "model_pointers"))
    store.write(tables.store_snapshot.where("hash_key = 'model' AND field <> '' AND value <> ''").distinct())
    registry = mo.current_registry(tables.model_store, DEFAULT.min_accuracy)
    store.write(registry.select(F.lit("model").alias("hash_key"), F.col("target_id").alias("field"),
                                F.col("model_uri").alias("value")))
    return store.read(spark)


def _scored_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TrainingInputs]:
    inputs = TrainingInputs(spark, data_dir)
    split = inputs.split()
    models = mo.current_models(inputs.tables.model_store, inputs.cfg.min_accuracy)
    return mo.score(split, models), inputs


def score_samples_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training sample scored with its target's current model."""
    scored, _ = _scored_samples(spark, data_dir)
    return scored.select("target_id", "bucket_ts", "label", "predicted", "model_uri")


def evaluate_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of each valid target's current model on its test samples."""
    scored, inputs = _scored_samples(spark, data_dir)
    tested = mo.evaluate(scored.where(~F.col("is_train") & F.col("predicted").isNotNull()))
    current = (mo.current_registry(inputs.tables.model_store, inputs.cfg.min_accuracy)
               .join(inputs.targets, "target_id", "left_semi").select("target_id", "model_uri"))
    return (current.join(tested, "target_id", "left")
            .select("target_id", "model_uri",
                    F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                    F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
                    "accuracy"))


def confusion_matrix_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each true class was predicted as each class, per target."""
    scored, _ = _scored_samples(spark, data_dir)
    return (scored.where(F.col("predicted").isNotNull())
            .groupBy("target_id", "label", "predicted").agg(F.count(F.lit(1)).alias("n")))


def forecast_backtest_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and day, how often the current model's class and verdict were right."""
    scored, inputs = _scored_samples(spark, data_dir)
    above = inputs.cfg.clear_above
    s = scored.where(F.col("predicted").isNotNull())
    return (s.groupBy("target_id", F.to_date("bucket_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_scored"),
                 F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
                 F.count_if(is_clear(F.col("predicted"), above) == is_clear(F.col("label"), above))
                 .alias("n_verdict_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_scored"))
            .withColumn("verdict_accuracy", F.col("n_verdict_correct") / F.col("n_scored")))


def registry_pointer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pointers against the current registry: same, stale, unknown or missing."""
    tables = RoadTables(spark, data_dir)
    pointers = so.model_pointers(tables.store_snapshot)
    current = mo.current_registry(tables.model_store).select("target_id", F.col("model_uri").alias("current_uri"))
    known = tables.model_store.select(F.col("model_uri").alias("_known")).distinct()
    both = pointers.join(current, "target_id", "full").join(known, F.col("store_uri") == F.col("_known"), "left")
    status = (F.when(F.col("store_uri").isNull(), F.lit("no_pointer"))
              .when(F.col("_known").isNull(), F.lit("unknown_uri"))
              .when(F.col("current_uri").isNull(), F.lit("no_current"))
              .when(F.col("store_uri") == F.col("current_uri"), F.lit("same"))
              .otherwise(F.lit("stale")))
    return both.select("target_id", "store_uri", "current_uri", status.alias("status"))


def report_lines(samples: DataFrame, accuracies: DataFrame) -> DataFrame:
    """Report lines per target: '(label,[features])' in time order, then the accuracy."""
    w = Window.partitionBy("target_id").orderBy("bucket_ts")
    line = F.concat(F.lit("("), numfmt.plain_number(F.col("label")), F.lit(",["),
                    numfmt.plain_list(F.col("features")), F.lit("])"))
    body = samples.select("target_id", F.row_number().over(w).alias("line_no"), line.alias("line"))
    counts = samples.groupBy("target_id").agg(F.count(F.lit(1)).alias("_n"))
    tail = (accuracies.where(F.col("accuracy").isNotNull()).join(counts, "target_id")
            .select("target_id", (F.col("_n") + 1).alias("line_no"), numfmt.plain_number(F.col("accuracy")).alias("line")))
    return body.unionByName(tail).select("target_id", F.col("line_no").cast("int"), "line")


def write_report(lines: DataFrame, report_dir: str) -> None:
    """One text file per target (folder target_id=<id>), lines in order."""
    (lines.repartition("target_id").sortWithinPartitions("target_id", "line_no")
     .select("target_id", "line").write.mode("overwrite").partitionBy("target_id").text(report_dir))


def training_report_text(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The human-readable training report, with the current models' accuracy."""
    inputs = TrainingInputs(spark, data_dir)
    accuracies = evaluate_current_models(spark, data_dir).select("target_id", "accuracy")
    lines = report_lines(inputs.samples(), accuracies)
    write_report(lines, report_dir or fresh_dir(spark, "training_report"))
    return lines


def _current_with_accuracy(candidates: DataFrame, min_accuracy: float) -> DataFrame:
    current = mo.current_registry(candidates, min_accuracy).select("target_id", "model_uri", "accuracy")
    return (candidates.dropDuplicates(["target_id", "model_uri"]).join(current, ["target_id", "model_uri"])
            .select(*MODEL_COLUMNS))


def _publish(models: DataFrame, root: str, version: str) -> None:
    """Save models, then register them, then point the store at them, so that no pointer leads to a missing model."""
    model_store.save_models(models, model_store.models_dir(root), version)
    model_store.register(models, model_store.registry_dir(root), version)
    FolderHashStore(os.path.join(root, "hash_store")).write(so.pointer_entries(models))


def train_target_models(spark: SparkSession, data_dir: str, root: str | None = None,
                        as_of: datetime = STORE_WEEK.as_of) -> DataFrame:
    """Train, evaluate and publish one model per trainable target.

    Validates the neighbour lists (only valid targets are trained), fits on
    the training split, scores the test split, publishes models whose accuracy
    is strictly above the gate: the weights are saved under a version first,
    then they are registered and the store's model pointers are set. Targets
    without a new model keep their current one: from an earlier run in the same
    root, or else from the model table, whose model is then saved and registered
    with this version. A rerun replaces its own version. The training report is
    written beside the models.
    """
    inputs = TrainingInputs(spark, data_dir)
    cfg = inputs.cfg
    root = root or fresh_dir(spark, "training")
    split = inputs.split().persist()
    counts = trainable_counts(split)
    train_rows = split.where("is_train").join(counts.select("target_id"), "target_id", "left_semi")
    fitted = fitting.fit_per_target(train_rows, cfg.num_classes, cfg.fit_intercept).persist()
    tested = mo.evaluate(fitting.predict(split.where(~F.col("is_train")), fitted))
    version = as_of.strftime("%Y%m%d%H%M%S")
    results = (counts.join(tested.select("target_id", F.col("n_test").alias("_nt"), "n_correct"), "target_id", "left")
               .select("target_id", instant(as_of).alias("trained_at"), "n_train", "n_test",
                       F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"))
               .withColumn("accuracy", mo.accuracy(F.col("n_correct"), F.col("n_test")))
               .withColumn("published", F.coalesce(F.col("accuracy") > F.lit(cfg.min_accuracy), F.lit(False))))
    uri = F.concat(F.lit(model_store.models_dir(root) + "/"), F.col("target_id"), F.lit("_" + version))
    results = results.withColumn("model_uri", F.when(F.col("published"), uri)).persist()
    published = results.where("published").join(fitted.drop("n_train"), "target_id").select(*MODEL_COLUMNS)
    registry = model_store.read_registry(spark, model_store.registry_dir(root))
    replaced = published.select("target_id").unionByName(
        registry.where(F.col("version") != version).select("target_id"))
    earlier = _current_with_accuracy(inputs.tables.model_store, cfg.min_accuracy)
    current = published.unionByName(earlier.join(replaced, "target_id", "left_anti")).checkpoint(eager=True)
    _publish(current, root, version)
    accuracies = results.select("target_id", "accuracy")
    write_report(report_lines(split.select("target_id", "bucket_ts", "label", "features"), accuracies),
                 os.path.join(root, "report"))
    split.unpersist()
    fitted.unpersist()
    return results.select("target_id", "trained_at", "n_train", "n_test", "n_correct", "accuracy", "published",
                      "model_uri")


def retrain_on_fresh_traffic(spark: SparkSession, data_dir: str, root: str | None = None,
                             window: TrainingWindow = ALL_TRAFFIC) -> DataFrame:
    """Train every valid target on stored and newly received traffic, and replace the models that pass the gate.

    The topic's minute stats are merged into the stored ones first. Each run's
    models get locations of their own. A target whose new model misses the gate,
    or that has no training rows, keeps the current model of the model table. Both
    are saved and registered before the store's pointers are set.
    """
    root = root or fresh_dir(spark, "retraining")
    stats = ingest.stats_upsert_merge(spark, data_dir, os.path.join(root, "stats")).drop("source")
    inputs = TrainingInputs(spark, data_dir, window, stats=stats)
    cfg = inputs.cfg
    split = written(inputs.split(), "training-samples")
    fitted = written(fitting.fit_per_target(split.where("is_train"), cfg.num_classes, cfg.fit_intercept), "fitted-models")
    tested = mo.evaluate(fitting.predict(split.where("not is_train"), fitted)).select("target_id", "n_correct")
    counts = split.groupBy("target_id").agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"))
    earlier = written(_current_with_accuracy(inputs.tables.model_store, cfg.min_accuracy), "earlier-models")
    version = f"{window.as_of:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
    zero = F.lit(0).cast("long")
    results = (counts.join(fitted.select("target_id", F.lit(True).alias("fitted")), "target_id", "left")
               .join(tested, "target_id", "left")
               .join(earlier.select("target_id", F.col("model_uri").alias("previous_uri")), "target_id", "full")
               .where("fitted or previous_uri is not null")
               .withColumns({"n_train": F.coalesce("n_train", zero), "n_test": F.coalesce("n_test", zero),
                             "n_correct": F.when(F.col("fitted"), F.coalesce("n_correct", zero))})
               .withColumn("accuracy", mo.accuracy(F.col("n_correct"), F.col("n_test")))
               .withColumn("published", F.coalesce(F.col("accuracy") > cfg.min_accuracy, F.lit(False))))
    uri = F.concat(F.lit(model_store.models_dir(root) + "/"), F.col("target_id"), F.lit("_" + version))
    results = written(results.withColumn("current_uri", F.when(F.col("published"), uri).otherwise(F.col("previous_uri"))),
                      "retraining-results")
    new = (results.where("published").select("target_id", F.col("current_uri").alias("model_uri"), "n_train", "accuracy")
           .withColumn("trained_at", instant(window.as_of)).join(fitted.drop("n_train"), "target_id").select(*MODEL_COLUMNS))
    _publish(new.unionByName(earlier.join(new.select("target_id"), "target_id", "left_anti")), root, version)
    return results.select("target_id", "n_train", "n_test", "n_correct", "accuracy", "published", "previous_uri", "current_uri")
