"""Model gate, latest-wins registry, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.config import DEFAULT, RoadConfig
from roadcast.functions.scoring import best_class, margins
from roadcast.functions.speed import speed_class


def accuracy(n_correct, n_test):
    """n_correct / n_test, null (never NaN) when nothing was tested."""
    return F.when(n_test > 0, n_correct.cast("double") / n_test.cast("double"))


def gate(candidates: DataFrame, min_accuracy: float = 0.6) -> DataFrame:
    """Accuracy and publication decision of every candidate model (strictly above the gate)."""
    acc = accuracy(F.col("n_correct"), F.col("n_test"))
    return candidates.select(
        "model_uri", "target_id", "trained_at", acc.alias("accuracy"),
        F.coalesce(acc > F.lit(min_accuracy), F.lit(False)).alias("accepted"))


def current_registry(candidates: DataFrame, min_accuracy: float = 0.6) -> DataFrame:
    """For each target, its newest accepted model (ties to the larger model_uri)."""
    accepted = gate(candidates, min_accuracy).where("accepted")
    order = F.struct("trained_at", "model_uri")
    return accepted.groupBy("target_id").agg(
        F.max_by("model_uri", order).alias("model_uri"),
        F.max("trained_at").alias("trained_at"),
        F.max_by("accuracy", order).alias("accuracy"),
        F.count(F.lit(1)).alias("n_accepted"))


def current_models(candidates: DataFrame, min_accuracy: float = 0.6) -> DataFrame:
    """Weights of each target's current model: target_id, model_uri, weights, intercepts."""
    reg = current_registry(candidates, min_accuracy).select("target_id", "model_uri")
    return candidates.join(reg, ["target_id", "model_uri"], "left_semi").select(
        "target_id", "model_uri", "trained_at", "weights", "intercepts")


def score(rows: DataFrame, models: DataFrame, keep_model: bool = True) -> DataFrame:
    """Attach each row's target model and its predicted class.

    ``rows`` has target_id and features; ``models`` one row per target with
    model_uri, weights and intercepts. Rows of targets without a model get
    null predicted and model_uri.
    """
    m = models.select("target_id", "model_uri", "weights", "intercepts")
    joined = rows.join(m, "target_id", "left")
    predicted = F.when(F.col("weights").isNotNull(),
                       best_class(margins(F.col("weights"), F.col("intercepts"), F.col("features"))))
    out = joined.withColumn("predicted", predicted).drop("weights", "intercepts")
    return out if keep_model else out.drop("model_uri")


def evaluate(scored: DataFrame) -> DataFrame:
    """Per target: tested rows, correct predictions and accuracy (null when none)."""
    return (scored.groupBy("target_id")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"))
            .withColumn("accuracy", accuracy(F.col("n_correct"), F.col("n_test"))))


def in_service(rows: DataFrame, candidates: DataFrame, min_accuracy: float = 0.6) -> DataFrame:
    """Rows of (target_id, bucket_ts, ...) with the model_uri that serves their target at that time.

    The accepted model trained last at or before the time serves; of several
    trained at once, the one of the largest URI. Rows before their target's first
    accepted model are left out. Rows and trainings are put in one order of time
    per target, so a row isn't joined with every model of its target.
    """
    models = gate(candidates, min_accuracy).where("accepted").select(
        "target_id", F.col("trained_at").alias("bucket_ts"), F.col("model_uri").alias("_trained"), F.lit(False).alias("_is_row"))
    timeline = rows.withColumn("_is_row", F.lit(True)).unionByName(models, allowMissingColumns=True)
    so_far = Window.partitionBy("target_id").orderBy("bucket_ts", "_is_row", "_trained").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (timeline.withColumn("model_uri", F.last("_trained", ignorenulls=True).over(so_far))
            .where("_is_row and model_uri is not null").drop("_is_row", "_trained"))


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows of (model_uri, features, ...) with the class that their model predicts."""
    return (rows.join(models.select("model_uri", "weights", "intercepts"), "model_uri")
            .withColumn("predicted", best_class(margins(F.col("weights"), F.col("intercepts"), F.col("features"))))
            .drop("weights", "intercepts"))


def in_service_skill(samples: DataFrame, stats: DataFrame, candidates: DataFrame, min_accuracy: float = 0.6,
                     cfg: RoadConfig = DEFAULT) -> DataFrame:
    """Per model, its hits while in service beside those of assuming that the speed class stays as it is.

    An accepted model serves from its training until that of the target's next
    one. Scored are the samples whose target has a stats row one bucket earlier.
    """
    before = stats.select(F.col("monitor_id").alias("target_id"),
                          (F.col("bucket_ts") + F.make_dt_interval(secs=F.lit(cfg.bucket_seconds))).alias("bucket_ts"),
                          speed_class(F.col("avg_speed"), cfg.class_width, cfg.num_classes).alias("unchanged"))
    served = in_service(samples.join(before, ["target_id", "bucket_ts"]), candidates, min_accuracy)
    scored = predict(served, candidates)
    return (scored.groupBy("target_id", "model_uri")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
                 F.count_if(F.col("unchanged") == F.col("label")).alias("n_unchanged"))
            .withColumn("accuracy", accuracy(F.col("n_correct"), F.col("n_scored")))
            .withColumn("baseline_accuracy", accuracy(F.col("n_unchanged"), F.col("n_scored")))
            .withColumn("better", F.col("n_correct") > F.col("n_unchanged")))


def model_history(candidates: DataFrame, min_accuracy: float = 0.6) -> DataFrame:
    """Every training run with run number, gate result, previous accuracy and current flag."""
    g = gate(candidates, min_accuracy)
    w = Window.partitionBy("target_id").orderBy("trained_at", "model_uri")
    cur = current_registry(candidates, min_accuracy).select("target_id", F.col("model_uri").alias("_cur"))
    return (g.withColumn("run_no", F.row_number().over(w).cast("int"))
            .withColumn("prev_accuracy", F.lag("accuracy").over(w))
            .join(cur, "target_id", "left")
            .select("model_uri", "target_id", "trained_at", "run_no", "accuracy", "accepted", "prev_accuracy",
                    F.coalesce(F.col("model_uri") == F.col("_cur"), F.lit(False)).alias("is_current")))


def weight_drift(candidates: DataFrame) -> DataFrame:
    """Distance of each run's weights and intercepts from the run before it."""
    w = Window.partitionBy("target_id").orderBy("trained_at", "model_uri")
    prev = (candidates.select("model_uri", "target_id", "trained_at", "weights", "intercepts")
            .withColumn("prev_model_uri", F.lag("model_uri").over(w))
            .withColumn("_pw", F.lag("weights").over(w))
            .withColumn("_pi", F.lag("intercepts").over(w))
            .where(F.col("prev_model_uri").isNotNull()))
    flat, pflat = F.flatten("weights"), F.flatten("_pw")

    def distance(a, b):
        sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))

    def row_sign(m):
        return F.transform(m, lambda r: F.signum(F.aggregate(r, F.lit(0.0), lambda acc, x: acc + x)))

    flips = F.aggregate(F.zip_with(row_sign(F.col("weights")), row_sign(F.col("_pw")),
                                   lambda a, b: F.when(a != b, 1).otherwise(0)),
                        F.lit(0), lambda acc, x: acc + x)
    return prev.select("model_uri", "target_id", "prev_model_uri",
                       distance(flat, pflat).alias("weight_distance"),
                       distance(F.col("intercepts"), F.col("_pi")).alias("intercept_distance"),
                       flips.cast("int").alias("class_flips"))
