"""Saved models and the model registry.

Models are saved as rows of a parquet table partitioned by ``version``
(``yyyyMMddHHmmss`` of the training run), one row per target with its
weights. The registry is a log of numbered writes of (target_id, trained_at,
model_uri, accuracy, version); a target's current model is that of the highest
number, as an overwritten pointer would be. Trainings that finish at the same
time get different numbers, so one of them is the later whatever their clocks
say. A model is registered only after it has been written, so a pointer never
names a model that does not exist.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.sources.write_log import WriteLog, latest

REGISTRY = T.StructType([
    T.StructField("target_id", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("model_uri", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("version", T.StringType()),
])


def models_dir(root: str) -> str:
    return os.path.join(root, "models")


def registry_dir(root: str) -> str:
    return os.path.join(root, "registry")


def save_models(models: DataFrame, directory: str, version: str) -> None:
    """Save models (target_id, model_uri, trained_at, weights, intercepts, ...) as a version; a rerun replaces its own."""
    (models.select("target_id", "model_uri", "trained_at", "n_train", "weights", "intercepts")
     .withColumn("version", F.lit(version)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(directory))


def load_models(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(directory)


def register(rows: DataFrame, directory: str, version: str) -> int:
    """Register the models (target_id, trained_at, model_uri, accuracy) of a version and return the write's number."""
    return WriteLog(directory, REGISTRY).write(rows.withColumn("version", F.lit(version)))


def read_registry(spark: SparkSession, directory: str) -> DataFrame:
    """All registered models with their version and the number of their write; no rows before the first."""
    return WriteLog(directory, REGISTRY).read(spark)


def current_pointers(registry: DataFrame) -> DataFrame:
    """Latest registered model per target."""
    return latest(registry, "target_id").select("target_id", "model_uri", "trained_at", "accuracy")


def load_current_models(spark: SparkSession, models_directory: str, registry_directory: str) -> DataFrame:
    """Weights of each target's currently registered model (target_id, model_uri, weights, ...)."""
    current = current_pointers(read_registry(spark, registry_directory)).select("target_id", "model_uri")
    return load_models(spark, models_directory).join(current, ["target_id", "model_uri"], "left_semi")
