"""Forecast jobs: requests to forecasts, stored in a table and the hash store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import schemas
from roadcast.config import DEFAULT, RoadConfig
from roadcast.functions.speed import is_clear, speed_class, verdict
from roadcast.operators import features as fe
from roadcast.operators import models as mo
from roadcast.operators import requests as rq
from roadcast.operators import stats as st
from roadcast.operators import store as so
from roadcast.operators import topology as tp
from roadcast.plans import ingest
from roadcast.sources.hashstore import FolderHashStore
from roadcast.sources.tables import RoadTables
from roadcast.sources.workspace import fresh_dir, written
from roadcast.sources.write_log import WriteLog, latest

FORECAST_COLUMNS = ["target_id", "bucket_ts", "speed_class", "verdict", "model_uri"]


def _topology(tables: RoadTables, cfg: RoadConfig = DEFAULT) -> DataFrame:
    """Valid neighbour lists, computed once for the joins of one job."""
    return tp.valid_topology(tables.monitor_links, cfg.positions).persist()


def _classified(tables: RoadTables, cfg: RoadConfig = DEFAULT,
                topology: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    topology = _topology(tables, cfg) if topology is None else topology
    targets = topology.select("target_id").distinct()
    return rq.classify_requests(tables.forecast_requests, targets), targets


def forecast_request_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct target and minute pairs asked by valid requests."""
    classified, targets = _classified(RoadTables(spark, data_dir))
    return rq.request_minutes(classified, targets)


def forecast_request_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine table of the requests that cannot be served, with the reason."""
    classified, _ = _classified(RoadTables(spark, data_dir))
    out_dir = out_dir or fresh_dir(spark, "request_rejects")
    rq.request_rejects(classified).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def forecast(anchors: DataFrame, stats: DataFrame, topology: DataFrame, models: DataFrame,
             cfg: RoadConfig = DEFAULT) -> DataFrame:
    """Class, verdict and model of each (target_id, bucket_ts) anchor.

    Asking for an anchor twice gives one row; the model is the target's current
    one whatever the minute. Without a model the class,
    verdict and model_uri are null.
    """
    feats = fe.requested_features(anchors, stats, topology, cfg)
    scored = mo.score(feats, models)
    return scored.select("target_id", "bucket_ts", F.col("predicted").alias("speed_class"),
                         verdict(F.col("predicted"), cfg.clear_above).alias("verdict"), "model_uri")


def _forecast_requests(spark: SparkSession, data_dir: str, stats: DataFrame) -> DataFrame:
    tables = RoadTables(spark, data_dir)
    topology = _topology(tables)
    classified, targets = _classified(tables, topology=topology)
    minutes = rq.request_minutes(classified, targets).select("target_id", "bucket_ts")
    models = mo.current_models(tables.model_store)
    return forecast(minutes, stats, topology, models)


def write_forecasts(forecasts: DataFrame, table_dir: str) -> None:
    """Add forecasts to a log; readers take the latest per target and minute."""
    WriteLog(table_dir, schemas.FORECASTS).write(forecasts)


def latest_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest(WriteLog(table_dir, schemas.FORECASTS).read(spark), "target_id", "bucket_ts").select(*FORECAST_COLUMNS)


def compact_forecasts(spark: SparkSession, table_dir: str) -> None:
    """Fold the log of earlier runs, so that reading it doesn't take longer with every run."""
    WriteLog(table_dir, schemas.FORECASTS).compact(spark, lambda rows: latest(rows, "target_id", "bucket_ts"))


def forecast_requested(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Forecast every requested minute and target from the store stats and current models.

    Unusable requests go to a quarantine table; forecasts are appended to a
    forecast table read latest-wins by target and minute, and written into
    the hash store's forecast layout over the dump's earlier forecasts.
    """
    root = root or fresh_dir(spark, "forecasts")
    tables = RoadTables(spark, data_dir)
    classified, _ = _classified(tables)
    rq.request_rejects(classified).write.mode("overwrite").parquet(os.path.join(root, "rejects"))
    forecasts = _forecast_requests(spark, data_dir, so.import_stats(tables.store_snapshot))
    write_forecasts(forecasts, os.path.join(root, "table"))
    result = latest_forecasts(spark, os.path.join(root, "table"))
    store = FolderHashStore(os.path.join(root, "hash_store"))
    store.write(so.forecast_entries(tables.store_snapshot))
    store.write(so.forecast_entries_of(result))
    return result


def forecast_with_live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts from the store stats merged with fresh minute stats of the topic."""
    tables = RoadTables(spark, data_dir)
    fresh = written(ingest.minute_stats(spark, data_dir), "minute-stats")
    stats = st.merge_stats(so.import_stats(tables.store_snapshot), fresh)
    return _forecast_requests(spark, data_dir, stats)


def forecast_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested minute: targets forecast clear, congested or not at all."""
    f = _forecast_requests(spark, data_dir, so.import_stats(RoadTables(spark, data_dir).store_snapshot))
    return f.groupBy("bucket_ts").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.count_if(F.col("verdict") == "clear").alias("n_clear"),
        F.count_if(F.col("verdict") == "congested").alias("n_congested"),
        F.count_if(F.col("verdict").isNull()).alias("n_unknown"))


def forecast_store_upsert(spark: SparkSession, data_dir: str, store: FolderHashStore | None = None) -> DataFrame:
    """The store's forecast layout after writing the requested forecasts over the dump's."""
    tables = RoadTables(spark, data_dir)
    forecasts = _forecast_requests(spark, data_dir, so.import_stats(tables.store_snapshot))
    store = store or FolderHashStore(fresh_dir(spark, "forecast_store"))
    store.write(so.forecast_entries(tables.store_snapshot))
    store.write(so.forecast_entries_of(forecasts))
    return store.read(spark)


def store_forecast_history_accuracy(spark: SparkSession, data_dir: str, cfg: RoadConfig = DEFAULT) -> DataFrame:
    """Earlier forecasts in the store checked against the target's actual class."""
    tables = RoadTables(spark, data_dir)
    past = so.import_forecasts(tables.store_snapshot)
    actual = so.import_stats(tables.store_snapshot).select(
        F.col("monitor_id").alias("target_id"), "bucket_ts",
        speed_class(F.col("avg_speed"), cfg.class_width, cfg.num_classes).alias("actual"))
    j = past.join(actual, ["target_id", "bucket_ts"], "left")
    has = F.col("actual").isNotNull()
    agg = j.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_if(has).alias("n_with_actual"),
        F.count_if(has & (F.col("speed_class") == F.col("actual"))).alias("n_correct"),
        F.count_if(has & (is_clear(F.col("speed_class"), cfg.clear_above) == is_clear(F.col("actual"), cfg.clear_above)))
        .alias("n_verdict_correct"))
    return agg.withColumn("accuracy", mo.accuracy(F.col("n_correct"), F.col("n_with_actual")))
