"""Batch readers of the input tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadcast import schemas
from roadcast.session import apply_settings, ship_package


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class RoadTables:
    """Lazy access to the five input tables of one data folder.

    Creating it pins the session settings the jobs rely on (UTC session time
    zone, adaptive execution, dynamic partition overwrite), since store keys,
    minutes and days are all UTC.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_settings(spark)
        ship_package(spark)
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def speed_messages(self) -> DataFrame:
        return self._read("speed_messages")

    @property
    def monitor_links(self) -> DataFrame:
        return self._read("monitor_links")

    @property
    def store_snapshot(self) -> DataFrame:
        return self._read("store_snapshot")

    @property
    def model_store(self) -> DataFrame:
        return self._read("model_store")

    @property
    def forecast_requests(self) -> DataFrame:
        return self._read("forecast_requests")
