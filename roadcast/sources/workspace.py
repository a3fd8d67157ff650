"""Shared work folders for tables, quarantines and stream checkpoints.

Jobs that write put their output under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage that survives the loss of an
executor). Each run takes a new, uniquely named sub-folder, so no run ever
needs to delete anything it did not create.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_MASTERS = ("local",)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a local master without a setting, a private temporary folder is set so
    that tests and single-machine runs work; on a cluster the setting is
    required, because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith(_LOCAL_MASTERS):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadcast-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running roadcast jobs")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "roadcast", name, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared work folder and read back: later steps neither repeat its work nor lose it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, schema, path: str) -> DataFrame:
    """The parquet table in a folder that jobs write to; no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cut_lineage(df):
    """Materialise a frame in the shared checkpoint folder and return it.

    Used between long iterative stages so a lost executor does not force a
    recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
