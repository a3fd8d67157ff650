"""Session settings the jobs rely on.

Times are UTC throughout, so the session zone is pinned. Adaptive execution is
on so that Spark coalesces small shuffle partitions, splits skewed ones and
turns joins into broadcasts when the runtime size allows it.

A stored reading or statistics entry takes few bytes once compressed, but many
times that in memory. Tasks therefore read and fetch less than by Spark's
defaults, so that what one of them holds stays small however large the input.

Tables are written with zstd, which makes those of topic records a good third
smaller than Spark's default codec in the same time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roadcast",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings on an existing session."""
    for key, value in SETTINGS.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the roadcast package importable by the Python workers.

    Jobs that run Python on executors (grouped model fits, report number
    formatting, hash store clients) need the package there. On a local
    master, where the Python workers may start in another working directory,
    a zip of the package is added with ``addPyFile`` once per context. On a
    cluster the package is expected on the executors already (installed, or
    shipped with ``--py-files``), so nothing is written on the driver.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadcast-pyfiles-"), "roadcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
