"""What a stream remembers from batch to batch, kept in tables.

A backlog is read as one batch. State that is updated row by row would hold every
record of it. Here a batch is deduplicated and summed as a whole, and only what a
later batch can still meet is kept: the rows ahead of the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.sources.write_log import WriteLog

BATCHES_PER_SNAPSHOT = 100
_WATERMARK = T.StructType([T.StructField("watermark", T.LongType())])


class Memory:
    """The watermark of a stream, in epoch microseconds, and the rows that it has seen ahead of it.

    Each batch adds to it once, under its id, after its results are stored. A
    batch that runs again finds what the batches before it left, so it gives the
    same results.
    """

    def __init__(self, folder: str, schema: T.StructType, time: str, delay: str):
        self.time = F.col(time)
        self.delay = F.expr(f"INTERVAL {delay}")
        self.names = schema.names
        self._rows = WriteLog(f"{folder}/recent", schema)
        self._watermarks = WriteLog(f"{folder}/watermarks", _WATERMARK)

    def watermark(self, spark: SparkSession, batch_id: int) -> int | None:
        """The watermark before this batch; none before the first."""
        if batch_id == 0:
            return None
        return self._watermarks.read(spark).where(F.col("write") < batch_id).agg(F.max("watermark")).first()[0]

    def advance(self, watermark: int | None, rows: DataFrame, time: str) -> int | None:
        """The watermark after these rows: the delay behind the newest one. It never goes back."""
        reached = rows.agg(F.unix_micros(F.max(time) - self.delay)).first()[0]
        return max((at for at in (watermark, reached) if at is not None), default=None)

    def ahead(self, rows: DataFrame, watermark: int | None) -> DataFrame:
        """The rows ahead of the watermark; all of them while there is none."""
        return rows if watermark is None else rows.where(self.time > F.timestamp_micros(F.lit(watermark)))

    def recent(self, spark: SparkSession, watermark: int, batch_id: int) -> DataFrame:
        """What earlier batches left and is still ahead of the watermark."""
        if batch_id % BATCHES_PER_SNAPSHOT == 0:
            self._rows.compact(spark, lambda rows: self.ahead(rows, watermark))
            self._watermarks.compact(spark, lambda rows: rows.where(F.col("write") >= batch_id - 1))
        return self.ahead(self._rows.read(spark).where(F.col("write") < batch_id), watermark).drop("write")

    def unseen(self, rows: DataFrame, key: list[str], watermark: int | None, batch_id: int) -> DataFrame:
        """Each of the batch's rows ahead of the watermark once, without those whose key an earlier batch had.

        Rows with the same key are copies, equal in all columns.
        """
        once = rows.distinct()
        if watermark is None:
            return once
        return once.join(self.recent(rows.sparkSession, watermark, batch_id).select(key), key, "left_anti")

    def keep(self, rows: DataFrame, watermark: int | None, batch_id: int) -> None:
        """Remember the batch's rows that later batches can still meet."""
        self._rows.write(self.ahead(rows, watermark).select(self.names), batch_id)

    def note(self, spark: SparkSession, watermark: int | None, batch_id: int) -> None:
        """Remember the watermark after this batch."""
        self._watermarks.write(spark.createDataFrame([(watermark,)], _WATERMARK), batch_id)
