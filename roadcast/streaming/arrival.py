"""Minute statistics of a topic whose records carry no time, timed by their arrival.

Windows in append mode would hold the last minute back until a later record
comes. Here each micro-batch adds its own sums to a log instead, and readers add
them up, so every reading counts as soon as its batch is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadcast import schemas
from roadcast.operators import readings as rd
from roadcast.operators import stats as st
from roadcast.operators.readings import RECORD_KEY
from roadcast.sources.write_log import WriteLog
from roadcast.streaming.jobs import RECORDS, StreamRun, start_quarantine
from roadcast.streaming.memory import Memory
from roadcast.streaming.topic import stamp_arrival

SUMS = T.StructType([f for f in schemas.STATS.fields if f.name not in ("avg_speed", "day")])
BATCHES_PER_SNAPSHOT = 100


def _log(run: StreamRun) -> WriteLog:
    return WriteLog(run.path("arrival_sums"), SUMS)


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("monitor_id", "bucket_ts").agg(
        F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count"), F.max("write").alias("write"))


def start_arrival_sums(messages: DataFrame, run: StreamRun, delay: str = "60 minutes",
                       bucket_seconds: int = 60) -> StreamingQuery:
    """Add each batch's speed sums and vehicle counts per monitor and bucket to the log, once per batch id.

    A record delivered again within ``delay`` of its first arrival counts once.
    """
    log = _log(run)
    records = Memory(run.path("arrival_records"), RECORDS, "record_ts", delay)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = records.watermark(spark, batch_id)
        readings = records.unseen(rd.valid_readings(records.ahead(batch, before)), RECORD_KEY, before, batch_id)
        bucket = st.bucket_start(F.col("ts"), bucket_seconds).alias("bucket_ts")
        log.write(readings.groupBy("monitor_id", bucket).agg(
            F.sum("speed").alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count")), batch_id)
        if batch_id % BATCHES_PER_SNAPSHOT == BATCHES_PER_SNAPSHOT - 1:
            log.compact(spark, _added_up)
        watermark = records.advance(before, batch, "record_ts")
        records.keep(batch, watermark, batch_id)
        records.note(spark, watermark, batch_id)

    writer = (stamp_arrival(messages).writeStream.foreachBatch(add)
              .option("checkpointLocation", run.checkpoint("arrival_sums")))
    return run.start(writer, messages.sparkSession)


def read_arrival_stats(spark: SparkSession, run: StreamRun) -> DataFrame:
    """monitor_id, bucket_ts, speed_sum and vehicle_count of all minutes so far, without those of no positive sum."""
    return st.drop_empty_buckets(_added_up(_log(run).read(spark)).drop("write"))


def ingest_by_arrival(spark: SparkSession, messages: DataFrame, run: StreamRun, delay: str = "60 minutes",
                      bucket_seconds: int = 60) -> DataFrame:
    """Run the arrival and quarantine streams to completion and return the statistics."""
    for query in [start_arrival_sums(messages, run, delay, bucket_seconds),
                  start_quarantine(stamp_arrival(messages), run, delay)]:
        query.awaitTermination()
    return read_arrival_stats(spark, run)
