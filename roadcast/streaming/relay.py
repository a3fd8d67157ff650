"""Relaying the raw topic to a clean one: every vehicle once, in the sensors' own format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast import schemas
from roadcast.functions import payload
from roadcast.operators import readings as rd
from roadcast.sources.write_log import WriteLog
from roadcast.streaming.jobs import StreamRun, start_quarantine
from roadcast.streaming.memory import Memory

VEHICLE = T.StructType([f for f in schemas.READINGS.fields if f.name in ("monitor_id", "speed", "ts")])


def clean_topic(run: StreamRun) -> WriteLog:
    """The log that the relay publishes to; its rows are topic records."""
    return WriteLog(run.path("clean_topic"), schemas.SPEED_MESSAGES)


def relay_clean_messages(spark: SparkSession, messages: DataFrame, run: StreamRun, delay: str = "60 minutes") -> DataFrame:
    """Publish each valid reading of the stream once, without key, and return all records published so far.

    Readings of one monitor with equal speed and time are one vehicle that was
    sent again, whatever partition, offset or layout they came in. A batch is
    published as a whole under its id, so one that runs again after a stop adds
    nothing. Rejected records go to the quarantine table.
    """
    topic = clean_topic(run)
    vehicles = Memory(run.path("relayed_vehicles"), VEHICLE, "ts", delay)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sent = rd.valid_readings(batch).select(VEHICLE.names)
        before = vehicles.watermark(batch.sparkSession, batch_id)
        readings = vehicles.unseen(vehicles.ahead(sent, before), VEHICLE.names, before, batch_id)
        place = F.monotonically_increasing_id()  # the task in the upper bits, the row in the lower 33
        topic.write(readings.select(
            F.shiftright(place, 33).cast("int").alias("topic_partition"),
            (F.lit(batch_id).cast("long") * 2**33 + place.bitwiseAND(F.lit(2**33 - 1))).alias("msg_offset"),
            F.col("ts").alias("record_ts"), F.lit(None).cast("string").alias("msg_key"),
            payload.encode(F.col("monitor_id"), F.col("speed")).alias("value")), batch_id)
        watermark = vehicles.advance(before, topic.read(batch.sparkSession).where(F.col("write") == batch_id), "record_ts")
        vehicles.keep(sent, watermark, batch_id)
        vehicles.note(batch.sparkSession, watermark, batch_id)

    writer = messages.writeStream.foreachBatch(publish).option("checkpointLocation", run.checkpoint("clean_topic"))
    for query in [run.start(writer, messages.sparkSession), start_quarantine(messages, run, delay)]:
        query.awaitTermination()
    return topic.read(spark).drop("write")
