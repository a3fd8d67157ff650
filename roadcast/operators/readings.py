"""Topic records to typed readings, rejects and deduplicated records.

A topic record is identified by (topic_partition, msg_offset); replayed
deliveries are exact copies of a record. Payloads are decoded before copies
are collapsed, so the shuffle that removes copies carries only the narrow
typed columns, never the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions import payload

RECORD_KEY = ["topic_partition", "msg_offset"]


def decode_records(messages: DataFrame) -> DataFrame:
    """Every row of the topic with its decoded monitor_id, speed and reason."""
    narrow = messages.select("topic_partition", "msg_offset", "record_ts", "value")
    return payload.decode(narrow, "value")


def valid_readings(messages: DataFrame) -> DataFrame:
    """Typed readings of every delivered row, copies included."""
    return (decode_records(messages)
            .where(F.col("reason").isNull())
            .select("topic_partition", "msg_offset", "monitor_id",
                    F.col("record_ts").alias("ts"), "speed"))


class InvalidRecords(ValueError):
    """Raised by ``parse_readings(..., on_error="fail")`` when a record is invalid."""


def parse_readings(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """One typed reading per distinct record with a valid payload.

    Columns: topic_partition, msg_offset, monitor_id, ts, speed. Copies of a
    record are equal in every column, so a distinct over the typed columns (a
    hash aggregate with map-side combine) removes them.

    ``on_error="drop"`` leaves invalid records to ``reject_records``;
    ``on_error="fail"`` raises ``InvalidRecords`` when any record is invalid,
    as a decoder that throws on bad input would.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    if on_error == "fail":
        bad = decode_records(messages).where(F.col("reason").isNotNull()).select("reason").limit(1).collect()
        if bad:
            raise InvalidRecords(f"invalid topic record: {bad[0]['reason']}")
    return valid_readings(messages).distinct()


def reject_records(messages: DataFrame) -> DataFrame:
    """One row per distinct record whose payload yields no reading, with the reason."""
    return (decode_records(messages)
            .where(F.col("reason").isNotNull())
            .select("topic_partition", "msg_offset", "record_ts", "reason", "value")
            .distinct())


def deduplicate_records(messages: DataFrame) -> DataFrame:
    """One row per distinct record with the number of delivered copies."""
    return (messages.groupBy(*RECORD_KEY, "record_ts", "msg_key", "value")
            .agg(F.count(F.lit(1)).alias("n_copies")))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as keyless JSON messages in the sensors' canonical format."""
    return readings.select(
        F.col("topic_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        "ts",
        F.lit(None).cast("string").alias("msg_key"),
        payload.encode(F.col("monitor_id"), F.col("speed")).alias("value"),
    )
