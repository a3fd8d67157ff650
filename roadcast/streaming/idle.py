"""Minute statistics that are complete even when the topic falls idle.

A watermark only moves with new records, so the last minutes before a silence
stay open until traffic returns. Here each monitor's open minutes are kept in
state under a timer of the wall clock: when nothing has come from the monitor
for a while, its minutes are closed without waiting for another record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from roadcast import schemas
from roadcast.operators import stats as st
from roadcast.session import ship_package
from roadcast.streaming.jobs import StreamRun, stream_readings

CLOSED = "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long"


class OpenMinutes(StatefulProcessor):
    """Sums per bucket of a monitor, given out once: when its newer readings are ``delay`` ahead, or when it is idle.

    Readings for buckets that were given out already are dropped.
    """

    def __init__(self, delay_seconds: int, idle_seconds: int, bucket_seconds: int):
        self.delay = delay_seconds * 1_000_000
        self.idle = idle_seconds * 1000
        self.step = bucket_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "buckets array<long>, sums array<long>, counts array<long>, newest long, "
                                                 "given long")

    def _state(self) -> tuple[dict[int, tuple[int, int]], int, int]:
        if not self.open.exists():
            return {}, 0, -1
        buckets, sums, counts, newest, given = self.open.get()
        return dict(zip(buckets, zip(sums, counts))), newest, given

    def _close(self, key, held: dict[int, tuple[int, int]], newest: int, given: int, until: int) -> Iterator[pd.DataFrame]:
        """Give out the buckets that end by ``until`` and remember the others."""
        done = sorted(bucket for bucket in held if bucket + self.step <= until)
        rows = [(key[0], bucket, *held.pop(bucket)) for bucket in done]
        self.open.update((list(held), [s for s, _ in held.values()], [n for _, n in held.values()], newest,
                          max(given, *done) if done else given))
        if rows:
            frame = pd.DataFrame(rows, columns=["monitor_id", "bucket_ts", "speed_sum", "vehicle_count"])
            yield frame.assign(bucket_ts=pd.to_datetime(frame["bucket_ts"], unit="us"))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held, newest, given = self._state()
        for frame in rows:
            for bucket, speed, last in frame[["bucket", "speed", "at"]].itertuples(index=False):
                newest = max(newest, last)
                if bucket > given:
                    total, count = held.get(bucket, (0, 0))
                    held[bucket] = total + speed, count + 1
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.idle)
        yield from self._close(key, held, newest, given, newest - self.delay)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held, newest, given = self._state()
        yield from self._close(key, held, newest, given, newest + self.step)

    def close(self) -> None:
        pass


def start_prompt_stats(messages: DataFrame, run: StreamRun, delay_seconds: int = 60, idle_seconds: int = 90,
                       bucket_seconds: int = 60) -> StreamingQuery:
    """Append each monitor's closed buckets to a day-partitioned table, the last ones of a silence included.

    A monitor's bucket closes when it has sent a reading ``delay_seconds`` after
    the bucket's end, or nothing at all for ``idle_seconds``. A late reading for
    a closed bucket is dropped. Runs on the processing-time trigger: a run that
    stops when all input is read leaves the timers to the next one.
    """
    ship_package(messages.sparkSession)
    at = F.unix_micros("ts")
    readings = stream_readings(messages, f"{delay_seconds} seconds").select(
        "monitor_id", (at - F.pmod(at, F.lit(bucket_seconds * 1_000_000))).alias("bucket"), F.col("speed").cast("long").alias("speed"),
        at.alias("at"))
    closed = readings.groupBy("monitor_id").transformWithStateInPandas(
        OpenMinutes(delay_seconds, idle_seconds, bucket_seconds), CLOSED, "Append", "ProcessingTime")
    writer = (st.drop_empty_buckets(st.with_stats_columns(closed)).writeStream.outputMode("append").format("parquet")
              .partitionBy("day").option("checkpointLocation", run.checkpoint("prompt_stats")).option("path", run.path("prompt_stats")))
    return run.start(writer, messages.sparkSession)


def read_prompt_stats(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.schema(schemas.STATS).parquet(run.path("prompt_stats")).select(*st.STATS_COLUMNS)
