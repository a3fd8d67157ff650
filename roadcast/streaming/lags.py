"""Each monitor's last buckets, kept in the state of a stream.

A forecast for bucket T needs the speeds of the buckets before it. Monitors
don't send in every bucket, so a speed has to be remembered until it is too old.
The state holds that ring per monitor, and a timer hands it out again in buckets
in which the monitor itself sent nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, as state with timers must; their checkpoints note it."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


class SpeedRing(StatefulProcessor):
    """Rows (monitor_id, bucket_ts, speeds) for closed buckets; speeds[k - 1] is the mean k buckets earlier, or null."""

    def __init__(self, lags: int, bucket_seconds: int):
        self.lags = lags
        self.step = bucket_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.ring = handle.getValueState("ring", "ends array<long>, speeds array<double>, given long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = {}
        for frame in rows:  # a bucket's time is the last microsecond in it
            ends = (frame["closes"].astype("datetime64[us]").astype("int64") + 1) // 1000
            new.update(zip(ends.tolist(), frame["avg_speed"].tolist()))
        yield from self._given(key, new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._given(key, {}, timerValues.getCurrentWatermarkInMs())

    def _given(self, key, new: dict[int, float], watermark: int) -> Iterator[pd.DataFrame]:
        ends, speeds, given = self.ring.get() if self.ring.exists() else ([], [], -1)
        known = dict(zip(ends, speeds)) | new
        wanted = sorted({end + k * self.step for end in known for k in range(self.lags)})
        due = [at for at in wanted if given < at <= watermark]
        waiting = [at for at in wanted if at > watermark]
        if waiting:
            kept = {end: speed for end, speed in known.items() if end + (self.lags - 1) * self.step > watermark}
            self.ring.update((list(kept), list(kept.values()), watermark))
            self.handle.registerTimer(waiting[0])
        elif known:
            self.ring.clear()
        if due:
            yield pd.DataFrame({"monitor_id": [key[0]] * len(due), "bucket_ts": pd.to_datetime(due, unit="ms"),
                                "speeds": [[known.get(at - k * self.step) for k in range(self.lags)] for at in due]})

    def close(self) -> None:
        pass


def lagged_speeds(stats: DataFrame, lags: int = 3, bucket_seconds: int = 60) -> DataFrame:
    """The speeds before each closed bucket of a stream, for monitors that have any.

    ``stats`` has monitor_id, avg_speed and ``closes``, the event time of a closed
    bucket. Each monitor and bucket comes once, in the batch that closes the
    bucket before it. Start the stream inside ``rocksdb_state``.
    """
    return stats.select("monitor_id", "avg_speed", "closes").groupBy("monitor_id").transformWithStateInPandas(
        SpeedRing(lags, bucket_seconds), "monitor_id string, bucket_ts timestamp, speeds array<double>", "Append",
        "EventTime")
