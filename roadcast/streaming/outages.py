"""Events of monitors that fall silent and report again, from the live stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from roadcast.operators import readings as rd
from roadcast.session import ship_package
from roadcast.streaming.jobs import StreamRun

EVENTS = "monitor_id string, event_ts timestamp, kind string, last_seen timestamp"


class Silences(StatefulProcessor):
    """Events of one monitor, each once, as the watermark passes them.

    The state holds the spans of time in which the monitor kept reporting, with no
    gap longer than the silence. Those still open to late readings are few, however
    many readings they have.
    """

    def __init__(self, silence_seconds: int):
        self.silence = silence_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getValueState("spans", "starts array<long>, ends array<long>, given long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = (frame["ts"].astype("datetime64[us]").astype("int64").to_numpy() for frame in rows)
        yield from self._events(key, times, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._events(key, iter(()), timerValues.getCurrentWatermarkInMs() * 1000)

    def _joined(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The spans in order of time, those that are close enough as one."""
        order = np.argsort(first, kind="stable")
        first, last = first[order], np.maximum.accumulate(last[order])
        apart = np.flatnonzero(first[1:] - last[:-1] > self.silence) + 1
        return first[np.append(0, apart)], last[np.append(apart, len(last)) - 1]

    def _events(self, key, readings: Iterator[np.ndarray], watermark: int) -> Iterator[pd.DataFrame]:
        starts, ends, given = self.spans.get() if self.spans.exists() else ([], [], -1)
        first, last = np.array(starts, np.int64), np.array(ends, np.int64)
        for times in readings:  # each reading is a span of its own
            first, last = self._joined(np.concatenate([first, times]), np.concatenate([last, times]))
        silent = [(int(end) + self.silence, "silent", int(end)) for end in last]
        back = [(int(start), "back", int(end)) for start, end in zip(first[1:], last)]
        events = sorted(silent + back)
        keep = max(int((first <= watermark).sum()) - 1, 0)  # from the last span that no late reading can precede
        self.spans.update((first[keep:].tolist(), last[keep:].tolist(), max(given, watermark)))
        waiting = [at for at, _, _ in events if at > watermark]
        if waiting:
            self.handle.registerTimer(-(-waiting[0] // 1000))
        due = [event for event in events if given < event[0] <= watermark]
        if due:
            at, kind, seen = zip(*due)
            yield pd.DataFrame({"monitor_id": key[0], "event_ts": pd.to_datetime(at, unit="us"), "kind": kind,
                                "last_seen": pd.to_datetime(seen, unit="us")})

    def close(self) -> None:
        pass


def sensor_outages(spark: SparkSession, messages: DataFrame, run: StreamRun, silence_seconds: int = 600,
                   delay: str = "60 minutes") -> DataFrame:
    """Report when a monitor has sent nothing for the silence, and when it reports again; returns the events so far.

    An event comes once, when the watermark passes its time, also while the
    monitor is still down. The time before a monitor's first reading is no silence.
    Replayed deliveries change no span, so they need not be dropped first.
    """
    ship_package(spark)
    readings = rd.valid_readings(messages).select("monitor_id", "ts").withWatermark("ts", delay)
    events = readings.groupBy("monitor_id").transformWithStateInPandas(Silences(silence_seconds), EVENTS, "Append", "EventTime")
    writer = (events.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", run.checkpoint("outages")).option("path", run.path("outages")))
    run.start(writer, messages.sparkSession).awaitTermination()
    return spark.read.schema(EVENTS).parquet(run.path("outages"))
