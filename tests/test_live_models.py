"""Streams timed by arrival, and forecasts by the models in service."""

import os
import time
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadcast import schemas
from roadcast.operators import models as mo
from roadcast.streaming import arrival, idle

T0 = datetime(2026, 3, 9, 10, 0)
LINKS = "target_id string, position int, monitor_id string"


def _land(folder, name, rows, first_offset=0):
    """Write records (time, monitor, speed) as one parquet file in the watched folder."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table({
        "topic_partition": pa.array([0] * len(rows), pa.int32()),
        "msg_offset": pa.array(range(first_offset, first_offset + len(rows)), pa.int64()),
        "record_ts": pa.array([t and pd.Timestamp(t, tz="UTC") for t, _, _ in rows], pa.timestamp("us", tz="UTC")),
        "msg_key": pa.array([None] * len(rows), pa.string()),
        "value": pa.array(['{"monitor_id":"%s","speed":"%03d"}' % (m, s) for _, m, s in rows], pa.string()),
    }), os.path.join(folder, name))


def _totals(stats):
    totals = {}
    for r in stats.collect():
        speed, count = totals.get(r.monitor_id, (0, 0))
        totals[r.monitor_id] = speed + r.speed_sum, count + r.vehicle_count
    return totals


def _model(uri, trained_at, winner):
    """A model that always predicts one class."""
    return uri, "t", trained_at, 9, 10, 9, [[0.0] * 15] * 7, [1.0 if c == winner else 0.0 for c in range(7)]


def test_models_in_service_are_found_by_time(spark):
    at = lambda m: T0 + timedelta(minutes=m)
    models = spark.createDataFrame([_model("a", at(2), 0), _model("c", at(5), 0), _model("b", at(5), 0)], schemas.MODEL_STORE)
    rows = spark.createDataFrame([("t", at(m), m) for m in (1, 2, 4, 5, 9)] + [("other", at(9), 0)],
                                 "target_id string, bucket_ts timestamp, n int")
    assert sorted((r.n, r.model_uri) for r in mo.in_service(rows, models).collect()) == [
        (2, "a"), (4, "a"), (5, "c"), (9, "c")]
