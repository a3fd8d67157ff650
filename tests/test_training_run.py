"""The training run end to end on a small learnable data folder built by the test."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from roadcast import schemas
from roadcast.plans import modeling
from roadcast.sources import model_store


def _write(folder, name, columns):
    schema = pa.schema([(f.name, {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(),
                                  "timestamp": pa.timestamp("us", tz="UTC"),
                                  "array<double>": pa.list_(pa.float64()),
                                  "array<array<double>>": pa.list_(pa.list_(pa.float64()))}[f.dataType.simpleString()])
                        for f in schemas.TABLES[name].fields])
    pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"{name}.parquet"))


def _learnable_folder(folder):
    """Monitors 0003-0007 report every minute of 2026-03-08 14:00-23:59, all at 45 or 5 by turns."""
    start = datetime(2026, 3, 8, 14, 0)
    keys, fields, values = [], [], []
    for i in range(600):
        t = start + timedelta(minutes=i)
        for m in range(3, 8):
            keys.append(t.strftime("%Y%m%d") + f"_000{m}")
            fields.append(t.strftime("%H%M"))
            values.append(f"{45 if i % 2 == 0 else 5}_1")
    _write(folder, "store_snapshot", {"hash_key": keys, "field": fields, "value": values})
    _write(folder, "monitor_links", {"target_id": ["0005"] * 5, "position": list(range(5)),
                                     "monitor_id": [f"000{3 + p}" for p in range(5)]})
    _write(folder, "model_store", {
        "model_uri": ["store://0009_1", "store://0009_2"], "target_id": ["0009"] * 2,
        "trained_at": [datetime(2026, 3, 4), datetime(2026, 3, 5)], "n_train": [9, 9], "n_test": [10, 10],
        "n_correct": [9, 1], "weights": [[[0.0] * 15] * 7] * 2, "intercepts": [[0.0] * 7] * 2})
    _write(folder, "speed_messages", {f.name: [] for f in schemas.SPEED_MESSAGES.fields})
    _write(folder, "forecast_requests", {f.name: [] for f in schemas.FORECAST_REQUESTS.fields})


def test_new_models_are_published_and_others_keep_theirs(spark, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    _learnable_folder(data)
    root = os.path.join(scratch, "run")
    modeling.train_target_models(spark, data, root=root)
    out = modeling.train_target_models(spark, data, root=root).collect()
    assert len(out) == 1
    r = out[0]
    assert r.target_id == "0005" and r.n_train + r.n_test == 600
    assert r.accuracy > 0.9 and r.published and r.model_uri.endswith("0005_20260308235900")
    saved = model_store.load_current_models(spark, model_store.models_dir(root), model_store.registry_dir(root)).collect()
    assert sorted((m.target_id, m.model_uri) for m in saved) == [("0005", r.model_uri), ("0009", "store://0009_1")]
    assert len(saved[0].weights) == 7 and len(saved[0].weights[0]) == 15
    from roadcast.sources.hashstore import FolderHashStore

    pointers = FolderHashStore(os.path.join(root, "hash_store")).read(spark).collect()
    assert sorted(tuple(p) for p in pointers) == [("model", "0005", r.model_uri), ("model", "0009", "store://0009_1")]
    report = os.path.join(root, "report", "target_id=0005")
    lines = open([os.path.join(report, f) for f in os.listdir(report) if f.endswith(".txt")][0]).read().splitlines()
    assert len(lines) == 601
    assert lines[0].startswith("(") and lines[-1] == repr(r.accuracy)


def test_retraining_uses_fresh_traffic_and_keeps_models_without_a_successor(spark, scratch):
    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    os.makedirs(data)
    _learnable_folder(data)
    # Made-up fresh readings: minutes after the stored ones, one record each.
    times = [datetime(2026, 3, 9, 8, 0) + timedelta(minutes=i) for i in range(50)]
    _write(data, "speed_messages", {
        "topic_partition": [0] * 50, "msg_offset": list(range(50)), "record_ts": times, "msg_key": [None] * 50,
        "value": ['{"monitor_id":"0005","speed":"%03d"}' % (45 if i % 2 == 0 else 5) for i in range(50)]})
    runs = [{r.target_id: r for r in modeling.retrain_on_fresh_traffic(spark, data, root=root).collect()} for _ in range(2)]
    for rows in runs:
        fresh, kept = rows["0005"], rows["0009"]
        assert len(rows) == 2 and fresh.n_train + fresh.n_test == 650
        assert fresh.published and fresh.previous_uri is None and fresh.accuracy == fresh.n_correct / fresh.n_test
        assert tuple(kept)[1:] == (0, 0, None, None, False, "store://0009_1", "store://0009_1")
    assert runs[0]["0005"].current_uri != runs[1]["0005"].current_uri
    saved = model_store.load_current_models(spark, model_store.models_dir(root), model_store.registry_dir(root)).collect()
    assert {(m.target_id, m.model_uri) for m in saved} == {(t, r.current_uri) for t, r in runs[1].items()}
