from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from roadcast.functions.split import is_train
from roadcast.operators import features as fe
from roadcast.operators import models as mo
from roadcast.operators import stats as st

M = -59.0
CANDIDATES = ("model_uri string, target_id string, trained_at timestamp, n_train long, n_test long, "
              "n_correct long, weights array<array<double>>, intercepts array<double>")


def _fixed_weights():
    """weights[c][j] = 1 where j = c + 8: the margin of class c is feature c + 8."""
    return [[1.0 if j == c + 8 else 0.0 for j in range(15)] for c in range(7)]


def test_fixed_model_scoring_and_ties(spark):
    rows = spark.createDataFrame([
        ("0005", [30.0, 40.0, 50.0, M, 10.0, M, M, 45.0, M, M, 20.0, 25.0, 35.0, 55.0, 60.0]),
        ("0005", [M] * 10 + [30.0, 40.0, 50.0, M, 10.0]),
        ("0005", [M] * 15),
        ("0099", [M] * 15),
    ], "target_id string, features array<double>")
    models = spark.createDataFrame([("0005", "m1", _fixed_weights(), [0.0] * 7)],
                                   "target_id string, model_uri string, weights array<array<double>>, intercepts array<double>")
    got = [(r.predicted, r.model_uri) for r in mo.score(rows, models).collect()]
    assert sorted(got, key=str) == sorted([(6, "m1"), (4, "m1"), (0, "m1"), (None, None)], key=str)


def test_gate_and_latest_wins_registry(spark):
    w = _fixed_weights()
    c = spark.createDataFrame([
        ("u1", "0005", datetime(2019, 5, 29, 10), 1, 10, 7, w, [0.0] * 7),
        ("u2", "0005", datetime(2019, 5, 29, 11), 1, 20, 13, w, [0.0] * 7),
        ("u3", "0005", datetime(2019, 5, 29, 12), 1, 10, 6, w, [0.0] * 7),
        ("u4", "0015", datetime(2019, 5, 29, 10), 1, 0, 0, w, [0.0] * 7),
    ], CANDIDATES)
    gate = {r.model_uri: (r.accuracy, r.accepted) for r in mo.gate(c).collect()}
    assert gate == {"u1": (0.7, True), "u2": (0.65, True), "u3": (0.6, False), "u4": (None, False)}
    reg = [tuple(r) for r in mo.current_registry(c).collect()]
    assert reg == [("0005", "u2", datetime(2019, 5, 29, 11), 0.65, 2)]
    hist = {r.model_uri: (r.run_no, r.prev_accuracy, r.is_current) for r in mo.model_history(c).collect()}
    assert hist == {"u1": (1, None, False), "u2": (2, 0.7, True), "u3": (3, 0.65, False), "u4": (1, None, False)}
    drift = mo.weight_drift(c).collect()
    assert len(drift) == 2 and all(r.weight_distance == 0.0 and r.class_flips == 0 for r in drift)


def _learnable(spark, period):
    """monitors 0003-0007 report every minute, all at one speed that alternates."""
    base = datetime(2019, 5, 29, 0, 0)
    rows = [(f"000{m}", base + timedelta(minutes=i), 45 if (i // period) % 2 == 0 else 5, 1)
            for i in range(600) for m in range(3, 8)]
    stats = st.with_stats_columns(spark.createDataFrame(
        rows, "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long"))
    topo = spark.createDataFrame([("0005", p, f"000{3 + p}") for p in range(5)],
                                 "target_id string, position int, monitor_id string")
    samples = fe.training_samples(stats, topo, base, base + timedelta(minutes=599))
    complete = samples.where(~F.array_contains("features", M))
    return complete.withColumn("is_train", is_train(F.col("target_id"), F.col("bucket_ts")))


def test_split_is_repeatable(spark):
    df = spark.createDataFrame([("0005", datetime(2019, 5, 29, 10, i)) for i in range(60)],
                               "target_id string, bucket_ts timestamp")
    a = [r[0] for r in df.select(is_train(F.col("target_id"), F.col("bucket_ts"))).collect()]
    b = [r[0] for r in df.repartition(7).orderBy("bucket_ts").select(is_train(F.col("target_id"), F.col("bucket_ts"))).collect()]
    assert a == b and 0 < sum(a) < 60
