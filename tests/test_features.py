from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadcast.config import DEFAULT
from roadcast.operators import features as fe
from roadcast.operators import stats as st
from roadcast.operators import topology as tp

M = -59.0
LINKS = "target_id string, position int, monitor_id string"


def _topology(spark):
    rows = [("0005", p, f"000{3 + p}") for p in range(5)] + [("0015", p, f"00{13 + p}") for p in range(5)]
    return spark.createDataFrame(rows, LINKS)


def _stats(spark, shift=timedelta(0)):
    means = {  # minute -> monitor -> mean speed
        26: {"0003": 30, "0004": 40, "0005": 50, "0007": 10},
        27: {"0005": 45},
        28: {"0003": 20, "0004": 25, "0005": 35, "0006": 55, "0007": 60},
        29: {"0005": 39},
    }
    rows = [(m, datetime(2019, 5, 29, 10, minute) + shift, int(v), 1)
            for minute, per in means.items() for m, v in per.items()]
    return st.with_stats_columns(spark.createDataFrame(
        rows, "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long"))


EXPECTED = {
    26: (5, [M] * 15),
    27: (4, [M] * 10 + [30.0, 40.0, 50.0, M, 10.0]),
    28: (3, [M] * 5 + [30.0, 40.0, 50.0, M, 10.0] + [M, M, 45.0, M, M]),
    29: (3, [30.0, 40.0, 50.0, M, 10.0] + [M, M, 45.0, M, M] + [20.0, 25.0, 35.0, 55.0, 60.0]),
}


def _check_samples(samples, base):
    got = {int((r.bucket_ts - base).total_seconds() // 60): (r.target_id, r.label, r.features)
           for r in samples.collect()}
    assert set(got) == set(EXPECTED)
    for minute, (label, feats) in EXPECTED.items():
        assert got[minute] == ("0005", label, feats)


def test_samples_match_worked_example(spark):
    start, end = datetime(2019, 5, 29, 9, 32), datetime(2019, 5, 29, 10, 29)
    _check_samples(fe.training_samples(_stats(spark), _topology(spark), start, end), datetime(2019, 5, 29, 10, 0))


def test_samples_across_midnight(spark):
    shift = datetime(2019, 5, 30, 0, 1) - datetime(2019, 5, 29, 10, 29)
    start, end = datetime(2019, 5, 29, 9, 32) + shift, datetime(2019, 5, 29, 10, 29) + shift
    _check_samples(fe.training_samples(_stats(spark, shift), _topology(spark), start, end),
                   datetime(2019, 5, 29, 10, 0) + shift)


def test_forward_and_lookup_build_the_same_vectors(spark):
    start, end = datetime(2019, 5, 29, 10, 20), datetime(2019, 5, 29, 10, 31)
    stats, topo = _stats(spark), _topology(spark)
    forward = fe.feature_vectors(stats, topo, start, end)
    anchors = fe.range_anchors(topo.select("target_id").distinct(), start, end)
    lookup = fe.requested_features(anchors, stats, topo)
    a = sorted(map(tuple, forward.collect()))
    b = sorted(map(tuple, lookup.collect()))
    assert a == b and len(a) == 24
    at_1030 = [r for r in a if r[0] == "0005" and r[1].minute == 30][0]
    assert at_1030[2] == [M, M, 45.0, M, M] + [20.0, 25.0, 35.0, 55.0, 60.0] + [M, M, 39.0, M, M]


def test_anchor_range_has_58_minutes(spark):
    start, end = fe.training_window(datetime(2019, 5, 29, 10, 29), 60, 3)
    anchors = fe.range_anchors(_topology(spark).select("target_id").distinct(), start, end)
    assert anchors.count() == 116
    assert start == datetime(2019, 5, 29, 9, 32)


def test_topology_statuses(spark):
    links = spark.createDataFrame(
        [("a", p, f"m{p}") for p in range(5)] + [("a", 0, "m0")]
        + [("b", p, f"m{p}") for p in range(4)]
        + [("c", p, f"m{p}") for p in range(5)] + [("c", 1, "x")]
        + [("d", p, f"m{p}") for p in range(5)] + [("d", 7, "x")], LINKS)
    reporting = spark.createDataFrame([("m0",), ("m1",), ("m2",), ("m3",)], "monitor_id string")
    got = {r.target_id: (r.n_rows, r.n_links, r.status, r.silent_neighbours)
           for r in tp.validate_topology(links, reporting).collect()}
    assert got == {"a": (6, 5, "valid", 1), "b": (4, 4, "missing_position", 0),
                   "c": (6, 6, "conflicting_position", 2), "d": (6, 6, "bad_position", 2)}
    assert [r.target_id for r in tp.valid_targets(links).collect()] == ["a"]


def test_default_slots():
    assert DEFAULT.n_slots == 15


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_forecasts_are_sent_a_speed_once_not_once_per_lag(spark):
    stats = _stats(spark)
    anchors = stats.select(F.col("monitor_id").alias("target_id"), "bucket_ts")
    assert "Generate" not in _plan(fe.requested_features(anchors, stats, _topology(spark)))


def test_samples_read_the_stats_once_and_send_a_speed_once(spark, scratch):
    _stats(spark).write.parquet(scratch + "/stats")
    plan = _plan(fe.training_samples(spark.read.parquet(scratch + "/stats"), _topology(spark)))
    assert plan.count("] parquet") == 1 and "Generate" not in plan
