from datetime import datetime, timedelta

from roadcast.operators import incidents
from roadcast.operators import models as mo

BASE = datetime(2026, 3, 9, 10, 0)
STATS = "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long, avg_speed double"


def _at(minute):
    return BASE + timedelta(minutes=minute)


def _minutes(monitor, speeds, first=0):
    return [(monitor, _at(first + i), 2 * v, 2, float(v)) for i, v in enumerate(speeds) if v is not None]


def test_jams_join_touching_episodes_of_linked_monitors(spark):
    episodes = spark.createDataFrame([
        ("b", _at(0), _at(5), 10), ("a", _at(5), _at(130), 20), ("c", _at(125), _at(140), 30),  # a chain over hours
        ("b", _at(131), _at(133), 1),  # a's neighbour again, a minute after a's episode
        ("d", _at(0), _at(5), 7),  # same time, no link
    ], "monitor_id string, start_ts timestamp, end_ts timestamp, vehicles long")
    links = spark.createDataFrame([("a", 0, "b"), ("a", 1, "c"), ("a", 1, "c"), ("a", 2, "a")],
                                  "target_id string, position int, monitor_id string")
    got = sorted(tuple(r) for r in incidents.network_jams(episodes, links).collect())
    assert got == [("b", _at(0), _at(140), 3, 3, 60), ("b", _at(131), _at(133), 1, 1, 1),
                   ("d", _at(0), _at(5), 1, 1, 7)]


def test_jams_without_any_touching_episodes(spark):
    episodes = spark.createDataFrame([("a", _at(0), _at(5), 10)],
                                     "monitor_id string, start_ts timestamp, end_ts timestamp, vehicles long")
    links = spark.createDataFrame([], "target_id string, position int, monitor_id string")
    assert [tuple(r) for r in incidents.network_jams(episodes, links).collect()] == [("a", _at(0), _at(5), 1, 1, 10)]


def test_slowdowns_are_judged_against_the_same_hour(spark):
    history = spark.createDataFrame(_minutes("a", [60, 100], -1440) + _minutes("a", [40], 60 - 1440), STATS)
    fresh = spark.createDataFrame(
        _minutes("a", [39, 39, 39, 39, 40, 39, 39, 39, 39, 39, None, 10])  # 40 is half of 80, so it ends the first run
        + _minutes("a", [30, 10, 10, 10, 10], 57)  # at 11:00 the typical speed is 40
        + _minutes("b", [1] * 9), STATS)
    got = [tuple(r) for r in incidents.unusual_slowdowns(fresh, history).orderBy("start_ts").collect()]
    assert got == [("a", _at(5), _at(9), 5, 10, 39.0, 80.0), ("a", _at(57), _at(61), 5, 10, 14.0, 80.0)]


def test_models_are_scored_only_while_in_service(spark):
    only = lambda c: ([[0.0] * 15 for _ in range(7)], [float(i == c) for i in range(7)])
    run = lambda uri, minute, correct, c: (uri, "t", _at(minute), 5, 10, correct, *only(c))
    candidates = spark.createDataFrame(
        [run("m1", 1, 9, 5), run("m2", 3, 6, 0), run("m3", 4, 7, 2), run("m4", 4, 8, 3)],  # m2 fails, m4 beats m3
        "model_uri string, target_id string, trained_at timestamp, n_train long, n_test long, n_correct long, "
        "weights array<array<double>>, intercepts array<double>")
    stats = spark.createDataFrame(_minutes("t", [50, 50, 55, 30, 35, None, 30, 20]), STATS)
    samples = spark.createDataFrame([("t", r.bucket_ts, int(r.avg_speed // 10), [0.0] * 15) for r in stats.collect()],
                                    "target_id string, bucket_ts timestamp, label int, features array<double>")
    got = sorted(tuple(r) for r in mo.in_service_skill(samples, stats, candidates).collect())
    assert got == [("t", "m1", 3, 2, 2, 2 / 3, 2 / 3, False), ("t", "m4", 2, 1, 1, 0.5, 0.5, False)]
