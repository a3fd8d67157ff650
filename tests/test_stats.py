from datetime import datetime

from pyspark.sql import functions as F

from roadcast.functions.speed import speed_class, verdict
from roadcast.operators import stats as st


def _readings(spark, rows):
    data = [(0, i, m, datetime(2019, 5, 29, *t), s) for i, (m, t, s) in enumerate(rows)]
    return spark.createDataFrame(data, "topic_partition int, msg_offset long, monitor_id string, ts timestamp, speed int")


def test_minute_stats_filter_on_sum(spark):
    r = _readings(spark, [
        ("0001", (10, 0, 0), 38), ("0001", (10, 0, 59), 48), ("0001", (10, 1, 0), 15),
        ("0002", (10, 0, 10), 0), ("0002", (10, 0, 20), 0),
        ("0003", (10, 0, 5), 0), ("0003", (10, 0, 6), 40), ("0003", (10, 0, 7), 60),
        ("0004", (10, 0, 30), -5), ("0004", (10, 0, 31), 20),
    ])
    out = {(x.monitor_id, x.bucket_ts.minute): (x.speed_sum, x.vehicle_count, x.avg_speed)
           for x in st.bucket_stats(r).collect()}
    assert out == {("0001", 0): (86, 2, 43.0), ("0001", 1): (15, 1, 15.0),
                   ("0003", 0): (100, 3, 100 / 3), ("0004", 0): (15, 2, 7.5)}


def test_copies_count_once(spark):
    r = _readings(spark, [("0001", (10, 0, 0), 38), ("0001", (10, 0, 30), 40)])
    doubled = r.unionByName(r).unionByName(r.where("msg_offset = 0"))
    row = st.bucket_stats(doubled).collect()[0]
    assert (row.speed_sum, row.vehicle_count) == (78, 2)


def test_readings_are_shuffled_once(spark):
    r = _readings(spark, [("0001", (10, 0, 0), 38), ("0001", (10, 0, 30), 40)])
    plan = st.bucket_stats(r)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_classes_and_verdicts(spark):
    means = [0.5, 9.99, 10.0, 39.99, 40.0, 59.99, 60.0, 250.0, None]
    df = spark.createDataFrame([(m,) for m in means], "m double")
    cls = speed_class(F.col("m"))
    got = [(r[0], r[1]) for r in df.select(cls, verdict(cls)).collect()]
    assert got == [(0, "congested"), (0, "congested"), (1, "congested"), (3, "congested"), (4, "clear"),
                   (5, "clear"), (6, "clear"), (6, "clear"), (None, None)]


def test_hourly_bucket_is_not_a_rollup(spark):
    r = _readings(spark, [("0001", (10, 0, 0), -5), ("0001", (10, 30, 0), 10)])
    minute = st.bucket_stats(r, 60)
    hour = st.bucket_stats(r, 3600)
    assert minute.count() == 1
    assert [(x.speed_sum, x.vehicle_count) for x in hour.collect()] == [(5, 2)]


def test_merge_prefers_fresh_rows(spark):
    base = st.with_stats_columns(spark.createDataFrame(
        [("a", datetime(2026, 3, 8, 1, 0), 10, 1), ("b", datetime(2026, 3, 8, 1, 0), 20, 2)],
        "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long"))
    fresh = st.with_stats_columns(spark.createDataFrame(
        [("a", datetime(2026, 3, 8, 1, 0), 99, 3), ("c", datetime(2026, 3, 8, 1, 1), 5, 1)],
        "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long"))
    got = {(r.monitor_id, r.speed_sum, r.source) for r in st.merge_stats(base, fresh).collect()}
    assert got == {("a", 99, "topic"), ("b", 20, "store"), ("c", 5, "topic")}
