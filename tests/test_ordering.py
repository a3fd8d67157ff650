import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadcast.operators import quality as q
from roadcast.operators import requests as rq
from roadcast.operators.ordering import prefix_max_before, top_k


def test_prefix_max_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(p, o, rnd.randint(0, 1000)) for p in range(3) for o in rnd.sample(range(5000), 400)]
    df = spark.createDataFrame(rows, "p int, o long, v long")
    for block_size, levels in ((97, 1), (7, 2), (3, 3)):
        got = {(r.p, r.o): r.prev_max
               for r in prefix_max_before(df, "p", "o", "v", block_size=block_size, levels=levels).collect()}
        for p, o, _ in rows:
            earlier = [v for (pp, oo, v) in rows if pp == p and oo < o]
            assert got[(p, o)] == (max(earlier) if earlier else None)


def test_top_k_matches_sort(spark):
    rnd = random.Random(5)
    rows = [(d, f"m{m:03d}", rnd.randint(1, 20)) for d in range(3) for m in range(60)]
    df = spark.createDataFrame(rows, "d int, m string, n long")
    got = sorted((r.d, r.rank, r.m) for r in top_k(df, ["d"], [F.desc("n"), F.asc("m")], 10, salt_col="m", salts=7).collect())
    want = []
    for d in range(3):
        ranked = sorted([r for r in rows if r[0] == d], key=lambda r: (-r[2], r[1]))[:10]
        want += [(d, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def _readings(spark, rows):
    return spark.createDataFrame([(0, i, m, ts, s) for i, (m, ts, s) in enumerate(rows)],
                                 "topic_partition int, msg_offset long, monitor_id string, ts timestamp, speed int")


def test_exact_percentiles_match_definition(spark):
    rnd = random.Random(7)
    base = datetime(2026, 3, 9)
    rows = [(f"m{m}", base + timedelta(seconds=rnd.randint(0, 86399)), rnd.choice([-5, 0, 3, 40, 40, 55, 90]))
            for m in range(4) for _ in range(rnd.randint(1, 60))]
    got = {r.monitor_id: (r.n_readings, r.p50, r.p85)
           for r in q.exact_percentiles(_readings(spark, rows), {"p50": 50, "p85": 85}).collect()}
    for m in {r[0] for r in rows}:
        speeds = sorted(s for mm, _, s in rows if mm == m)
        n = len(speeds)
        pick = lambda p: min(s for s in speeds if sum(1 for x in speeds if x <= s) * 100 >= p * n)
        assert got[m] == (n, pick(50), pick(85))


def test_silent_gaps_and_episodes(spark):
    base = datetime(2026, 3, 9, 0, 0)
    minutes = [0, 1, 2, 14, 15, 40]
    rows = [("a", base + timedelta(minutes=m, seconds=5), 10) for m in minutes]
    gaps = [(r.gap_start, r.gap_end, r.silent_minutes) for r in q.silent_gaps(_readings(spark, rows)).orderBy("gap_start").collect()]
    assert gaps == [(base + timedelta(minutes=3), base + timedelta(minutes=14), 11),
                    (base + timedelta(minutes=16), base + timedelta(minutes=40), 24)]
    stats = spark.createDataFrame(
        [("a", base + timedelta(minutes=m), 10 * v, 1, float(10 * v)) for m, v in
         [(0, 2), (1, 1), (2, 5), (3, 2), (5, 1), (6, 3)]],
        "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long, avg_speed double")
    eps = [(r.start_ts.minute, r.end_ts.minute, r.n_minutes, r.min_avg_speed)
           for r in q.congestion_episodes(stats).orderBy("start_ts").collect()]
    assert eps == [(0, 1, 2, 10.0), (3, 3, 1, 20.0), (5, 6, 2, 10.0)]


def test_request_parsing(spark):
    # Requests made up for the test.
    reqs = spark.createDataFrame([
        (1, None, "2026-03-08 10:29", "0005"), (2, None, " 2026-03-08 9:05:59 ", None),
        (3, None, "2026/03/08 10:29", "0005"), (4, None, "2026-03-08T10:29", "0005"),
        (5, None, "2026-02-30 10:29", "0005"), (6, None, "2026-03-08 24:00", "0005"),
        (7, None, "   ", "0005"), (8, None, None, None), (9, None, "2026-03-08 10:29", "9999"),
        (1, None, "2026-03-08 10:29", "0005"), (10, datetime(2026, 3, 8), "2026-03-08 10:29", None),
    ], "request_id long, submitted_at timestamp, at_text string, target_id string")
    targets = spark.createDataFrame([("0005",), ("0015",)], "target_id string")
    c = rq.classify_requests(reqs, targets)
    reasons = {r.request_id: r.reason for r in rq.request_rejects(c).collect()}
    assert reasons == {3: "bad_time", 4: "bad_time", 5: "bad_time", 6: "bad_time", 7: "no_time", 8: "no_time",
                       9: "unknown_target"}
    mins = {(r.target_id, r.bucket_ts, r.n_requests) for r in rq.request_minutes(c, targets).collect()}
    assert mins == {("0005", datetime(2026, 3, 8, 10, 29), 2), ("0015", datetime(2026, 3, 8, 10, 29), 1),
                    ("0005", datetime(2026, 3, 8, 9, 5), 1), ("0015", datetime(2026, 3, 8, 9, 5), 1)}


def test_episodes_and_gaps_across_midnight(spark):
    base = datetime(2026, 3, 7, 23, 50)
    # congested without a break from 23:50 on day one to 00:10 two days later, then a clear minute
    minutes = list(range(0, 60 * 24 + 21)) + [60 * 24 + 22]
    stats = spark.createDataFrame(
        [("m", base + timedelta(minutes=i), 20, 1, 20.0 if i != 60 * 24 + 22 else 70.0) for i in minutes],
        "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long, avg_speed double")
    eps = [(r.start_ts, r.end_ts, r.n_minutes) for r in q.congestion_episodes(stats).collect()]
    assert eps == [(base, base + timedelta(minutes=60 * 24 + 20), 60 * 24 + 21)]
    rows = [("m", datetime(2026, 3, 7, 23, 55, 1), 5), ("m", datetime(2026, 3, 9, 0, 7, 0), 5),
            ("m", datetime(2026, 3, 9, 0, 8, 0), 5)]
    gaps = [(r.gap_start, r.gap_end, r.silent_minutes) for r in q.silent_gaps(_readings(spark, rows)).collect()]
    assert gaps == [(datetime(2026, 3, 7, 23, 56), datetime(2026, 3, 9, 0, 7), 24 * 60 + 11)]
