"""Approximate reports and id normalisation against exact brute force on sf0.01."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from roadcast.plans import ingest, monitoring


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return ingest.readings(spark, sf001).persist()


def test_distinct_monitors_within_ten_percent(spark, sf001, readings):
    approx = {r.hour_ts: (r.n_readings, r.approx_monitors)
              for r in monitoring.approx_distinct_monitors_hourly(spark, sf001).collect()}
    exact = {r.h: (r.n, r.m) for r in readings.groupBy(F.date_trunc("hour", "ts").alias("h"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("monitor_id").alias("m")).collect()}
    assert set(approx) == set(exact)
    for hour, (n, m) in exact.items():
        assert approx[hour][0] == n
        assert abs(approx[hour][1] - m) <= 0.1 * m


def test_approx_percentiles_respect_rank_bounds(spark, sf001, readings):
    groups = {}
    for r in readings.select("monitor_id", F.to_date("ts").alias("day"), "speed").collect():
        groups.setdefault((r.monitor_id, r.day), []).append(r.speed)
    got = monitoring.approx_speed_percentiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        speeds = groups[(r.monitor_id, r.day)]
        n = len(speeds)
        assert r.n_readings == n
        for p, v in ((0.5, r.p50), (0.85, r.p85)):
            assert v in speeds
            assert sum(1 for s in speeds if s <= v) >= (p - 0.01) * n
            assert sum(1 for s in speeds if s < v) <= (p + 0.01) * n


def test_heavy_hitters_cover_five_percent(spark, sf001, readings):
    got = {(r.day, r.monitor_id): r.est_share for r in monitoring.approx_heavy_hitters(spark, sf001).collect()}
    counts = readings.groupBy(F.to_date("ts").alias("day"), "monitor_id").count().collect()
    totals = {}
    for r in counts:
        totals[r.day] = totals.get(r.day, 0) + r["count"]
    for r in counts:
        share = r["count"] / totals[r.day]
        if share >= 0.05:
            assert abs(got[(r.day, r.monitor_id)] - share) <= 0.01
        if share < 0.04:
            assert (r.day, r.monitor_id) not in got


def _normalise(mid):
    if not mid or not all(unicodedata.category(c) == "Nd" for c in mid):
        return False, None
    ascii_id = "".join(str(unicodedata.decimal(c)) for c in mid)
    return True, ascii_id.rjust(6, "0") if len(ascii_id) <= 6 else None


def test_nonstandard_ids_match_brute_force(spark, sf001, readings):
    got = {r.monitor_id: (r.n_readings, r.digits_only, r.normalised)
           for r in monitoring.nonstandard_monitor_ids(spark, sf001).collect()}
    counts = {r.monitor_id: r["count"] for r in readings.groupBy("monitor_id").count().collect()}
    want = {}
    for mid, n in counts.items():
        if len(mid) == 6 and all("0" <= c <= "9" for c in mid):
            continue
        digits, norm = _normalise(mid)
        want[mid] = (n, digits, norm)
    assert got == want
    assert any(v[2] is not None and k != v[2] for k, v in got.items())
