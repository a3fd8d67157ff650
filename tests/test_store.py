import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadcast.plans import modeling
from roadcast.operators import stats as st
from roadcast.operators import store as so
from roadcast.sources.hashstore import FolderHashStore

SNAPSHOT = "hash_key string, field string, value string"


def test_import_valid_stats_entries(spark):
    snap = spark.createDataFrame([
        ("20190528_0003", "0900", "1356_30"), ("20190528_0003", "0900", "1356_30"),
        ("20190528_0003", "0901", "100_2"), ("20190528_0003", "0959", "134_4"),
        ("20190528_0003", "1000", "NaN_2"), ("20190528_0003", "1001", " 88_2"),
        ("20190528_0003", "1002", "12_"), ("20190528_0003", "1003", ""), ("20190528_0003", "1004", "12_0"),
        ("20190230_0003", "0900", "1_1"), ("20190528_0003", "2460", "1_1"), ("20190528_", "0900", "1_1"),
    ], SNAPSHOT)
    rows = {(r.monitor_id, r.bucket_ts, r.speed_sum, r.vehicle_count) for r in so.import_stats(snap).collect()}
    assert rows == {("0003", datetime(2019, 5, 28, 9, 0), 1356, 30), ("0003", datetime(2019, 5, 28, 9, 1), 100, 2),
                    ("0003", datetime(2019, 5, 28, 9, 59), 134, 4)}
    rejects = {(r.hash_key, r.field, r.layout) for r in so.reject_entries(snap).collect()}
    assert ("20190528_0003", "1000", "stats") in rejects
    assert ("20190230_0003", "0900", "unknown") in rejects
    assert len(rejects) == 8


def test_forecasts_and_pointers(spark):
    snap = spark.createDataFrame([
        ("2019-05-29 10:29", "0005", "4.0"), ("2019-05-29 10:29", "0015", "2"),
        ("2019-05-29 10:30", "0005", "7.0"), ("2019-05-29 10:31", "0005", "4.5"),
        ("2019-05-29 24:00", "0005", "1.0"), ("model", "0005", "store://m/0005_1"), ("model", "0006", ""),
    ], SNAPSHOT)
    got = {(r.target_id, r.bucket_ts.minute, r.speed_class, r.verdict) for r in so.import_forecasts(snap).collect()}
    assert got == {("0005", 29, 4, "clear"), ("0015", 29, 2, "congested")}
    layouts = {(r.hash_key, r.field): r.layout for r in so.reject_entries(snap).collect()}
    assert layouts == {("2019-05-29 10:30", "0005"): "forecast", ("2019-05-29 10:31", "0005"): "forecast",
                       ("2019-05-29 24:00", "0005"): "unknown", ("model", "0006"): "model"}
    assert so.model_pointers(snap).count() == 2


def test_export_import_round_trip(spark):
    stats = st.with_stats_columns(spark.createDataFrame(
        [("000007", datetime(2026, 3, 8, 0, 5), 130, 3), ("12", datetime(2026, 3, 8, 23, 59), 7, 1)],
        "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long"))
    entries = so.stats_entries(stats)
    assert {tuple(r) for r in entries.collect()} == {("20260308_000007", "0005", "130_3"),
                                                     ("20260308_12", "2359", "7_1")}
    back = so.import_stats(entries)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stats.collect()))


def test_folder_store_last_write_wins(spark, scratch):
    store = FolderHashStore(scratch + "/store")
    store.write(spark.createDataFrame([("k", "f", "1"), ("k", "g", "2")], SNAPSHOT))
    store.write(spark.createDataFrame([("k", "f", "3")], SNAPSHOT))
    assert {tuple(r) for r in store.read(spark).collect()} == {("k", "f", "3"), ("k", "g", "2")}


def test_folder_store_orders_writes_by_number_and_may_be_empty(spark, scratch):
    store = FolderHashStore(scratch + "/store")
    assert store.read(spark).count() == 0
    entry = lambda value: spark.createDataFrame([("k", "f", value)], SNAPSHOT)
    store.write(entry("later"), 7)
    store.write(entry("earlier"), 3)
    store.write(entry("earlier"), 3)
    assert [r.value for r in store.read(spark).collect()] == ["later"]
    store.write(entry("last").where("false"))
    assert [r.value for r in store.read(spark).collect()] == ["later"]


def test_folder_store_refuses_storage_it_cannot_write(spark):
    with pytest.raises(Exception, match="nosuch"):
        FolderHashStore("nosuch://host/store").write(spark.createDataFrame([("k", "f", "1")], SNAPSHOT), 1)
    assert not os.path.exists("nosuch:")


def test_untouched_days_keep_their_files(spark, scratch):
    from roadcast.sources import stats_table

    def frame(rows, source):
        return st.with_stats_columns(spark.createDataFrame(
            rows, "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long")).withColumn(
            "source", F.lit(source))

    table = scratch + "/stats"
    stored = frame([("a", datetime(2026, 3, d, 1, 0), 10, 1) for d in (7, 8)], "store")
    stats_table.add_days(spark, stored, table)
    files = lambda day: sorted(os.listdir(f"{table}/day=2026-03-0{day}"))
    before = files(7), files(8)
    fresh = frame([("a", datetime(2026, 3, 8, 1, 0), 30, 1)], "topic").drop("source")
    for _ in range(2):
        stats_table.add_days(spark, stored, table)
        stats_table.upsert(spark, fresh, table)
    assert files(7) == before[0] and files(8) != before[1]
    rows = {(r.bucket_ts.day, r.speed_sum, r.source) for r in stats_table.read(spark, table, with_source=True).collect()}
    assert rows == {(7, 10, "store"), (8, 30, "topic")}


def test_overwrite_entries(spark):
    base = spark.createDataFrame([("2019-05-29 10:29", "0005", "3"), ("2019-05-29 10:29", "0015", "2.0")], SNAPSHOT)
    writes = spark.createDataFrame([("2019-05-29 10:29", "0005", "4.0")], SNAPSHOT)
    got = {tuple(r) for r in so.overwrite_entries(base, writes).collect()}
    assert got == {("2019-05-29 10:29", "0005", "4.0"), ("2019-05-29 10:29", "0015", "2.0")}


def test_stats_table_replaces_days_and_reads_windows(spark, scratch):
    from roadcast.sources import stats_table

    def frame(rows):
        return st.with_stats_columns(spark.createDataFrame(
            rows, "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long"))

    table = scratch + "/stats"
    stats_table.replace_days(frame([("a", datetime(2026, 3, 7, 1, 0), 10, 1),
                                    ("a", datetime(2026, 3, 8, 1, 0), 20, 1)]), table)
    fresh = frame([("b", datetime(2026, 3, 8, 2, 0), 30, 1)])
    stats_table.replace_days(fresh, table)
    stats_table.replace_days(fresh, table)
    got = {(r.monitor_id, r.bucket_ts.day) for r in stats_table.read(spark, table).collect()}
    assert got == {("a", 7), ("b", 8)}
    window = stats_table.read_window(spark, table, spark.createDataFrame([("b",)], "monitor_id string"),
                                     datetime(2026, 3, 8), datetime(2026, 3, 9))
    assert [(r.monitor_id, r.speed_sum) for r in window.collect()] == [("b", 30)]


def test_current_models_replace_stale_pointers(spark, scratch, sf001):
    store = FolderHashStore(os.path.join(scratch, "store"))
    first = {r.field: r.value for r in modeling.publish_model_pointers(spark, sf001, store).collect()}
    again = modeling.publish_model_pointers(spark, sf001, store).collect()
    current = {r.target_id: r.model_uri for r in modeling.current_model_registry(spark, sf001).collect()}
    assert current and current.items() <= first.items()
    assert len(again) == len(first) and {r.field: r.value for r in again} == first
