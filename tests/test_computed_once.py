"""Jobs that use what they computed from the topic more than once store it first."""

import os
from datetime import datetime

from roadcast import schemas
from roadcast.plans import forecasting, ingest
from roadcast.session import apply_settings
from roadcast.sources import stats_table


def _reads_topic(df):
    return any("speed_messages" in name for name in df.inputFiles())


def test_fresh_statistics_are_stored_before_the_merge(spark, data_root, monkeypatch):
    merged = []
    upsert = stats_table.upsert
    monkeypatch.setattr(stats_table, "upsert", lambda spark, fresh, folder: (merged.append(fresh), upsert(spark, fresh, folder)))
    ingest.stats_upsert_merge(spark, os.path.join(data_root, "sf0.001"))
    assert len(merged) == 1 and not _reads_topic(merged[0])


def test_live_statistics_are_stored_before_the_forecast(spark, data_root):
    assert not _reads_topic(forecasting.forecast_with_live_stats(spark, os.path.join(data_root, "sf0.001")))


def test_published_messages_are_encoded_once(spark, data_root):
    assert not _reads_topic(ingest.publish_speed_messages(spark, os.path.join(data_root, "sf0.001")))


def test_deduplicated_records_are_written_with_zstd(spark, scratch):
    rows = [(0, 1, datetime(2026, 3, 9), None, "{}")] * 2
    spark.createDataFrame(rows, schemas.TABLES["speed_messages"]).write.parquet(os.path.join(scratch, "speed_messages.parquet"))
    records = ingest.message_dedup(spark, scratch)
    assert [r.n_copies for r in records.collect()] == [2]
    assert all(".zstd." in name for name in records.inputFiles())


def test_tasks_fetch_little_at_once(spark):
    """A megabyte of shuffled statistics takes about a hundred as feature vectors."""
    apply_settings(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
