"""DuckDB statements of the final tables of the streaming jobs, over the input tables.

A stream with a 60-minute watermark emits a minute once the largest record
time it has seen, minus the delay, reaches the minute's end; read in offset
order per partition, these tables lose no reading, so the final output is the
batch result restricted to the closed minutes (or hours).
"""

from roadcast.plans.forecasting_sql import scored_anchors
from roadcast.plans.ingest_sql import DECODED_RECORDS, MINUTE_STATS
from roadcast.plans.training_sql import VALID_TOPOLOGY

# Minute stats whose minute has closed under the watermark of valid readings.
CLOSED_MINUTES = MINUTE_STATS + """,
closed AS (
  SELECT * FROM minute_stats
  WHERE bucket_ts + INTERVAL 1 MINUTE <= (SELECT max(ts) FROM readings) - INTERVAL 60 MINUTE)"""

STREAM_INGEST_STATS_SQL = "WITH " + CLOSED_MINUTES + """
SELECT * FROM closed"""

STREAM_INGEST_HASH_STORE_SQL = "WITH " + CLOSED_MINUTES + """
SELECT strftime(bucket_ts, '%Y%m%d') || '_' || monitor_id AS hash_key, strftime(bucket_ts, '%H%M') AS field,
       CAST(speed_sum AS VARCHAR) || '_' || CAST(vehicle_count AS VARCHAR) AS value
FROM closed"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT DISTINCT topic_partition, msg_offset, record_ts AT TIME ZONE 'UTC' AS record_ts, msg_key, value
FROM speed_messages"""

STREAM_REJECT_COUNTS_SQL = "WITH " + DECODED_RECORDS + """
SELECT date_trunc('hour', record_ts AT TIME ZONE 'UTC') AS hour_ts, reason, count(*) AS n_rejects
FROM decoded
WHERE reason IS NOT NULL
  AND date_trunc('hour', record_ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR
      <= (SELECT max(record_ts AT TIME ZONE 'UTC') FROM speed_messages) - INTERVAL 60 MINUTE
GROUP BY 1, 2"""

STREAM_CONGESTION_ALERTS_SQL = "WITH " + CLOSED_MINUTES + """,
judged_minutes AS (SELECT *, least(6, floor(avg_speed / 10)) <= 3 AS congested FROM closed)
SELECT c.monitor_id, c.bucket_ts,
       CASE WHEN c.congested THEN 'congestion_start' ELSE 'congestion_end' END AS kind, c.avg_speed
FROM judged_minutes c JOIN judged_minutes p
  ON p.monitor_id = c.monitor_id AND p.bucket_ts = c.bucket_ts - INTERVAL 1 MINUTE
WHERE c.congested <> p.congested"""

STREAM_LIVE_FORECAST_SQL = "WITH " + scored_anchors(CLOSED_MINUTES + "," + VALID_TOPOLOGY + """,
stats AS (SELECT * FROM closed)""", anchors="live_minutes").replace(
    ",\nslots AS (", """,
live_minutes AS (
  SELECT t.target_id, m.bucket_ts
  FROM (SELECT DISTINCT target_id FROM topology WHERE target_id IN (SELECT target_id FROM current_models)) t,
       (SELECT unnest(generate_series((SELECT min(bucket_ts) FROM closed) + INTERVAL 1 MINUTE,
                                      (SELECT max(bucket_ts) FROM closed) + INTERVAL 1 MINUTE,
                                      INTERVAL 1 MINUTE)) AS bucket_ts) m),
slots AS (""", 1) + """
SELECT * FROM verdicts"""
