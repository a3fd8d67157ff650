"""DuckDB statements of what the store jobs return, over the input tables."""

from roadcast.plans.ingest_sql import MINUTE_STATS

# Distinct dump entries classified by layout, with the parsed parts.
CLASSIFIED_ENTRIES = """
entries AS (SELECT DISTINCT hash_key, field, value FROM store_snapshot),
shaped AS (
  SELECT *,
    CASE WHEN regexp_full_match(hash_key, '[0-9]{8}_.+', 's') AND regexp_full_match(field, '[0-9]{4}')
              AND CAST(substr(field, 1, 2) AS INT) < 24 AND CAST(substr(field, 3, 2) AS INT) < 60
         THEN TRY_CAST(try_strptime(substr(hash_key, 1, 8) || field, '%Y%m%d%H%M') AS TIMESTAMP) END AS stats_ts,
    CASE WHEN length(field) > 0 AND regexp_full_match(hash_key, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
              AND CAST(substr(hash_key, 12, 2) AS INT) < 24 AND CAST(substr(hash_key, 15, 2) AS INT) < 60
         THEN TRY_CAST(try_strptime(hash_key, '%Y-%m-%d %H:%M') AS TIMESTAMP) END AS forecast_ts,
    CASE WHEN regexp_full_match(value, '[0-9]+_[0-9]+') THEN TRY_CAST(split_part(value, '_', 1) AS BIGINT) END AS total,
    CASE WHEN regexp_full_match(value, '[0-9]+_[0-9]+') THEN TRY_CAST(split_part(value, '_', 2) AS BIGINT) END AS cnt,
    CASE WHEN regexp_full_match(value, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(value AS DECIMAL(38, 18)) END AS num
  FROM entries
),
classified AS (
  SELECT *,
    CASE WHEN stats_ts IS NOT NULL THEN 'stats'
         WHEN forecast_ts IS NOT NULL THEN 'forecast'
         WHEN hash_key = 'model' AND length(field) > 0 THEN 'model'
         ELSE 'unknown' END AS layout
  FROM shaped
),
judged AS (
  SELECT *,
    coalesce(CASE layout WHEN 'stats' THEN total > 0 AND cnt > 0
                         WHEN 'forecast' THEN num = floor(num) AND num BETWEEN 0 AND 6
                         WHEN 'model' THEN length(value) > 0
                         ELSE false END, false) AS valid
  FROM classified
),
store_stats AS (
  SELECT substr(hash_key, 10) AS monitor_id, stats_ts AS bucket_ts, total AS speed_sum, cnt AS vehicle_count,
         total / cnt AS avg_speed, CAST(stats_ts AS DATE) AS day
  FROM judged WHERE layout = 'stats' AND valid
)"""

IMPORT_STORE_STATS_SQL = "WITH " + CLASSIFIED_ENTRIES + """
SELECT * FROM store_stats"""

IMPORT_STORE_FORECASTS_SQL = "WITH " + CLASSIFIED_ENTRIES + """
SELECT field AS target_id, forecast_ts AS bucket_ts, CAST(num AS INTEGER) AS speed_class,
       CASE WHEN num > 3 THEN 'clear' ELSE 'congested' END AS verdict
FROM judged WHERE layout = 'forecast' AND valid"""

STORE_ENTRY_REJECTS_SQL = "WITH " + CLASSIFIED_ENTRIES + """
SELECT hash_key, field, value, layout FROM judged WHERE NOT valid"""

STATS_FOR_MONITORS_WINDOW_SQL = "WITH " + CLASSIFIED_ENTRIES + """
SELECT * FROM store_stats
WHERE monitor_id IN (SELECT monitor_id FROM monitor_links)
  AND bucket_ts >= TIMESTAMP '2026-03-07 00:00:00' AND bucket_ts < TIMESTAMP '2026-03-08 12:00:00'"""

STATS_UPSERT_MERGE_SQL = "WITH " + CLASSIFIED_ENTRIES + "," + MINUTE_STATS + """
SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, avg_speed, day, 'topic' AS source FROM minute_stats
UNION ALL
SELECT s.monitor_id, s.bucket_ts, s.speed_sum, s.vehicle_count, s.avg_speed, s.day, 'store' AS source
FROM store_stats s
WHERE NOT EXISTS (SELECT 1 FROM minute_stats m WHERE m.monitor_id = s.monitor_id AND m.bucket_ts = s.bucket_ts)"""
