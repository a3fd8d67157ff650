"""DuckDB statements of what the ingest jobs return, over the input tables.

They state the same rules in another engine and are used by the tests to
check the Spark jobs; each is a complete statement over the tables
registered as views under their own names.
"""

# Decoded topic records: one row per distinct record, with the rejection
# reason (null for a valid payload), the monitor id and the integer speed.
DECODED_RECORDS = """
recs AS (
  SELECT DISTINCT topic_partition, msg_offset, record_ts, msg_key, value FROM speed_messages
),
docs AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM recs
),
objects AS (
  SELECT *, json_type(doc) AS doc_type,
         CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj FROM docs
),
parsed AS (
  SELECT *,
    json_type(obj, '$.monitor_id') AS monitor_type,
    json_extract_string(obj, '$.monitor_id') AS monitor_text,
    json_type(obj, '$.speed') AS speed_type,
    trim(json_extract_string(obj, '$.speed')) AS speed_text
  FROM objects
),
decoded AS (
  SELECT topic_partition, msg_offset, record_ts, value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'not_json'
         WHEN monitor_type IS DISTINCT FROM 'VARCHAR' OR monitor_text = '' THEN 'no_monitor'
         WHEN speed_type IS NULL OR speed_type = 'NULL' THEN 'no_speed'
         WHEN speed_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT')
              OR NOT regexp_full_match(speed_text, '-?[0-9]+')
              OR TRY_CAST(speed_text AS INTEGER) IS NULL THEN 'bad_speed'
    END AS reason,
    monitor_text AS monitor_id,
    TRY_CAST(speed_text AS INTEGER) AS speed
  FROM parsed
),
readings AS (
  SELECT topic_partition, msg_offset, monitor_id, (record_ts AT TIME ZONE 'UTC') AS ts, speed
  FROM decoded WHERE reason IS NULL
)"""

# Minute statistics over the readings, non-positive sums dropped.
MINUTE_STATS = DECODED_RECORDS + """,
minute_stats AS (
  SELECT monitor_id, date_trunc('minute', ts) AS bucket_ts,
         CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count,
         sum(speed) / count(*) AS avg_speed, CAST(date_trunc('minute', ts) AS DATE) AS day
  FROM readings GROUP BY 1, 2 HAVING sum(speed) > 0
)"""

PARSE_SPEED_MESSAGES_SQL = "WITH " + DECODED_RECORDS + """
SELECT topic_partition, msg_offset, monitor_id, ts, speed FROM readings"""

MESSAGE_REJECTS_SQL = "WITH " + DECODED_RECORDS + """
SELECT topic_partition, msg_offset, (record_ts AT TIME ZONE 'UTC') AS record_ts, reason, value
FROM decoded WHERE reason IS NOT NULL"""

MESSAGE_DEDUP_SQL = """
SELECT topic_partition, msg_offset, any_value(record_ts AT TIME ZONE 'UTC') AS record_ts,
       any_value(msg_key) AS msg_key, any_value(value) AS value, count(*) AS n_copies
FROM speed_messages GROUP BY 1, 2"""

MINUTE_SPEED_STATS_SQL = "WITH " + MINUTE_STATS + """
SELECT * FROM minute_stats"""

HOURLY_SPEED_STATS_SQL = "WITH " + DECODED_RECORDS + """
SELECT monitor_id, date_trunc('hour', ts) AS bucket_ts,
       CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count,
       sum(speed) / count(*) AS avg_speed, CAST(date_trunc('hour', ts) AS DATE) AS day
FROM readings GROUP BY 1, 2 HAVING sum(speed) > 0"""

MINUTE_CONGESTION_LEVELS_SQL = "WITH " + MINUTE_STATS + """
SELECT monitor_id, bucket_ts, avg_speed,
       CAST(least(6, floor(avg_speed / 10)) AS INTEGER) AS speed_class,
       CASE WHEN least(6, floor(avg_speed / 10)) > 3 THEN 'clear' ELSE 'congested' END AS verdict
FROM minute_stats"""

BATCH_BACKFILL_STATS_SQL = MINUTE_SPEED_STATS_SQL

EXPORT_STATS_TO_STORE_SQL = "WITH " + MINUTE_STATS + """
SELECT strftime(bucket_ts, '%Y%m%d') || '_' || monitor_id AS hash_key,
       strftime(bucket_ts, '%H%M') AS field,
       CAST(speed_sum AS VARCHAR) || '_' || CAST(vehicle_count AS VARCHAR) AS value
FROM minute_stats"""

PUBLISH_SPEED_MESSAGES_SQL = "WITH " + DECODED_RECORDS + """
SELECT topic_partition AS source_partition, msg_offset AS source_offset, ts,
       CAST(NULL AS VARCHAR) AS msg_key,
       '{"monitor_id":' || to_json(monitor_id) || ',"speed":"'
         || CASE WHEN speed < 0 THEN '-' ELSE '' END || lpad(CAST(abs(CAST(speed AS BIGINT)) AS VARCHAR), 3, '0')
         || '"}' AS value
FROM readings"""

