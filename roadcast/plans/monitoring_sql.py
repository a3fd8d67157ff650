"""DuckDB statements of what the monitoring reports return, over the input tables."""

from roadcast.plans.ingest_sql import DECODED_RECORDS, MINUTE_STATS
from roadcast.plans.store_sql import CLASSIFIED_ENTRIES
from roadcast.plans.training_sql import VALID_TOPOLOGY

MONITOR_INVENTORY_SQL = "WITH " + DECODED_RECORDS + """
SELECT monitor_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
       count(DISTINCT CAST(ts AS DATE)) AS n_days, avg(speed) AS mean_speed
FROM readings GROUP BY monitor_id"""

SENSOR_FAULT_COUNTS_SQL = "WITH " + DECODED_RECORDS + """
SELECT monitor_id, CAST(ts AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE speed < 0) AS n_negative, count(*) FILTER (WHERE speed = 0) AS n_zero,
       (count(*) FILTER (WHERE speed < 0)) / count(*) AS negative_share
FROM readings GROUP BY 1, 2"""

TOP_MONITORS_BY_VOLUME_SQL = "WITH " + DECODED_RECORDS + """,
counts AS (SELECT CAST(ts AS DATE) AS day, monitor_id, count(*) AS n_readings FROM readings GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_readings DESC, monitor_id) AS INTEGER) AS rank,
         n_readings / sum(n_readings) OVER (PARTITION BY day) AS share
  FROM counts)
SELECT day, rank, monitor_id, n_readings, share FROM ranked WHERE rank <= 10"""

DAILY_MONITOR_SUMMARY_SQL = "WITH " + MINUTE_STATS + """
SELECT monitor_id, day, count(*) AS active_minutes, CAST(sum(vehicle_count) AS BIGINT) AS vehicles,
       sum(speed_sum) / sum(vehicle_count) AS mean_speed,
       count(*) FILTER (WHERE least(6, floor(avg_speed / 10)) <= 3) AS congested_minutes,
       count(*) / 1440 AS uptime_share
FROM minute_stats GROUP BY 1, 2"""

DAILY_CLASS_MINUTES_SQL = "WITH " + MINUTE_STATS + """,
classes AS (
  SELECT monitor_id, day, CAST(least(6, floor(avg_speed / 10)) AS INTEGER) AS speed_class, count(*) AS minutes
  FROM minute_stats GROUP BY 1, 2, 3)
SELECT *, minutes / sum(minutes) OVER (PARTITION BY monitor_id, day) AS share FROM classes"""

CONGESTION_EPISODES_SQL = "WITH " + MINUTE_STATS + """,
congested AS (
  SELECT *, CAST(epoch(bucket_ts) / 60 AS BIGINT)
            - row_number() OVER (PARTITION BY monitor_id ORDER BY bucket_ts) AS island
  FROM minute_stats WHERE least(6, floor(avg_speed / 10)) <= 3)
SELECT monitor_id, min(bucket_ts) AS start_ts, max(bucket_ts) AS end_ts, count(*) AS n_minutes,
       CAST(sum(vehicle_count) AS BIGINT) AS vehicles, min(avg_speed) AS min_avg_speed
FROM congested GROUP BY monitor_id, island"""

SILENT_GAPS_SQL = "WITH " + DECODED_RECORDS + """,
active AS (SELECT DISTINCT monitor_id, date_trunc('minute', ts) AS minute FROM readings),
pairs AS (SELECT monitor_id, lag(minute) OVER (PARTITION BY monitor_id ORDER BY minute) AS a, minute AS b FROM active)
SELECT monitor_id, a + INTERVAL 1 MINUTE AS gap_start, b AS gap_end,
       CAST((epoch(b) - epoch(a)) / 60 - 1 AS BIGINT) AS silent_minutes
FROM pairs WHERE a IS NOT NULL AND (epoch(b) - epoch(a)) / 60 - 1 >= 10"""

MONITOR_SPEED_PERCENTILES_SQL = "WITH " + DECODED_RECORDS + """,
per_speed AS (SELECT monitor_id, CAST(ts AS DATE) AS day, speed, count(*) AS c FROM readings GROUP BY 1, 2, 3),
cum AS (
  SELECT *, sum(c) OVER (PARTITION BY monitor_id, day ORDER BY speed) AS running,
         sum(c) OVER (PARTITION BY monitor_id, day) AS n
  FROM per_speed)
SELECT monitor_id, day, CAST(max(n) AS BIGINT) AS n_readings,
       min(speed) FILTER (WHERE running * 100 >= n * 50) AS p50,
       min(speed) FILTER (WHERE running * 100 >= n * 85) AS p85
FROM cum GROUP BY 1, 2"""

APPROX_HEAVY_HITTERS_SQL = "WITH " + DECODED_RECORDS + """,
counts AS (SELECT CAST(ts AS DATE) AS day, monitor_id, count(*) AS n FROM readings GROUP BY 1, 2),
shares AS (SELECT day, monitor_id, n / sum(n) OVER (PARTITION BY day) AS est_share FROM counts)
SELECT * FROM shares WHERE est_share >= 0.05"""

LATE_RECORD_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT topic_partition, msg_offset, record_ts FROM speed_messages),
ordered AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic_partition ORDER BY msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM recs),
late AS (SELECT *, prev_max > record_ts AS is_late, (epoch_us(prev_max) - epoch_us(record_ts)) / 1e6 AS lateness
         FROM ordered)
SELECT topic_partition, count(*) AS n_records, count(*) FILTER (WHERE is_late) AS n_late,
       coalesce(max(lateness) FILTER (WHERE is_late), 0.0) AS max_lateness_s,
       avg(lateness) FILTER (WHERE is_late) AS mean_lateness_s
FROM late GROUP BY 1"""

WATERMARK_LOSS_ESTIMATE_SQL = "WITH " + DECODED_RECORDS + """,
ordered AS (
  SELECT *, max(ts) OVER (PARTITION BY topic_partition ORDER BY msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM readings),
delays AS (SELECT * FROM (VALUES (1), (5), (15), (60)) d(delay_minutes))
SELECT topic_partition, CAST(delay_minutes AS INTEGER) AS delay_minutes, count(*) AS n_readings,
       count(*) FILTER (WHERE epoch_us(prev_max) - epoch_us(ts) > CAST(delay_minutes AS BIGINT) * 60000000) AS n_lost,
       (count(*) FILTER (WHERE epoch_us(prev_max) - epoch_us(ts) > CAST(delay_minutes AS BIGINT) * 60000000)) / count(*) AS lost_share
FROM ordered, delays GROUP BY 1, 2"""

SENDER_RETRY_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT topic_partition, msg_offset, record_ts, value FROM speed_messages WHERE value IS NOT NULL)
SELECT value, record_ts AT TIME ZONE 'UTC' AS record_ts, count(*) AS n_records,
       list_sort(list_distinct(list(topic_partition))) AS partitions, min(msg_offset) AS first_offset
FROM recs GROUP BY value, record_ts HAVING count(*) >= 2"""

RUSH_HOUR_PROFILE_SQL = "WITH " + CLASSIFIED_ENTRIES + """
SELECT monitor_id, CASE WHEN isodow(bucket_ts) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(bucket_ts) AS INTEGER) AS hour, CAST(sum(vehicle_count) AS BIGINT) AS vehicles,
       sum(speed_sum) / sum(vehicle_count) AS mean_speed, count(DISTINCT CAST(bucket_ts AS DATE)) AS n_days,
       sum(vehicle_count) / count(DISTINCT CAST(bucket_ts AS DATE)) AS vehicles_per_day
FROM store_stats GROUP BY 1, 2, 3"""

LAGGED_NEIGHBOUR_CORRELATION_SQL = "WITH " + CLASSIFIED_ENTRIES + "," + VALID_TOPOLOGY + """,
grid AS (SELECT target_id, position, monitor_id, lag_minutes FROM topology, range(0, 6) r(lag_minutes)),
pairs AS (
  SELECT g.target_id, g.position, g.lag_minutes, x.avg_speed AS x, y.avg_speed AS y
  FROM grid g
  JOIN store_stats x ON x.monitor_id = g.monitor_id
  JOIN store_stats y ON y.monitor_id = g.target_id AND y.bucket_ts = x.bucket_ts + g.lag_minutes * INTERVAL 1 MINUTE),
agg AS (
  SELECT target_id, position, lag_minutes, count(*) AS n_pairs, corr(x, y) AS c,
         stddev_pop(x) AS sx, stddev_pop(y) AS sy
  FROM pairs GROUP BY 1, 2, 3)
SELECT g.target_id, CAST(g.position AS INTEGER) AS position, CAST(g.lag_minutes AS INTEGER) AS lag_minutes,
       coalesce(a.n_pairs, 0) AS n_pairs,
       CASE WHEN a.n_pairs >= 3 AND a.sx > 0 AND a.sy > 0 THEN a.c END AS corr
FROM grid g LEFT JOIN agg a USING (target_id, position, lag_minutes)"""
