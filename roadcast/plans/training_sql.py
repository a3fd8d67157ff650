"""DuckDB statements of what the training jobs return, over the input tables."""

from roadcast.plans.ingest_sql import DECODED_RECORDS
from roadcast.plans.store_sql import CLASSIFIED_ENTRIES

# Valid neighbour lists: exactly one monitor at each position 0-4.
VALID_TOPOLOGY = """
links AS (SELECT DISTINCT target_id, position, monitor_id FROM monitor_links),
per_pos AS (SELECT target_id, position, count(*) AS monitors FROM links GROUP BY 1, 2),
link_status AS (
  SELECT target_id,
    CASE WHEN bool_or(position < 0 OR position > 4) THEN 'bad_position'
         WHEN bool_or(monitors > 1) THEN 'conflicting_position'
         WHEN count(*) FILTER (WHERE position BETWEEN 0 AND 4) < 5 THEN 'missing_position'
         ELSE 'valid' END AS status
  FROM per_pos GROUP BY 1),
topology AS (SELECT l.* FROM links l JOIN link_status s USING (target_id) WHERE s.status = 'valid'),
targets AS (SELECT DISTINCT target_id FROM topology)"""

# Feature vectors of every valid target at every minute of the stored week
# (as_of 2026-03-08 23:59, lookback 10080 minutes, lags 3), and their labels.
STORE_WEEK_FEATURES = CLASSIFIED_ENTRIES + "," + VALID_TOPOLOGY + """,
anchors AS (
  SELECT target_id, unnest(generate_series(TIMESTAMP '2026-03-08 23:59:00' - INTERVAL 10077 MINUTE,
                                           TIMESTAMP '2026-03-08 23:59:00', INTERVAL 1 MINUTE)) AS bucket_ts
  FROM targets),
slots AS (
  SELECT a.target_id, a.bucket_ts, t.monitor_id, (3 - k) * 5 + t.position AS slot,
         a.bucket_ts - k * INTERVAL 1 MINUTE AS source_ts
  FROM anchors a JOIN topology t USING (target_id), range(1, 4) r(k)),
feature_vectors AS (
  SELECT s.target_id, s.bucket_ts, list(coalesce(x.avg_speed, -59.0) ORDER BY s.slot) AS features
  FROM slots s LEFT JOIN store_stats x ON x.monitor_id = s.monitor_id AND x.bucket_ts = s.source_ts
  GROUP BY 1, 2),
samples AS (
  SELECT f.target_id, f.bucket_ts, CAST(least(6, floor(y.avg_speed / 10)) AS INTEGER) AS label, f.features
  FROM feature_vectors f JOIN store_stats y ON y.monitor_id = f.target_id AND y.bucket_ts = f.bucket_ts),
split AS (
  SELECT *, ('0x' || substr(md5('11|' || target_id || '|' || CAST(CAST(epoch(bucket_ts) / 60 AS BIGINT) AS VARCHAR)),
                            1, 8))::BIGINT % 100 < 60 AS is_train
  FROM samples)"""

TOPOLOGY_VALIDATION_SQL = "WITH " + DECODED_RECORDS + "," + CLASSIFIED_ENTRIES + "," + VALID_TOPOLOGY + """,
reporting AS (SELECT monitor_id FROM store_stats UNION SELECT monitor_id FROM readings),
counts AS (SELECT target_id, count(*) AS n_rows FROM monitor_links GROUP BY 1),
distinct_rows AS (SELECT target_id, count(*) AS n_links FROM links GROUP BY 1),
silent AS (
  SELECT n.target_id, count(*) FILTER (WHERE r.monitor_id IS NULL) AS silent_neighbours
  FROM (SELECT DISTINCT target_id, monitor_id FROM links) n LEFT JOIN reporting r USING (monitor_id)
  GROUP BY 1)
SELECT c.target_id, c.n_rows, d.n_links, s.status, coalesce(x.silent_neighbours, 0) AS silent_neighbours
FROM counts c JOIN distinct_rows d USING (target_id) JOIN link_status s USING (target_id)
LEFT JOIN silent x USING (target_id)"""

TRAINING_ANCHORS_SQL = "WITH " + VALID_TOPOLOGY + """
SELECT target_id, unnest(generate_series(TIMESTAMP '2026-03-08 17:03:00', TIMESTAMP '2026-03-08 18:00:00',
                                         INTERVAL 1 MINUTE)) AS bucket_ts
FROM targets"""

NEIGHBOUR_SERIES_SQL = "WITH " + CLASSIFIED_ENTRIES + "," + VALID_TOPOLOGY + """
SELECT t.target_id, t.position, t.monitor_id, s.bucket_ts, s.avg_speed
FROM topology t JOIN store_stats s USING (monitor_id)"""

FEATURE_VECTORS_SQL = "WITH " + STORE_WEEK_FEATURES + """
SELECT * FROM feature_vectors"""

TRAINING_SAMPLES_SQL = "WITH " + STORE_WEEK_FEATURES + """
SELECT * FROM samples"""

SAMPLE_SPLIT_SQL = "WITH " + STORE_WEEK_FEATURES + """
SELECT target_id, bucket_ts, label, is_train FROM split"""

TRAINABLE_TARGETS_SQL = "WITH " + STORE_WEEK_FEATURES + """
SELECT target_id, count(*) AS n_samples, count(*) FILTER (WHERE is_train) AS n_train,
       count(*) FILTER (WHERE NOT is_train) AS n_test
FROM split GROUP BY 1 HAVING count(*) FILTER (WHERE is_train) > 0"""

LABEL_CLASS_DISTRIBUTION_SQL = "WITH " + STORE_WEEK_FEATURES + """
SELECT target_id, label, count(*) AS n_samples, count(*) / sum(count(*)) OVER (PARTITION BY target_id) AS share
FROM samples GROUP BY 1, 2"""

FEATURE_MISSING_SHARE_SQL = "WITH " + STORE_WEEK_FEATURES + """,
per_slot AS (
  SELECT target_id, CAST(s AS INTEGER) AS slot, count(*) AS n_vectors,
         count(*) FILTER (WHERE features[s + 1] = -59.0) AS n_missing
  FROM feature_vectors, range(15) r(s) GROUP BY 1, 2)
SELECT target_id, slot, CAST(slot % 5 AS INTEGER) AS position, CAST(3 - floor(slot / 5) AS INTEGER) AS lag_minutes,
       n_vectors, n_missing, n_missing / n_vectors AS missing_share
FROM per_slot"""
