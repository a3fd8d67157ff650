"""DuckDB statements of what the forecast jobs return, over the input tables."""

from roadcast.plans.ingest_sql import MINUTE_STATS
from roadcast.plans.modeling_sql import REGISTRY
from roadcast.plans.store_sql import CLASSIFIED_ENTRIES
from roadcast.plans.training_sql import VALID_TOPOLOGY

# Typed requests: trimmed text, minute (seconds dropped) and rejection reason.
REQUESTS = """
reqs AS (SELECT DISTINCT request_id, submitted_at, at_text, target_id FROM forecast_requests),
req_trimmed AS (SELECT *, regexp_replace(at_text, '^\\s+|\\s+$', '', 'g') AS t FROM reqs),
req_shapes AS (
  SELECT *, regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?') AS ok FROM req_trimmed),
req_parsed AS (
  SELECT *,
    CASE WHEN ok AND CAST(regexp_extract(t, ' ([0-9]{1,2}):', 1) AS INTEGER) < 24
              AND CAST(regexp_extract(t, ' [0-9]{1,2}:([0-9]{2})', 1) AS INTEGER) < 60
              AND coalesce(CAST(nullif(regexp_extract(t, ':[0-9]{2}:([0-9]{2})$', 1), '') AS INTEGER), 0) < 60
         THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS TIMESTAMP)
              + to_hours(CAST(regexp_extract(t, ' ([0-9]{1,2}):', 1) AS INTEGER))
              + to_minutes(CAST(regexp_extract(t, ' [0-9]{1,2}:([0-9]{2})', 1) AS INTEGER)) END AS bucket_ts
  FROM req_shapes),
req_classified AS (
  SELECT *,
    CASE WHEN at_text IS NULL OR t = '' THEN 'no_time'
         WHEN bucket_ts IS NULL THEN 'bad_time'
         WHEN target_id IS NOT NULL AND target_id NOT IN (SELECT target_id FROM targets) THEN 'unknown_target'
    END AS reason
  FROM req_parsed),
asked AS (
  SELECT target_id, bucket_ts, request_id, submitted_at FROM req_classified WHERE reason IS NULL AND target_id IS NOT NULL
  UNION ALL
  SELECT g.target_id, c.bucket_ts, c.request_id, c.submitted_at
  FROM req_classified c JOIN targets g ON true WHERE c.reason IS NULL AND c.target_id IS NULL),
request_minutes AS (
  SELECT target_id, bucket_ts, count(DISTINCT request_id) AS n_requests,
         min(submitted_at) AT TIME ZONE 'UTC' AS first_submitted
  FROM asked GROUP BY 1, 2)"""


def scored_anchors(ctes: str, anchors: str = "request_minutes") -> str:
    """CTEs ending in ``verdicts``: the forecast of every (target_id, bucket_ts) of
    ``anchors``, from the stats named ``stats`` and the neighbour lists named
    ``topology`` that ``ctes`` define."""
    return ctes + "," + REGISTRY + """,
slots AS (
  SELECT r.target_id, r.bucket_ts, t.monitor_id, (3 - k) * 5 + t.position AS slot,
         r.bucket_ts - k * INTERVAL 1 MINUTE AS source_ts
  FROM """ + anchors + """ r JOIN topology t USING (target_id), range(1, 4) q(k)),
features AS (
  SELECT s.target_id, s.bucket_ts, list(coalesce(x.avg_speed, -59.0) ORDER BY s.slot) AS features
  FROM slots s LEFT JOIN stats x ON x.monitor_id = s.monitor_id AND x.bucket_ts = s.source_ts
  GROUP BY 1, 2),
forecasts AS (
  SELECT f.target_id, f.bucket_ts,
         CAST(CASE WHEN m.weights IS NOT NULL THEN list_position(mg, list_max(mg)) - 1 END AS INTEGER) AS speed_class,
         m.model_uri
  FROM features f LEFT JOIN current_models m USING (target_id),
  LATERAL (SELECT list_transform(range(7), lambda c: m.intercepts[c + 1]
             + list_reduce(list_transform(range(15), lambda j: m.weights[c + 1][j + 1] * f.features[j + 1]),
                           lambda a, b: a + b)) AS mg)),
verdicts AS (
  SELECT target_id, bucket_ts, speed_class,
         CASE WHEN speed_class > 3 THEN 'clear' WHEN speed_class IS NOT NULL THEN 'congested' END AS verdict,
         model_uri
  FROM forecasts)"""


STORE_FORECASTS = scored_anchors(CLASSIFIED_ENTRIES + "," + VALID_TOPOLOGY + ", stats AS (SELECT * FROM store_stats),"
                                 + REQUESTS)

FORECAST_REQUEST_MINUTES_SQL = "WITH " + VALID_TOPOLOGY + "," + REQUESTS + """
SELECT * FROM request_minutes"""

FORECAST_REQUEST_REJECTS_SQL = "WITH " + VALID_TOPOLOGY + "," + REQUESTS + """
SELECT request_id, at_text, target_id, reason FROM req_classified WHERE reason IS NOT NULL"""

FORECAST_REQUESTED_SQL = "WITH " + STORE_FORECASTS + """
SELECT * FROM verdicts"""

FORECAST_VERDICT_SUMMARY_SQL = "WITH " + STORE_FORECASTS + """
SELECT bucket_ts, count(*) AS n_targets, count(*) FILTER (WHERE verdict = 'clear') AS n_clear,
       count(*) FILTER (WHERE verdict = 'congested') AS n_congested,
       count(*) FILTER (WHERE verdict IS NULL) AS n_unknown
FROM verdicts GROUP BY 1"""

FORECAST_STORE_UPSERT_SQL = "WITH " + STORE_FORECASTS + """,
writes AS (
  SELECT strftime(bucket_ts, '%Y-%m-%d %H:%M') AS hash_key, target_id AS field,
         CAST(speed_class AS VARCHAR) || '.0' AS value
  FROM verdicts WHERE speed_class IS NOT NULL),
earlier AS (SELECT hash_key, field, value FROM judged WHERE layout = 'forecast' AND valid)
SELECT * FROM writes
UNION ALL
SELECT * FROM earlier e WHERE NOT EXISTS (SELECT 1 FROM writes w WHERE w.hash_key = e.hash_key AND w.field = e.field)"""

FORECAST_WITH_LIVE_STATS_SQL = "WITH " + scored_anchors(
    MINUTE_STATS + "," + CLASSIFIED_ENTRIES + "," + VALID_TOPOLOGY + "," + REQUESTS + """,
stats AS (
  SELECT monitor_id, bucket_ts, avg_speed FROM minute_stats
  UNION ALL
  SELECT s.monitor_id, s.bucket_ts, s.avg_speed FROM store_stats s
  WHERE NOT EXISTS (SELECT 1 FROM minute_stats m WHERE m.monitor_id = s.monitor_id AND m.bucket_ts = s.bucket_ts))""") + """
SELECT * FROM verdicts"""

STORE_FORECAST_HISTORY_ACCURACY_SQL = "WITH " + CLASSIFIED_ENTRIES + """,
past AS (
  SELECT field AS target_id, forecast_ts AS bucket_ts, CAST(num AS INTEGER) AS speed_class
  FROM judged WHERE layout = 'forecast' AND valid),
checked AS (
  SELECT p.*, CAST(CASE WHEN s.avg_speed IS NOT NULL THEN least(6, floor(s.avg_speed / 10)) END AS INTEGER) AS actual
  FROM past p LEFT JOIN store_stats s ON s.monitor_id = p.target_id AND s.bucket_ts = p.bucket_ts)
SELECT target_id, count(*) AS n_forecasts, count(actual) AS n_with_actual,
       count(*) FILTER (WHERE speed_class = actual) AS n_correct,
       count(*) FILTER (WHERE actual IS NOT NULL AND (speed_class > 3) = (actual > 3)) AS n_verdict_correct,
       CASE WHEN count(actual) > 0 THEN (count(*) FILTER (WHERE speed_class = actual)) / count(actual) END AS accuracy
FROM checked GROUP BY 1"""
