"""DuckDB statements of what the model jobs return, over the input tables."""

from roadcast.plans.training_sql import STORE_WEEK_FEATURES

# Gate and latest-wins registry over the candidate models.
REGISTRY = """
gate AS (
  SELECT model_uri, target_id, trained_at AT TIME ZONE 'UTC' AS trained_at,
         CASE WHEN n_test > 0 THEN n_correct / n_test END AS accuracy,
         coalesce(CASE WHEN n_test > 0 THEN n_correct / n_test END > 0.6, false) AS accepted,
         weights, intercepts
  FROM model_store),
accepted AS (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY trained_at DESC, model_uri DESC) AS newest,
         count(*) OVER (PARTITION BY target_id) AS n_accepted
  FROM gate WHERE accepted),
current_models AS (SELECT * FROM accepted WHERE newest = 1)"""

# Linear scores: margin[c] = intercepts[c] + sum_j weights[c][j] * features[j], summed left to right.
SCORED = STORE_WEEK_FEATURES + "," + REGISTRY + """,
scored AS (
  SELECT s.target_id, s.bucket_ts, s.label, s.is_train, m.model_uri,
         CASE WHEN m.weights IS NOT NULL THEN
           list_position(mg, list_max(mg)) - 1 END AS predicted
  FROM split s LEFT JOIN current_models m USING (target_id),
  LATERAL (SELECT list_transform(range(7), lambda c: m.intercepts[c + 1]
             + list_reduce(list_transform(range(15), lambda j: m.weights[c + 1][j + 1] * s.features[j + 1]),
                           lambda a, b: a + b)) AS mg))"""

MODEL_GATE_SQL = "WITH " + REGISTRY + """
SELECT model_uri, target_id, trained_at, accuracy, accepted FROM gate"""

CURRENT_MODEL_REGISTRY_SQL = "WITH " + REGISTRY + """
SELECT target_id, model_uri, trained_at, accuracy, n_accepted FROM current_models"""

MODEL_ACCURACY_HISTORY_SQL = "WITH " + REGISTRY + """
SELECT g.model_uri, g.target_id, g.trained_at,
       CAST(row_number() OVER (PARTITION BY g.target_id ORDER BY g.trained_at, g.model_uri) AS INTEGER) AS run_no,
       g.accuracy, g.accepted,
       lag(g.accuracy) OVER (PARTITION BY g.target_id ORDER BY g.trained_at, g.model_uri) AS prev_accuracy,
       coalesce(g.model_uri = c.model_uri, false) AS is_current
FROM gate g LEFT JOIN current_models c USING (target_id)"""

MODEL_WEIGHT_DRIFT_SQL = """
WITH runs AS (
  SELECT model_uri, target_id, weights, intercepts,
         lag(model_uri) OVER w AS prev_model_uri, lag(weights) OVER w AS pw, lag(intercepts) OVER w AS pi
  FROM model_store WINDOW w AS (PARTITION BY target_id ORDER BY trained_at, model_uri))
SELECT model_uri, target_id, prev_model_uri,
       sqrt(list_reduce(list_transform(range(105), lambda i: (flatten(weights)[i + 1] - flatten(pw)[i + 1])
                                                      * (flatten(weights)[i + 1] - flatten(pw)[i + 1])),
                        lambda a, b: a + b, 0.0)) AS weight_distance,
       sqrt(list_reduce(list_transform(range(7), lambda i: (intercepts[i + 1] - pi[i + 1]) * (intercepts[i + 1] - pi[i + 1])),
                        lambda a, b: a + b, 0.0)) AS intercept_distance,
       CAST(list_sum(list_transform(range(7), lambda c:
            CASE WHEN sign(list_reduce(weights[c + 1], lambda a, b: a + b, 0.0))
                      <> sign(list_reduce(pw[c + 1], lambda a, b: a + b, 0.0)) THEN 1 ELSE 0 END)) AS INTEGER) AS class_flips
FROM runs WHERE prev_model_uri IS NOT NULL"""

REGISTRY_POINTER_AUDIT_SQL = "WITH " + REGISTRY + """,
pointers AS (SELECT DISTINCT field AS target_id, value AS store_uri FROM store_snapshot WHERE hash_key = 'model'),
both_sides AS (
  SELECT coalesce(p.target_id, c.target_id) AS target_id, p.store_uri, c.model_uri AS current_uri
  FROM pointers p FULL JOIN current_models c USING (target_id))
SELECT target_id, store_uri, current_uri,
       CASE WHEN store_uri IS NULL THEN 'no_pointer'
            WHEN store_uri NOT IN (SELECT model_uri FROM model_store) THEN 'unknown_uri'
            WHEN current_uri IS NULL THEN 'no_current'
            WHEN store_uri = current_uri THEN 'same'
            ELSE 'stale' END AS status
FROM both_sides"""

SCORE_SAMPLES_WITH_MODELS_SQL = "WITH " + SCORED + """
SELECT target_id, bucket_ts, label, CAST(predicted AS INTEGER) AS predicted, model_uri FROM scored"""

EVALUATE_CURRENT_MODELS_SQL = "WITH " + SCORED + """,
tested AS (
  SELECT target_id, count(*) AS n_test, count(*) FILTER (WHERE predicted = label) AS n_correct
  FROM scored WHERE NOT is_train AND predicted IS NOT NULL GROUP BY 1)
SELECT c.target_id, c.model_uri, coalesce(t.n_test, 0) AS n_test, coalesce(t.n_correct, 0) AS n_correct,
       CASE WHEN t.n_test > 0 THEN t.n_correct / t.n_test END AS accuracy
FROM current_models c JOIN targets USING (target_id) LEFT JOIN tested t USING (target_id)"""

CONFUSION_MATRIX_CURRENT_MODELS_SQL = "WITH " + SCORED + """
SELECT target_id, label, CAST(predicted AS INTEGER) AS predicted, count(*) AS n
FROM scored WHERE predicted IS NOT NULL GROUP BY 1, 2, 3"""

FORECAST_BACKTEST_CURRENT_MODELS_SQL = "WITH " + SCORED + """
SELECT target_id, CAST(bucket_ts AS DATE) AS day, count(*) AS n_scored,
       count(*) FILTER (WHERE predicted = label) AS n_correct,
       count(*) FILTER (WHERE (predicted > 3) = (label > 3)) AS n_verdict_correct,
       (count(*) FILTER (WHERE predicted = label)) / count(*) AS accuracy,
       (count(*) FILTER (WHERE (predicted > 3) = (label > 3))) / count(*) AS verdict_accuracy
FROM scored WHERE predicted IS NOT NULL GROUP BY 1, 2"""

TRAINING_REPORT_TEXT_SQL = "WITH " + SCORED + """,
tested AS (
  SELECT target_id, count(*) AS n_test, count(*) FILTER (WHERE predicted = label) AS n_correct
  FROM scored WHERE NOT is_train AND predicted IS NOT NULL GROUP BY 1),
accuracies AS (
  SELECT c.target_id, CASE WHEN t.n_test > 0 THEN t.n_correct / t.n_test END AS accuracy
  FROM current_models c JOIN targets USING (target_id) LEFT JOIN tested t USING (target_id)),
body AS (
  SELECT target_id, CAST(row_number() OVER (PARTITION BY target_id ORDER BY bucket_ts) AS INTEGER) AS line_no,
         '(' || CAST(CAST(label AS DOUBLE) AS VARCHAR) || ',['
             || array_to_string(list_transform(features, lambda v: CAST(v AS VARCHAR)), ',') || '])' AS line
  FROM samples)
SELECT * FROM body
UNION ALL
SELECT a.target_id, CAST(n.n + 1 AS INTEGER) AS line_no, CAST(a.accuracy AS VARCHAR) AS line
FROM accuracies a JOIN (SELECT target_id, count(*) AS n FROM samples GROUP BY 1) n USING (target_id)
WHERE a.accuracy IS NOT NULL"""
