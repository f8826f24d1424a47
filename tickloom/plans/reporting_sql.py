"""Reference SQL (DuckDB dialect) for the prediction and run-log reports."""

from tickloom.plans.curation_sql import is_nan

USABLE_PREDICTIONS = """
usable AS (
    SELECT DISTINCT * FROM predictions
    WHERE task = '{task}' AND actual IS NOT NULL AND predicted IS NOT NULL
      AND NOT """ + is_nan("actual") + " AND NOT " + is_nan("predicted") + ")"

FORECAST_BATCH_LOSS_SQL = "WITH " + USABLE_PREDICTIONS.format(task="forecast") + """,
batches AS (
    SELECT run_id, split, split_pos // 32 AS batch, count(*) AS n,
           sum((predicted - actual) ^ 2) AS sse
    FROM usable GROUP BY ALL)
SELECT run_id, split, sum(n)::BIGINT AS n_rows, count(*) AS n_batches, avg(sse / n) AS batch_loss,
       sum(sse) / sum(n) AS row_mse
FROM batches GROUP BY ALL"""

CONFUSION_CTE = USABLE_PREDICTIONS.format(task="classify") + """,
conf AS (
    SELECT run_id, CAST(floor(actual) AS INTEGER) AS label,
           CAST(floor(predicted) AS INTEGER) AS prediction, count(*) AS n
    FROM usable GROUP BY ALL)"""

CONFUSION_TABLE_SQL = "WITH " + CONFUSION_CTE + "\nSELECT * FROM conf"

PER_CLASS_CTE = CONFUSION_CTE + """,
classes AS (
    SELECT run_id, label AS class FROM conf UNION SELECT run_id, prediction FROM conf),
counts AS (
    SELECT c.run_id, c.class,
           coalesce(sum(f.n) FILTER (WHERE f.label = c.class), 0)::BIGINT AS support,
           coalesce(sum(f.n) FILTER (WHERE f.prediction = c.class), 0)::BIGINT AS predicted,
           coalesce(sum(f.n) FILTER (WHERE f.label = c.class AND f.prediction = c.class), 0)::BIGINT AS tp
    FROM classes c JOIN conf f USING (run_id) GROUP BY ALL),
scored AS (
    SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
              CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
    FROM counts),
per_class AS (
    SELECT run_id, class, support, predicted, tp, precision, recall,
           CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                ELSE 0.0 END AS f1
    FROM scored)"""

PER_CLASS_METRICS_SQL = "WITH " + PER_CLASS_CTE + "\nSELECT * FROM per_class"

CLASS_METRICS_BY_RUN_SQL = "WITH " + PER_CLASS_CTE + """
SELECT run_id, sum(support)::BIGINT AS n_rows, sum(tp) / sum(support) AS accuracy,
       sum(precision * support) / sum(support) AS precision,
       sum(recall * support) / sum(support) AS recall,
       sum(f1 * support) / sum(support) AS f1_score
FROM per_class GROUP BY ALL"""

DAILY_TRAIN_GATE_SQL = """
WITH latest AS (
    SELECT dag_id, logical_date, kind, status,
           row_number() OVER (PARTITION BY dag_id, logical_date, kind
                              ORDER BY attempt DESC, started_at DESC) AS rn
    FROM runs),
day AS (
    SELECT dag_id, logical_date,
           CAST(count(*) FILTER (WHERE kind = 'etl') AS INTEGER) AS etl_attempts,
           coalesce(bool_or(kind = 'etl' AND status = 'success'), false) AS train_allowed,
           CAST(count(*) FILTER (WHERE kind = 'train') AS INTEGER) AS train_attempts
    FROM runs GROUP BY ALL)
SELECT d.dag_id, d.logical_date, d.etl_attempts, e.status AS etl_status, d.train_allowed,
       d.train_attempts, t.status AS train_status,
       d.train_attempts > 0 AND NOT d.train_allowed AS gate_violation
FROM day d
LEFT JOIN latest e ON e.dag_id = d.dag_id AND e.logical_date = d.logical_date AND e.kind = 'etl' AND e.rn = 1
LEFT JOIN latest t ON t.dag_id = d.dag_id AND t.logical_date = d.logical_date AND t.kind = 'train' AND t.rn = 1"""

RETRY_REPORT_SQL = """
WITH per_day AS (
    SELECT dag_id, kind, logical_date,
           count(*) FILTER (WHERE attempt = 1 AND status = 'failed') AS first_failed,
           bool_or(attempt = 2) AS retried,
           coalesce(bool_or(attempt = 2 AND status = 'success'), false) AS retry_ok,
           count(*) FILTER (WHERE status IS NULL) AS lost,
           coalesce(bool_or(status = 'success'), false) AS ok
    FROM runs GROUP BY ALL)
SELECT dag_id, kind, count(*) AS days, sum(first_failed)::BIGINT AS first_failed,
       count(*) FILTER (WHERE retried) AS retried, count(*) FILTER (WHERE retry_ok) AS retry_succeeded,
       sum(lost)::BIGINT AS lost, count(*) FILTER (WHERE ok) AS day_success,
       count(*) FILTER (WHERE ok) / count(*) AS success_rate
FROM per_day GROUP BY ALL"""

LATEST_TRAIN_METRICS_SQL = """
SELECT dag_id, run_id, run_name, logical_date, params ->> '$.model_type' AS model_type,
       metrics.accuracy AS accuracy, metrics.f1_score AS f1_score, metrics.test_loss AS test_loss,
       metrics.train_samples AS train_samples, metrics.test_samples AS test_samples
FROM runs WHERE kind = 'train' AND status = 'success'
QUALIFY row_number() OVER (PARTITION BY dag_id
                           ORDER BY logical_date DESC, attempt DESC, started_at DESC, run_id DESC) = 1"""

RUN_PARAMS_SQL = """
SELECT r.run_id, r.kind, j.key AS param,
       CASE WHEN j.type = 'NULL' THEN NULL
            WHEN j.type = 'VARCHAR' THEN j.value ->> '$'
            ELSE CAST(j.value AS VARCHAR) END AS value
FROM runs r, json_each(r.params) j
WHERE json_valid(r.params) AND json_type(r.params) = 'OBJECT'"""

RUN_LOG_AUDIT_SQL = """
SELECT run_id, dag_id, kind, run_name, status,
       coalesce(run_name = kind || '_run_' || strftime(started_at, '%Y%m%d_%H%M%S'), false) AS check_name,
       coalesce(status IN ('success', 'failed') AND ended_at IS NOT NULL, false) AS is_final,
       CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_seconds
FROM runs"""

TYPED_SPEC_VALIDATE_SQL = """
SELECT spec_id, CAST(count(*) AS INTEGER) AS n_columns,
       coalesce(list_sort(list_distinct(list(type_name) FILTER (WHERE lower(type_name) NOT IN
           ('int', 'integer', 'float', 'double', 'string', 'str', 'bool', 'boolean', 'date',
            'timestamp', 'datetime')))), []) AS bad_types0
FROM type_specs GROUP BY ALL"""

TYPED_SPEC_VALIDATE_SQL = """
WITH v AS (""" + TYPED_SPEC_VALIDATE_SQL + """)
SELECT spec_id, n_columns, len(bad_types0) = 0 AS valid, bad_types0 AS bad_types FROM v"""
