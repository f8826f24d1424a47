"""Reference SQL (DuckDB dialect) for the reports on bars and forecasts in service."""

from tickloom.plans.curation_sql import CLEAN_BARS_CTE

SERIES_GAP_REPORT_SQL = "WITH " + CLEAN_BARS_CTE + """,
days AS (SELECT DISTINCT trading_date::TIMESTAMP AS d FROM trading_days WHERE trading_date IS NOT NULL),
grid AS (
    SELECT '1d' AS bar_interval, d AS ts FROM days
    UNION ALL SELECT '1s', d + to_seconds(s) FROM days, range(52200, 75600) AS r(s)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY bar_interval ORDER BY ts) AS slot FROM grid),
placed AS (
    SELECT instrument_id, bar_interval, slot,
           lag(slot) OVER (PARTITION BY instrument_id, bar_interval ORDER BY slot) AS prev
    FROM clean_bars c JOIN numbered n USING (bar_interval) WHERE c.bar_ts = n.ts)
SELECT p.instrument_id, p.bar_interval, a.ts AS gap_start, b.ts AS gap_end, p.slot - p.prev - 1 AS n_missing
FROM placed p JOIN numbered a ON a.bar_interval = p.bar_interval AND a.slot = p.prev + 1
JOIN numbered b ON b.bar_interval = p.bar_interval AND b.slot = p.slot - 1
WHERE p.slot - p.prev > 1"""

SERVED_FORECAST_MONITORING_SQL = "WITH " + CLEAN_BARS_CTE + """,
latest AS (
    SELECT *, predicted_scaled * (close_max - close_min) + close_min AS price FROM served_forecasts
    QUALIFY row_number() OVER (PARTITION BY ckpt_id, instrument_id, bar_interval, last_ts
                               ORDER BY served_at DESC, forecast_id DESC) = 1),
bars_before AS (
    SELECT l.*, c.close AS previous FROM latest l ASOF LEFT JOIN clean_bars c
    ON l.instrument_id = c.instrument_id AND l.bar_interval = c.bar_interval AND l.last_ts >= c.bar_ts),
both_sides AS (
    SELECT l.*, c.close AS outcome, coalesce(isfinite(price), false) AS usable FROM bars_before l ASOF LEFT JOIN clean_bars c
    ON l.instrument_id = c.instrument_id AND l.bar_interval = c.bar_interval AND l.last_ts < c.bar_ts)
SELECT ckpt_id, bar_interval, last_ts::DATE AS last_date, count(*) AS forecasts,
       count(*) FILTER (WHERE usable AND outcome IS NULL) AS pending,
       count(*) FILTER (WHERE usable AND outcome IS NOT NULL AND previous IS NOT NULL) AS scored,
       avg(abs(price - outcome) / outcome) FILTER (WHERE usable AND outcome IS NOT NULL AND previous IS NOT NULL) AS mape,
       avg(abs(previous - outcome) / outcome) FILTER (WHERE usable AND outcome IS NOT NULL AND previous IS NOT NULL) AS naive_mape
FROM both_sides GROUP BY ALL"""

FAILED_RUN_CAUSES_SQL = r"""WITH failed AS (
    SELECT *, list_filter(string_split(error_text, chr(10)), lambda l: regexp_matches(l, '[^ \t\r]'))[-1] AS line
    FROM runs WHERE status = 'failed')
SELECT kind, trim(string_split(line, ':')[1], chr(32) || chr(9) || chr(13)) AS error_type, count(*) AS failures,
       count(DISTINCT dag_id) AS dags, min(started_at) AS first_at, max(started_at) AS last_at,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM runs r WHERE r.dag_id = failed.dag_id AND r.kind = failed.kind AND r.status = 'success'
           AND r.logical_date = failed.logical_date AND r.started_at > failed.started_at)) AS recovered
FROM failed GROUP BY ALL"""
