"""Reference SQL (DuckDB dialect) for the forecasting-preparation queries.

Each constant states what the query of the same name in ``forecasting``
returns. Windows use a plain window function over whole series, which is the
simplest statement of the result; the Spark jobs reach the same rows without
one. Random splits use the same keyed MD5 draw as ``functions.draws``.
"""

from tickloom.plans.curation_sql import CLEAN_BARS_CTE, is_nan

SERIES_STATS_CTE = """
stats AS (
    SELECT instrument_id, bar_interval, count(*) AS n_bars,
           min(open) AS open_min, max(open) AS open_max,
           min(high) AS high_min, max(high) AS high_max,
           min(low) AS low_min, max(low) AS low_max,
           min(CAST(volume AS DOUBLE)) AS volume_min, max(CAST(volume AS DOUBLE)) AS volume_max,
           min(close) AS close_min, max(close) AS close_max
    FROM clean_bars GROUP BY ALL)"""


def _scaled(col: str, alias: str | None = None) -> str:
    v = f"CAST(b.{col} AS DOUBLE)"
    return (f"CASE WHEN s.{col}_max = s.{col}_min THEN 0.0 ELSE ({v} - s.{col}_min) / "
            f"(s.{col}_max - s.{col}_min) END AS {alias or col + '_s'}")


SCALED_COLUMNS = ",\n       ".join(_scaled(c) for c in ["open", "high", "low", "volume", "close"])

SCALED_CTE = CLEAN_BARS_CTE + "," + SERIES_STATS_CTE + """,
scaled AS (
    SELECT b.instrument_id, b.bar_interval, b.bar_ts,
       """ + SCALED_COLUMNS + """
    FROM clean_bars b JOIN stats s USING (instrument_id, bar_interval))"""

SAMPLES_CTE = SCALED_CTE + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, bar_interval ORDER BY bar_ts) - 1 AS i,
           count(*) OVER (PARTITION BY instrument_id, bar_interval) AS n
    FROM scaled),
samples AS (
    SELECT instrument_id, bar_interval, i AS sample_idx,
           lead(bar_ts, 50) OVER w AS target_ts,
           list([CAST(open_s AS FLOAT), CAST(high_s AS FLOAT), CAST(low_s AS FLOAT),
                 CAST(volume_s AS FLOAT)]) OVER (
               PARTITION BY instrument_id, bar_interval ORDER BY i
               ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS x,
           CAST(lead(close_s, 50) OVER w AS FLOAT) AS y,
           lead(close_s, 49) OVER w AS prev_close_s,
           lead(close_s, 50) OVER w AS y_double,
           n
    FROM numbered
    WINDOW w AS (PARTITION BY instrument_id, bar_interval ORDER BY i)
    QUALIFY i <= n - 51)"""

SERIES_MINMAX_STATS_SQL = "WITH " + CLEAN_BARS_CTE + "," + SERIES_STATS_CTE + "\nSELECT * FROM stats"

SERIES_MINMAX_SCALE_SQL = "WITH " + SCALED_CTE + "\nSELECT * FROM scaled"

SCALE_WITH_FITTED_STATS_SQL = "WITH " + CLEAN_BARS_CTE + "," + SERIES_STATS_CTE.replace(
    "FROM clean_bars GROUP BY ALL",
    "FROM clean_bars WHERE bar_ts < TIMESTAMP '2025-01-01 00:00:00' GROUP BY ALL") + """
SELECT b.instrument_id, b.bar_interval, b.bar_ts, b.bar_ts < TIMESTAMP '2025-01-01 00:00:00' AS fitted,
       """ + SCALED_COLUMNS + """
FROM clean_bars b JOIN stats s USING (instrument_id, bar_interval)"""

UNSCALE_FORECASTS_SQL = "WITH " + CLEAN_BARS_CTE + "," + SERIES_STATS_CTE + """,
preds AS (
    SELECT DISTINCT pred_id, run_id, bar_id, actual, predicted
    FROM predictions WHERE task = 'forecast')
SELECT p.pred_id, p.run_id, p.bar_id, b.instrument_id, b.bar_interval, b.bar_ts,
       p.actual * (s.close_max - s.close_min) + s.close_min AS actual_price,
       p.predicted * (s.close_max - s.close_min) + s.close_min AS predicted_price
FROM preds p JOIN clean_bars b USING (bar_id) JOIN stats s USING (instrument_id, bar_interval)"""

SLIDING_WINDOW_SAMPLES_SQL = "WITH " + SAMPLES_CTE + """
SELECT instrument_id, bar_interval, sample_idx, target_ts, x, y FROM samples"""

SAMPLE_LOOKUP_SQL = "WITH " + SAMPLES_CTE + """,
counts AS (SELECT instrument_id, bar_interval, greatest(count(*) - 50, 0) AS n_samples
           FROM clean_bars GROUP BY ALL),
requests AS (
    SELECT c.*, r.requested,
           CASE WHEN r.requested < 0 THEN c.n_samples + r.requested ELSE r.requested END AS sample_idx
    FROM counts c CROSS JOIN (VALUES (0), (1000), (-1)) r(requested))
SELECT q.instrument_id, q.bar_interval, CAST(q.requested AS BIGINT) AS requested,
       CAST(q.sample_idx AS BIGINT) AS sample_idx, q.n_samples, s.x, s.y
FROM requests q JOIN samples s USING (instrument_id, bar_interval, sample_idx)"""

WINDOW_FLATTEN_SQL = "WITH " + SAMPLES_CTE + """
SELECT instrument_id, bar_interval, sample_idx, flatten(x) AS x_flat, y FROM samples"""

POSITIONAL_ENCODING_SQL = "WITH " + SAMPLES_CTE + """
SELECT instrument_id, bar_interval, sample_idx,
       list_transform(x, lambda r, t: list_transform(r, lambda v, c:
           CAST(v AS DOUBLE) + CASE WHEN (c - 1) % 2 = 0
               THEN sin((t - 1) * pow(10000.0, -(2.0 * floor((c - 1) / 2)) / 4.0))
               ELSE cos((t - 1) * pow(10000.0, -(2.0 * floor((c - 1) / 2)) / 4.0)) END)) AS x_pe
FROM samples"""

HOT_SERIES_WINDOWS_SQL = "WITH " + SAMPLES_CTE.replace(
    "FROM current_bars WHERE",
    "FROM current_bars WHERE instrument_id = 99999000001 AND bar_interval = '1s' AND") + """
SELECT sample_idx, target_ts, x, y FROM samples"""

FORECAST_BASELINES_SQL = "WITH " + SAMPLES_CTE + """
SELECT instrument_id, bar_interval, count(*) AS n_samples,
       avg((prev_close_s - y_double) ^ 2) AS naive_mse, var_pop(y_double) AS mean_mse
FROM samples GROUP BY ALL"""


def keyed_uniform(seed: str, salt: str, *keys: str) -> str:
    """The keyed draw of ``functions.draws.uniform`` in DuckDB."""
    text = f"'{seed}:{salt}:' || " + " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"CAST(('0x' || substr(md5({text}), 1, 13)) AS UBIGINT) / 4503599627370496.0"


SPLIT_CTE = CLEAN_BARS_CTE + """,
counts AS (SELECT instrument_id, bar_interval, greatest(count(*) - 50, 0) AS n
           FROM clean_bars GROUP BY ALL),
sample_keys AS (
    SELECT instrument_id, bar_interval, unnest(range(n)) AS sample_idx FROM counts),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY u, instrument_id, bar_interval, sample_idx) - 1 AS r,
           count(*) OVER () AS total
    FROM (SELECT *, """ + keyed_uniform("42", "split", "instrument_id", "bar_interval", "sample_idx") + """ AS u
          FROM sample_keys) d),
sized AS (
    SELECT *, CAST(floor(0.7::DOUBLE * total) AS BIGINT) AS n_train,
           CAST(floor(0.15::DOUBLE * total) AS BIGINT) AS n_val FROM ranked),
split AS (
    SELECT instrument_id, bar_interval, sample_idx,
           CASE WHEN r < n_train THEN 'train' WHEN r < n_train + n_val THEN 'val' ELSE 'test' END AS split,
           CASE WHEN r < n_train THEN r WHEN r < n_train + n_val THEN r - n_train
                ELSE r - n_train - n_val END AS split_rank
    FROM sized)"""

THREE_WAY_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT * FROM split"

EVAL_BATCHES_SQL = "WITH " + SPLIT_CTE + """
SELECT instrument_id, bar_interval, sample_idx, split, split_rank // 32 AS batch_id,
       CAST(split_rank % 32 AS INTEGER) AS pos_in_batch
FROM split WHERE split IN ('val', 'test')"""

TRAIN_EPOCH_BATCHES_SQL = "WITH " + SPLIT_CTE + """,
per_epoch AS (
    SELECT s.instrument_id, s.bar_interval, s.sample_idx, e.epoch
    FROM split s CROSS JOIN (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS epoch) e
    WHERE s.split = 'train')
SELECT epoch, instrument_id, bar_interval, sample_idx,
       (row_number() OVER (PARTITION BY epoch ORDER BY u, instrument_id, bar_interval, sample_idx) - 1) // 32
           AS batch_id
FROM (SELECT *, """ + keyed_uniform("42", "epoch", "epoch", "instrument_id", "bar_interval", "sample_idx") + """ AS u
      FROM per_epoch) d"""

EVENTS_BARS_CTE = """
kept AS (
    SELECT DISTINCT * FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL AND NOT """ + is_nan("value") + """),
hourly AS (
    SELECT event_type, date_trunc('hour', ts) AS hour,
           min({'ts': ts, 'event_id': event_id, 'value': value}).value AS open,
           max(value) AS high, min(value) AS low,
           max({'ts': ts, 'event_id': event_id, 'value': value}).value AS close,
           count(*) AS volume
    FROM kept GROUP BY ALL)"""

EVENTS_HOURLY_BARS_SQL = "WITH " + EVENTS_BARS_CTE + "\nSELECT * FROM hourly"

EVENTS_HOURLY_WINDOWS_SQL = "WITH " + EVENTS_BARS_CTE + """,
ev_stats AS (
    SELECT event_type, min(open) AS open_min, max(open) AS open_max, min(high) AS high_min,
           max(high) AS high_max, min(low) AS low_min, max(low) AS low_max,
           min(CAST(volume AS DOUBLE)) AS volume_min, max(CAST(volume AS DOUBLE)) AS volume_max,
           min(close) AS close_min, max(close) AS close_max
    FROM hourly GROUP BY ALL),
scaled AS (
    SELECT b.event_type, b.hour,
       """ + SCALED_COLUMNS + """
    FROM hourly b JOIN ev_stats s USING (event_type)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY hour) - 1 AS i,
           count(*) OVER (PARTITION BY event_type) AS n FROM scaled)
SELECT event_type, i AS sample_idx, lead(hour, 50) OVER w AS target_hour,
       list([CAST(open_s AS FLOAT), CAST(high_s AS FLOAT), CAST(low_s AS FLOAT),
             CAST(volume_s AS FLOAT)]) OVER (PARTITION BY event_type ORDER BY i
             ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS x,
       CAST(lead(close_s, 50) OVER w AS FLOAT) AS y
FROM numbered
WINDOW w AS (PARTITION BY event_type ORDER BY i)
QUALIFY i <= n - 51"""
