"""Reference SQL (DuckDB dialect) for the classifier's data preparation."""

from tickloom.plans.curation_sql import is_nan
from tickloom.plans.forecasting_sql import keyed_uniform

_FEATURES = ["ret_1d", "ret_5d", "vol_10d", "volume_z"]
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT {is_nan(c)}" for c in _FEATURES)

PREPARED_CTE = """
prepared AS (
    SELECT DISTINCT signal_id, instrument_id, as_of, [ret_1d, ret_5d, vol_10d, volume_z] AS features,
           CAST(label AS INTEGER) AS label
    FROM signals WHERE label IN (0, 1, 2) AND """ + _COMPLETE + ")"

LABELLED_TABLE_PREPARE_SQL = "WITH " + PREPARED_CTE + "\nSELECT * FROM prepared"

HOLDOUT_SPLIT_SQL = "WITH " + PREPARED_CTE + """,
ranked AS (
    SELECT signal_id, row_number() OVER (ORDER BY u, signal_id) - 1 AS r, count(*) OVER () AS n
    FROM (SELECT *, """ + keyed_uniform("42", "holdout", "signal_id") + """ AS u FROM prepared) d)
SELECT signal_id, CASE WHEN r < CAST(ceil(0.2::DOUBLE * n) AS BIGINT) THEN 'test' ELSE 'train' END AS split
FROM ranked"""
