"""Reference SQL (DuckDB dialect) for the curation queries.

Each constant states, over the raw tables registered as views under their
names, what the query of the same name in ``curation`` returns. The tests run
both and compare them.

DuckDB may fold ``isnan`` on a Parquet column to false from the file's column
statistics, which do not record NaN, so NaN is tested through its text form.
"""


def is_nan(col: str) -> str:
    return f"(lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan'))"


LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

CURRENT_BARS_CTE = """
current_bars AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY instrument_id, bar_interval, bar_ts
            ORDER BY loaded_at DESC, bar_id DESC) AS rn
        FROM bars WHERE instrument_id IS NOT NULL) t
    WHERE rn = 1)"""

PASSES_RULES = """
    open > 0 AND NOT """ + is_nan("open") + """ AND high > 0 AND NOT """ + is_nan("high") + """
    AND low > 0 AND NOT """ + is_nan("low") + """ AND close > 0 AND NOT """ + is_nan("close") + """
    AND volume >= 0 AND high >= low"""

CLEAN_BARS_CTE = CURRENT_BARS_CTE + """,
clean_bars AS (
    SELECT instrument_id, bar_interval, bar_ts, bar_id, open, high, low, close, volume
    FROM current_bars WHERE""" + PASSES_RULES + ")"

BARS_CLEAN_SQL = "WITH " + CLEAN_BARS_CTE + "\nSELECT * FROM clean_bars"

FEATURE_TARGET_SELECT_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT instrument_id, bar_interval, bar_ts,
       [open, high, low, CAST(volume AS DOUBLE)] AS features, close AS target
FROM clean_bars"""

BARS_BATCH_INGEST_SQL = """
WITH keyed AS (SELECT * FROM bars WHERE instrument_id IS NOT NULL),
agg AS (
    SELECT instrument_id, bar_interval, bar_ts, min(loaded_at) AS first_loaded_at,
           CAST(count(DISTINCT bar_id) - 1 AS INTEGER) AS revisions
    FROM keyed GROUP BY ALL),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY instrument_id, bar_interval, bar_ts
            ORDER BY loaded_at DESC, bar_id DESC) AS rn FROM keyed) t
    WHERE rn = 1)
SELECT c.instrument_id, c.bar_interval, c.bar_ts, c.bar_id,
       translate(trim(c.symbol), '""" + LOWER + "', '" + UPPER + """') AS symbol,
       c.open, c.high, c.low, c.close, c.volume, c.trade_count, c.vwap, c.source,
       c.loaded_at, a.first_loaded_at, a.revisions
FROM cur c JOIN agg a USING (instrument_id, bar_interval, bar_ts)"""

REASONS = """list_filter([
        CASE WHEN close IS NULL OR """ + is_nan("close") + """ OR close <= 0 THEN 'bad_close' END,
        CASE WHEN high IS NULL OR """ + is_nan("high") + """ OR high <= 0 THEN 'bad_high' END,
        CASE WHEN low IS NULL OR """ + is_nan("low") + """ OR low <= 0 THEN 'bad_low' END,
        CASE WHEN open IS NULL OR """ + is_nan("open") + """ OR open <= 0 THEN 'bad_open' END,
        CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END,
        CASE WHEN high > 0 AND NOT """ + is_nan("high") + """ AND low > 0 AND NOT """ + is_nan("low") + """
             AND high < low THEN 'high_below_low' END,
        CASE WHEN instrument_id IS NULL THEN 'no_instrument' END], lambda r: r IS NOT NULL)"""

BAR_RULES_CHECK_SQL = """
WITH checked AS (
    SELECT DISTINCT bar_id, CAST(loaded_at AS DATE) AS load_date, """ + REASONS + """ AS reasons
    FROM bars)
SELECT bar_id, load_date, len(reasons) = 0 AS is_valid, reasons FROM checked"""

_PROFILE_COLUMNS = [
    ("bar_id", False), ("instrument_id", False), ("symbol", False), ("bar_interval", False),
    ("bar_ts", False), ("open", True), ("high", True), ("low", True), ("close", True),
    ("volume", False), ("trade_count", False), ("vwap", True), ("source", False),
    ("loaded_at", False), ("vendor_note", False)]

BARS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS rows,
       count(*) - count({name}) AS nulls,
       {f"count(*) FILTER (WHERE {is_nan(name)})" if floating else "CAST(0 AS BIGINT)"} AS nans,
       count(DISTINCT {name}) AS distinct_values FROM bars"""
    for name, floating in _PROFILE_COLUMNS)

LATE_BAR_REPORT_SQL = """
WITH raw AS (SELECT * FROM bars WHERE bar_interval IN ('1d', '1s')),
records AS (
    SELECT DISTINCT bar_id, bar_interval, CAST(loaded_at AS DATE) AS load_date,
           epoch_us(loaded_at) - epoch_us(bar_ts + CASE WHEN bar_interval = '1d'
               THEN INTERVAL 1 DAY ELSE INTERVAL 1 SECOND END) AS delay_us
    FROM raw),
per_day AS (
    SELECT bar_interval, load_date, count(*) AS records,
           count(*) FILTER (WHERE delay_us > 86400000000) AS late_records,
           CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
    FROM records GROUP BY ALL),
firsts AS (
    SELECT bar_interval, CAST(f.loaded_at AS DATE) AS load_date, count(*) AS firsts FROM (
        SELECT bar_interval, min({'loaded_at': loaded_at, 'bar_id': bar_id}) AS f
        FROM raw GROUP BY instrument_id, bar_interval, bar_ts) k
    GROUP BY ALL)
SELECT p.bar_interval, p.load_date, p.records, p.late_records, p.max_delay_seconds,
       p.records - coalesce(f.firsts, 0) AS revisions
FROM per_day p LEFT JOIN firsts f USING (bar_interval, load_date)"""

SYMBOL_RESOLUTION_SQL = """
WITH unmapped AS (
    SELECT DISTINCT bar_id, symbol AS raw_symbol,
           translate(trim(symbol), '""" + LOWER + "', '" + UPPER + """') AS normalised_symbol
    FROM bars WHERE instrument_id IS NULL),
lookup AS (SELECT symbol, min(instrument_id) AS resolved_instrument_id FROM instruments GROUP BY symbol)
SELECT u.bar_id, u.raw_symbol, u.normalised_symbol, l.resolved_instrument_id
FROM unmapped u LEFT JOIN lookup l ON l.symbol = u.normalised_symbol"""

SERIES_CATALOG_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT instrument_id, bar_interval, count(*) AS n_bars, min(bar_ts) AS first_ts,
       max(bar_ts) AS last_ts, greatest(count(*) - 50, 0) AS n_samples
FROM clean_bars GROUP BY ALL"""

INSTRUMENT_SERIES_REPORT_SQL = "WITH " + CLEAN_BARS_CTE + """,
cover AS (
    SELECT instrument_id, count(*) AS n_bars, min(bar_ts) AS first_ts, max(bar_ts) AS last_ts
    FROM clean_bars WHERE bar_interval = '1d' GROUP BY ALL)
SELECT i.instrument_id, i.symbol, trim(i.name) AS name, i.exchange,
       i.delisted_on IS NULL AS is_listed, coalesce(c.n_bars, 0) AS n_bars, c.first_ts, c.last_ts,
       greatest(coalesce(c.n_bars, 0) - 50, 0) AS n_samples
FROM instruments i LEFT JOIN cover c USING (instrument_id)"""
