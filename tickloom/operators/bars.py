"""Curating vendor bar records: current revisions, row rules, clean bars.

A bar is identified by (instrument_id, bar_interval, bar_ts). Vendors resend
records (exact repeats share a bar_id) and revise bars (a new bar_id with a
later loaded_at). The current value of a bar is the record with the latest
loaded_at, ties to the larger bar_id.

Keys are spread evenly (one key is one bar), so picking the current record is a
plain partial-then-final aggregate: each map task keeps only its best record
per key before the shuffle, and no key can be hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import normalise_symbol

BAR_KEY = ["instrument_id", "bar_interval", "bar_ts"]
SERIES = ["instrument_id", "bar_interval"]
PRICES = ["open", "high", "low", "close"]

CURATED_VALUES = ["bar_id", "symbol", "open", "high", "low", "close", "volume",
                  "trade_count", "vwap", "source", "loaded_at"]
CLEAN_VALUES = ["bar_id", "open", "high", "low", "close", "volume"]

# Rule codes, in ascending text order so the reasons array comes out sorted.
REASON_CODES = ["bad_close", "bad_high", "bad_low", "bad_open", "bad_volume",
                "high_below_low", "no_instrument"]


def price_ok(c: Column) -> Column:
    """A usable price: present, not NaN and positive (NaN compares above all values in Spark)."""
    return F.coalesce(~F.isnan(c) & (c > 0), F.lit(False))


def volume_ok(c: Column) -> Column:
    return F.coalesce(c >= 0, F.lit(False))


def reason_columns() -> dict[str, Column]:
    """Each rule as a boolean column that is true when the record breaks it."""
    ok = {p: price_ok(F.col(p)) for p in PRICES}
    return {
        "bad_close": ~ok["close"],
        "bad_high": ~ok["high"],
        "bad_low": ~ok["low"],
        "bad_open": ~ok["open"],
        "bad_volume": ~volume_ok(F.col("volume")),
        "high_below_low": ok["high"] & ok["low"] & (F.col("high") < F.col("low")),
        "no_instrument": F.col("instrument_id").isNull(),
    }


def reasons_expr() -> Column:
    """Sorted array of the rule codes a record breaks; empty when it passes."""
    rules = reason_columns()
    return F.array_compact(F.array(*[F.when(rules[code], F.lit(code)) for code in REASON_CODES]))


def passes_rules() -> Column:
    rules = reason_columns()
    bad = rules[REASON_CODES[0]]
    for code in REASON_CODES[1:]:
        bad = bad | rules[code]
    return ~bad


def rules_check(raw: DataFrame) -> DataFrame:
    """One row per distinct bar_id: load_date, is_valid and the reasons it fails.

    Rules depend only on a record's own values and repeats are identical, so the
    reasons are computed before the de-duplicating shuffle, which then moves
    only three narrow columns.
    """
    checked = raw.select(
        "bar_id",
        F.to_date("loaded_at").alias("load_date"),
        reasons_expr().alias("reasons"),
    )
    return (checked.dropDuplicates(["bar_id"])
            .select("bar_id", "load_date", (F.size("reasons") == 0).alias("is_valid"), "reasons"))


def current_records(raw: DataFrame, values: list[str]) -> DataFrame:
    """The current record of every bar key with a known instrument.

    Returns the key, the requested value columns of the kept record,
    ``first_loaded_at`` and ``n_records_ids`` (distinct bar_id count).
    Only the requested columns travel through the shuffle.
    """
    carried = [c for c in values if c not in ("loaded_at", "bar_id")]
    best = F.max(F.struct(F.col("loaded_at"), F.col("bar_id"), *[F.col(c) for c in carried]))
    grouped = (raw.where(F.col("instrument_id").isNotNull())
               .groupBy(*BAR_KEY)
               .agg(best.alias("_cur"),
                    F.min("loaded_at").alias("first_loaded_at"),
                    F.size(F.collect_set("bar_id")).alias("_ids")))
    return grouped.select(*BAR_KEY, *[F.col(f"_cur.{c}").alias(c) for c in values],
                          "first_loaded_at", "_ids")


def curated_bars(raw: DataFrame) -> DataFrame:
    """The curated bars table: one current record per bar key, values untouched
    except the symbol, which is trimmed and upper-cased."""
    cur = current_records(raw, CURATED_VALUES)
    return cur.select(
        *BAR_KEY, "bar_id", normalise_symbol(F.col("symbol")).alias("symbol"),
        "open", "high", "low", "close", "volume", "trade_count", "vwap", "source",
        "loaded_at", "first_loaded_at", (F.col("_ids") - 1).cast("int").alias("revisions"))


def clean_bars(raw: DataFrame) -> DataFrame:
    """Current records that pass the bar rules.

    The rules are applied after the current record is chosen, so a bar whose
    latest revision is bad is dropped rather than replaced by an older one.
    """
    best = F.max(F.struct(F.col("loaded_at"), F.col("bar_id"),
                          *[F.col(c) for c in CLEAN_VALUES if c != "bar_id"]))
    cur = (raw.where(F.col("instrument_id").isNotNull())
           .groupBy(*BAR_KEY).agg(best.alias("_cur"))
           .select(*BAR_KEY, *[F.col(f"_cur.{c}").alias(c) for c in CLEAN_VALUES]))
    return cur.where(passes_rules())


def resolve_symbols(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Match records delivered without an instrument id to an instrument by symbol.

    Only the unmapped records are de-duplicated and joined; the instrument list
    is small and its symbol is its natural key, so the join is a lookup.
    """
    unmapped = (raw.where(F.col("instrument_id").isNull())
                .select("bar_id", F.col("symbol").alias("raw_symbol"))
                .dropDuplicates(["bar_id"])
                .withColumn("normalised_symbol", normalise_symbol(F.col("raw_symbol"))))
    lookup = (instruments.groupBy(F.col("symbol").alias("normalised_symbol"))
              .agg(F.min("instrument_id").alias("resolved_instrument_id")))
    return unmapped.join(lookup, "normalised_symbol", "left").select(
        "bar_id", "raw_symbol", "normalised_symbol", "resolved_instrument_id")
