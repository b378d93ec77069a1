"""From landed bar rows to the stored daily bar table.

The bar table holds one row per (ticker, date). Landings repeat keys: later runs
re-land a session, sometimes with revised values, and a fallback vendor covers
keys the primary one misses. The stored table is what a keyed upsert would
leave after applying every landing in order, with the primary vendor taking
precedence. It is computed as one aggregation on the key, so repeats are
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe import defaults
from marketframe.functions.columns import nan_to_null, normalize_ticker, to_decimal

PRICES = ("open", "high", "low", "close")
BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")


def normalize_bars(landings: DataFrame) -> DataFrame:
    """Tabular vendor bars to the seven bar columns; NaN prices become NULL.

    Tickers and dates are unchanged and every landed row is kept.
    """
    return landings.select("ticker", "date", *[nan_to_null(c).alias(c) for c in PRICES], "volume")


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Drop rows with any missing bar field (NaN already counts as missing)."""
    return bars.dropna(subset=list(BAR_COLUMNS))


def clean_landings(landings: DataFrame) -> DataFrame:
    """Landings fit to store: normalised ticker, complete, not dated after the fetch."""
    return landings.select(
        normalize_ticker("ticker").alias("ticker"),
        "date",
        *[nan_to_null(c).alias(c) for c in PRICES],
        "volume",
        "vendor",
        "run_id",
        "fetched_at",
    ).where(
        F.col("date").isNotNull()
        & F.col("open").isNotNull()
        & F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("close").isNotNull()
        & F.col("volume").isNotNull()
        & (F.col("date") <= F.to_date("fetched_at"))
    )


def winner_struct() -> F.Column:
    # The order of the fields is the order of precedence between competing rows.
    return F.struct("fetched_at", "run_id", "close", "volume", "open", "high", "low")


WINNER = "struct<fetched_at: timestamp_ntz, run_id: bigint, close: double, volume: bigint, open: double, high: double, low: double>"
STANDINGS = f"ticker string, date date, a {WINNER}, b {WINNER}, a_first timestamp_ntz, b_first timestamp_ntz"


def bar_standings(
    landings: DataFrame,
    primary: str = defaults.PRIMARY_VENDOR,
    fallback: str = defaults.FALLBACK_VENDOR,
) -> DataFrame:
    """Per key, the winning landing and the first fetch of the primary (``a``) and of the fallback vendor (``b``).

    Standings of any parts of the landings merge into those of all, in any order and with repeats.
    """
    is_primary = F.col("vendor") == F.lit(primary)
    is_fallback = F.col("vendor") == F.lit(fallback)
    return clean_landings(landings).groupBy("ticker", "date").agg(
        F.max(F.when(is_primary, winner_struct())).alias("a"),
        F.max(F.when(is_fallback, winner_struct())).alias("b"),
        F.min(F.when(is_primary, F.col("fetched_at"))).alias("a_first"),
        F.min(F.when(is_fallback, F.col("fetched_at"))).alias("b_first"),
    )


def merge_standings(standings: DataFrame, more: DataFrame) -> DataFrame:
    both = standings.unionByName(more).groupBy("ticker", "date")
    return both.agg(F.max("a").alias("a"), F.max("b").alias("b"), F.min("a_first").alias("a_first"), F.min("b_first").alias("b_first"))


def bars_of(standings: DataFrame) -> DataFrame:
    """The stored bars that standings stand for: the primary vendor's where it has any."""
    won = standings.select(
        "ticker",
        "date",
        F.coalesce("a", "b").alias("w"),
        F.when(F.col("a").isNotNull(), F.col("a_first")).otherwise(F.col("b_first")).alias("first_fetch"),
    ).where(F.col("w").isNotNull())
    return won.select(
        "ticker",
        "date",
        *[to_decimal(F.col("w")[c]).alias(c) for c in PRICES],
        F.col("w.volume").alias("volume"),
        F.lit(False).alias("adjusted_for_splits"),
        F.col("first_fetch").alias("created_at"),
        F.when(F.col("w.fetched_at") > F.col("first_fetch"), F.col("w.fetched_at")).alias("updated_at"),
    )


def current_bars(
    landings: DataFrame,
    primary: str = defaults.PRIMARY_VENDOR,
    fallback: str = defaults.FALLBACK_VENDOR,
) -> DataFrame:
    """The stored bar table after applying every landing in landing order.

    Per key, the primary vendor's rows compete when it has any, else the
    fallback's. The winner is the latest fetch (then run, close, volume).
    ``created_at`` is the first competing fetch; ``updated_at`` the winner's fetch
    when the key was landed at more than one time.
    """
    return bars_of(bar_standings(landings, primary, fallback))


def fallback_bars(
    landings: DataFrame,
    primary: str = defaults.PRIMARY_VENDOR,
    fallback: str = defaults.FALLBACK_VENDOR,
) -> DataFrame:
    """Which vendor supplies each key, and how many of its rows landed."""
    clean = clean_landings(landings)
    per_key = clean.groupBy("ticker", "date").agg(
        F.count_if(F.col("vendor") == primary).alias("a_rows"),
        F.count_if(F.col("vendor") == fallback).alias("b_rows"),
    )
    chosen = F.when(F.col("a_rows") > 0, F.lit(primary)).when(F.col("b_rows") > 0, F.lit(fallback))
    return per_key.select(
        "ticker",
        "date",
        chosen.alias("vendor"),
        F.when(F.col("a_rows") > 0, F.col("a_rows")).otherwise(F.col("b_rows")).alias("landings"),
        (chosen == F.lit(fallback)).alias("primary_missing"),
    ).where(F.col("vendor").isNotNull())


def combine_feeds(tabular: DataFrame, parsed_json: DataFrame) -> DataFrame:
    """Bag union of tabular and JSON bars, typed alike and tagged by source."""
    tab = normalize_bars(tabular).select(
        F.lit("tabular").alias("source"),
        "ticker",
        "date",
        *[to_decimal(c).alias(c) for c in PRICES],
        "volume",
    )
    js = parsed_json.select(F.lit("json").alias("source"), *BAR_COLUMNS)
    return tab.unionByName(js)
