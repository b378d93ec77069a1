"""Stored tables as the result of applying keyed upserts in landing order.

Applying a sequence of upserts to a key leaves the fields of the last applied
row (and, where the load keeps them, of the first). Both are order statistics
of the key, so a whole history of loads becomes one aggregation on the key:
partial aggregates fold repeats map-side and only one row per key and
partition is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import normalize_ticker, to_decimal
from marketframe.schemas import INDICATOR_VALUE, IV, PRICE, RATIO
from marketframe.sinks.merge import first_and_last_per_key, last_per_key
from marketframe.sources.actions import extract_dividends, extract_splits

DEFAULT_CURRENCY = "USD"


def upsert_options(quotes: DataFrame) -> DataFrame:
    """Quoted contracts by (ticker, expiration, strike, option_type, snapshot_ts).

    A later row (by snapshot, chain, type, position) replaces the quote fields.
    ``created_at`` is the snapshot time, one time per snapshot.
    """
    quoted = quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull()).select(
        "ticker",
        "expiration",
        to_decimal("strike", PRICE).alias("strike"),
        "option_type",
        "snapshot_ts",
        "chain_id",
        "position",
        to_decimal("bid", PRICE).alias("bid"),
        to_decimal("ask", PRICE).alias("ask"),
        to_decimal("last", PRICE).alias("last"),
        "volume",
        "open_interest",
        to_decimal("implied_volatility", IV).alias("implied_volatility"),
    )
    key = ["ticker", "expiration", "strike", "option_type", "snapshot_ts"]
    # snapshot_ts and option_type are part of the key, so the order within a
    # key is by chain and position.
    won = last_per_key(quoted, key, ["chain_id", "position"])
    return won.select(
        *key, "bid", "ask", "last", "volume", "open_interest", "implied_volatility",
        F.col("snapshot_ts").alias("created_at"),
    )


def upsert_indicators(observations: DataFrame) -> DataFrame:
    """Indicator values by (code, date); the last observation wins, even a NULL."""
    fl = first_and_last_per_key(
        observations, ["indicator_code", "date"], ["fetched_at", "payload_id"], [], ["value"]
    )
    return fl.select(
        "indicator_code",
        "date",
        to_decimal("last_value", INDICATOR_VALUE).alias("value"),
        F.col("first_fetched_at").alias("created_at"),
        F.when(F.col("last_fetched_at") != F.col("first_fetched_at"), F.col("last_fetched_at")).alias("updated_at"),
        F.col("last_payload_id").alias("updated_from"),
    )


def merge_indicators(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored and new results of :func:`upsert_indicators` as one: what all their observations together would give."""
    fetch = F.struct(F.coalesce("updated_at", "created_at").alias("at"), "updated_from", "value")
    merged = stored.unionByName(batch).groupBy("indicator_code", "date")
    merged = merged.agg(F.min("created_at").alias("created_at"), F.max(fetch).alias("last"))
    return merged.select(
        "indicator_code",
        "date",
        F.col("last.value").alias("value"),
        "created_at",
        F.when(F.col("last.at") != F.col("created_at"), F.col("last.at")).alias("updated_at"),
        F.col("last.updated_from").alias("updated_from"),
    )


def upsert_dividends(actions: DataFrame) -> DataFrame:
    """Dividends by (ticker, ex_date), applied by fetch time then amount.

    Amount and payment date come from the last row (a NULL payment date
    overwrites); the currency is the first row's and never changes afterwards.
    """
    divs = extract_dividends(actions)
    fl = first_and_last_per_key(
        divs, ["ticker", "ex_date"], ["fetched_at", "amount"], ["currency"], ["payment_date"]
    )
    return fl.select(
        "ticker",
        "ex_date",
        F.col("last_payment_date").alias("payment_date"),
        to_decimal("last_amount", PRICE).alias("amount"),
        F.coalesce(F.col("first_currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        F.lit(None).cast("string").alias("dividend_type"),
    )


def upsert_splits(actions: DataFrame) -> DataFrame:
    """Splits by (ticker, ex_date); the last row (by fetch time, ratio) wins."""
    splits = extract_splits(actions).select("ticker", "ex_date", "fetched_at", "split_ratio")
    won = last_per_key(splits, ["ticker", "ex_date"], ["fetched_at", "split_ratio"])
    return won.select("ticker", "ex_date", to_decimal("split_ratio", RATIO).alias("split_ratio"))


def bar_batch_from_payloads(parsed: DataFrame) -> DataFrame:
    """Parsed JSON bars as an upsert batch: vendor spelling, one row per key.

    Per key the row of the latest request (then payload id) wins.
    """
    rows = parsed.select(
        normalize_ticker("ticker").alias("ticker"), "date", "open", "high", "low", "close", "volume",
        "requested_at", "payload_id",
    )
    won = last_per_key(rows, ["ticker", "date"], ["requested_at", "payload_id"])
    return won.select("ticker", "date", "open", "high", "low", "close", "volume")
