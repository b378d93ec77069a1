"""Option quotes: nearest expirations, quoted contracts, spreads and price sensitivities."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import to_decimal
from marketframe.schemas import PRICE, SPREAD


def nearest_expirations(chains: DataFrame, n: int = 3) -> DataFrame:
    """The n nearest distinct expirations per (ticker, snapshot), ascending.

    The vendor's order is not trusted; expired dates still count toward n.
    """
    exp = chains.select(
        "ticker", "snapshot_ts", F.try_to_date("expiration", "yyyy-MM-dd").alias("expiration")
    ).distinct()
    w = Window.partitionBy("ticker", "snapshot_ts").orderBy(F.col("expiration").asc_nulls_last())
    ranked = exp.select("ticker", "snapshot_ts", "expiration", F.dense_rank().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= n)


def keep_nearest(quotes: DataFrame, nearest: DataFrame) -> DataFrame:
    """Quotes whose expiration is among the nearest of their ticker and snapshot."""
    return quotes.join(
        nearest.select("ticker", "snapshot_ts", "expiration"), ["ticker", "snapshot_ts", "expiration"], "left_semi"
    )


def drop_unquoted_options(quotes: DataFrame) -> DataFrame:
    """Quotes with both a bid and an ask (NaN was already read as missing)."""
    return quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())


def option_spreads(quotes: DataFrame) -> DataFrame:
    """Bid-ask spread in decimal; negative for a crossed quote."""
    typed = quotes.select(
        "chain_id", "option_type", "position", to_decimal("bid", PRICE).alias("bid"), to_decimal("ask", PRICE).alias("ask")
    )
    return typed.withColumn("spread", (F.col("ask") - F.col("bid")).cast(SPREAD))


# A polynomial in 1 / (1 + NORMAL_SCALE * x) gives the normal distribution to within 7.5e-8 (Abramowitz and Stegun, 26.2.17).
NORMAL_SCALE = 0.2316419
NORMAL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_density(x: Column) -> Column:
    return F.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def normal_distribution(x: Column) -> Column:
    """The standard normal distribution function, for which Spark has no built-in."""
    t = 1 / (1 + NORMAL_SCALE * F.abs(x))
    terms = F.lit(0.0)
    for factor in reversed(NORMAL_TERMS):
        terms = (terms + factor) * t
    tail = normal_density(x) * terms
    return F.when(x < 0, tail).otherwise(1 - tail)


def option_greeks(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Delta, gamma and vega of quotes with a ``spot`` price, by the Black-Scholes model without dividends.

    ``rates`` (date, rate) has at most one row per date and is broadcast; a day without one counts
    as 0. All three are NULL unless spot, strike, volatility and time to expiration are positive.
    """
    day = F.to_date("snapshot_ts")
    known = F.broadcast(rates.select(F.col("date").alias("_date"), F.col("rate").cast("double").alias("rate")))
    rows = quotes.join(known, day == F.col("_date"), "left").fillna(0.0, ["rate"])
    inputs = {"_s": F.col("spot"), "_k": F.col("strike"), "_v": F.col("implied_volatility"), "_t": F.datediff("expiration", day) / 365}
    rows = rows.withColumns({name: F.when(value > 0, value.cast("double")) for name, value in inputs.items()})
    s, k, v, t = (F.col(name) for name in inputs)
    rows = rows.withColumn("_spread", v * F.sqrt(t))
    rows = rows.withColumn("_d", (F.log(s / k) + (F.col("rate") + v * v / 2) * t) / F.col("_spread"))
    below = normal_distribution(F.col("_d"))
    return rows.select(
        "ticker",
        "expiration",
        "strike",
        "option_type",
        "snapshot_ts",
        "spot",
        "rate",
        F.when(F.col("option_type") == "call", below).otherwise(below - 1).alias("delta"),
        (normal_density(F.col("_d")) / (s * F.col("_spread"))).alias("gamma"),
        (s * normal_density(F.col("_d")) * F.sqrt(t)).alias("vega"),
    )
