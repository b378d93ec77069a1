"""Option activity, stale quotes, market breadth and agreement between feeds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import normalize_ticker

VALUES = ("open", "high", "low", "close", "volume")


def with_spot(options: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the share's price as ``spot``: the open of the snapshot's day, the last one known then."""
    opens = bars.filter("open <> 0").select(F.col("ticker").alias("of"), F.col("date").alias("on"), F.col("open").alias("spot"))
    on_day = (normalize_ticker("ticker") == F.col("of")) & (F.to_date("snapshot_ts") == F.col("on"))
    return options.join(opens, on_day, "left").drop("of", "on")


def option_summary(options: DataFrame, bars: DataFrame) -> DataFrame:
    """Volumes, open interest, put-call ratio and at-the-money volatility per ticker, snapshot and expiration."""
    contracts = with_spot(options, bars)

    def total(column: str, side: str) -> F.Column:
        return F.sum(F.when(F.col("option_type") == side, F.coalesce(F.col(column), F.lit(0)).cast("bigint")).otherwise(0))

    names = {f"{side}_{column}": total(column, side) for column in ("volume", "open_interest") for side in ("call", "put")}
    group = ["ticker", "snapshot_ts", "expiration"]
    strikes = contracts.groupBy(*group, "spot", "strike").agg(
        *[value.alias(name) for name, value in names.items()], F.avg(F.col("implied_volatility").cast("double")).alias("iv")
    )
    nearest = F.when(F.col("spot").isNotNull(), F.struct(F.abs(F.col("strike") - F.col("spot")).alias("apart"), "strike", "iv"))
    sums = strikes.groupBy(*group, "spot").agg(*[F.sum(name).alias(name) for name in names], F.min(nearest).alias("nearest"))
    return sums.select(
        *group,
        *names,
        F.try_divide(F.col("put_volume").cast("double"), F.col("call_volume").cast("double")).alias("put_call_ratio"),
        "spot",
        F.col("nearest.strike").alias("atm_strike"),
        F.col("nearest.iv").alias("atm_iv"),
    )


def stale_quotes(quotes: DataFrame, distance: str = "0.1") -> DataFrame:
    """Per ticker and snapshot, quotes whose last trade lies more than ``distance`` outside of bid and ask."""
    bid, ask, last = (F.col(c).try_cast("decimal(20,4)") for c in ("bid", "ask", "last"))
    low, high = F.lit(1 - Decimal(distance)) * F.least(bid, ask), F.lit(1 + Decimal(distance)) * F.greatest(bid, ask)
    priced = quotes.filter("bid is not null and ask is not null and last is not null")
    priced = priced.select("ticker", "snapshot_ts", "contract", F.coalesce((last < low) | (last > high), F.lit(False)).alias("is_stale"))
    counted = priced.groupBy("ticker", "snapshot_ts").agg(
        F.count("*").alias("quotes"),
        F.count_if("is_stale").alias("stale"),
        F.array_sort(F.collect_set(F.when(F.col("is_stale"), F.col("contract")))).alias("contracts"),
    )
    return counted.select("ticker", "snapshot_ts", "quotes", "stale", (F.col("stale") / F.col("quotes") * 100).alias("stale_pct"), "contracts")


def market_stats(bars: DataFrame, returns: DataFrame) -> DataFrame:
    """Per session: bars, advancing, declining and unchanged tickers, mean return and volume."""
    volume = F.coalesce(F.sum(F.when(F.col("volume") > 0, F.col("volume"))), F.lit(0)).alias("total_volume")
    sizes = bars.groupBy("date").agg(F.count("*").alias("bars"), volume)
    moves = returns.groupBy("date").agg(
        F.count_if(F.col("daily_return") > 0).alias("advancers"),
        F.count_if(F.col("daily_return") < 0).alias("decliners"),
        F.count_if(F.col("daily_return") == 0).alias("unchanged"),
        F.avg("daily_return").alias("mean_return"),
    )
    joined = sizes.join(moves, "date", "left").fillna(0, ["advancers", "decliners", "unchanged"])
    return joined.select("date", "bars", "advancers", "decliners", "unchanged", "mean_return", "total_volume")


def compare_feeds(tabular: DataFrame, json: DataFrame) -> DataFrame:
    """Both feeds' values of every key of either, and how they compare."""
    sides = [
        feed.select("ticker", "date", F.struct(*VALUES).alias(name)) for name, feed in (("tabular", tabular), ("json", json))
    ]
    both = sides[0].join(sides[1], ["ticker", "date"], "full_outer")
    status = (
        F.when(F.col("json").isNull(), "only_tabular")
        .when(F.col("tabular").isNull(), "only_json")
        .when(F.col("json") == F.col("tabular"), "matching")
        .otherwise("differing")
    )
    return both.withColumn("status", status)


def feed_reconciliation(compared: DataFrame) -> DataFrame:
    """Per ticker, on how many dates the feeds agree, differ or lack a bar."""
    closes = [F.col(f"{feed}.close").cast("double") for feed in ("json", "tabular")]
    apart = F.when(closes[1] > 0, F.abs(closes[0] - closes[1]) / closes[1] * 100)
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("matching", "differing", "only_tabular", "only_json")]
    return compared.groupBy("ticker").agg(*counts, F.max(apart).alias("max_close_diff_pct"))
