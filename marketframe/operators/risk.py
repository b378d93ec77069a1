"""Liquidity and risk of tickers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Returns whose squares are summed under one scale; the scale's range stays far from that of a double.
BLOCK = 256


def liquidity_profile(bars: DataFrame, window: int, position: float, participation: float) -> DataFrame:
    """Median dollar volume of each bar's last ``window`` bars, and the days it takes to sell ``position`` dollars.

    A sale may take the share ``participation`` of a day's trading. Bars without a positive
    volume count as bars of the window, but not in the median.
    """
    traded = F.when(F.col("volume") > 0, (F.col("close") * F.col("volume")).cast("double"))
    frame = Window.partitionBy("ticker").orderBy("date").rowsBetween(1 - window, 0)
    rows = bars.select("ticker", "date", traded.alias("dollar_volume"))
    rows = rows.withColumn("_sorted", F.array_sort(F.collect_list("dollar_volume").over(frame))).withColumn("bars", F.size("_sorted"))
    lower, upper = (F.get("_sorted", F.floor(place).cast("int")) for place in ((F.col("bars") - 1) / 2, F.col("bars") / 2))
    rows = rows.withColumn("median_dollar_volume", lower * 0.5 + upper * 0.5)
    median = F.when(F.col("median_dollar_volume") > 0, F.col("median_dollar_volume"))
    return rows.drop("_sorted").withColumn("days_to_exit", F.lit(float(position)) / (F.lit(float(participation)) * median))


def risk_history(returns: DataFrame, decay: float) -> DataFrame:
    """Volatility that weighs recent returns more, and the loss since the last peak, per ticker and bar.

    The variance starts as the first squared return and then moves to each further one by
    ``1 - decay``. So it is a sum of squares whose weights shrink with age. It is summed in
    blocks of returns, and each block starts from what the blocks before it add up to.
    """
    in_time = Window.partitionBy("ticker").orderBy("date")
    number = F.count("total_return").over(in_time) - 1
    share = F.when(number == 0, 1.0).otherwise(1 - decay)
    rows = returns.select("ticker", "date", "total_return", "growth", number.alias("_number"), share.alias("_share"))
    rows = rows.withColumns({"_block": F.floor(F.greatest("_number", F.lit(0)) / BLOCK), "_place": F.pmod("_number", F.lit(BLOCK))})
    square = F.coalesce(F.col("_share") * F.col("total_return") * F.col("total_return"), F.lit(0.0)) / F.pow(F.lit(decay), "_place")
    rows = rows.withColumn("_square", square)

    sums = rows.groupBy("ticker", "_block").agg((F.sum("_square") * decay ** (BLOCK - 1)).alias("_sum"))
    earlier = F.collect_list("_sum").over(Window.partitionBy("ticker").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    before = F.aggregate(earlier, F.lit(0.0), lambda total, block: total * decay**BLOCK + block)
    rows = rows.join(sums.select("ticker", "_block", before.alias("_before")), ["ticker", "_block"])
    in_block = F.sum("_square").over(Window.partitionBy("ticker", "_block").orderBy("date"))
    variance = (F.col("_before") * decay + in_block) * F.pow(F.lit(decay), "_place")
    return rows.select(
        "ticker",
        "date",
        F.when(F.col("_number") >= 0, F.sqrt(variance)).alias("volatility"),
        (F.try_divide("growth", F.max("growth").over(in_time)) - 1).alias("drawdown"),
    )
