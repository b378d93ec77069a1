"""Backtests of trading rules, and how prices move with macro indicators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import date_lit


def latest_by_day(bars: DataFrame, days: DataFrame, last: dt.date) -> DataFrame:
    """Each ticker's latest bar on every day of ``days``, from its first bar up to ``last``.

    A bar stands for the days until the ticker's next one, so an equality on ``day`` finds
    it. ``days`` may have further columns and repeat a day; it is broadcast, as its size
    is bounded by the calendar. The result stays partitioned by ticker.
    """
    following = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    end = F.least(F.coalesce(following - 1, date_lit(last)), date_lit(last))
    stands = bars.withColumn("_end", end).filter("date <= _end")
    stands = stands.withColumn("day", F.explode(F.sequence("date", "_end", F.expr("INTERVAL 1 DAY")))).drop("_end")
    return stands.join(F.broadcast(days), "day")


def month_ends(sessions: DataFrame) -> DataFrame:
    """The last session of each month and that of the next month that has one."""
    ends = sessions.groupBy(F.trunc("date", "month").alias("month")).agg(F.max("date").alias("date"))
    following = F.lead("date").over(Window.orderBy("date"))
    return ends.select("date", following.alias("next_date")).filter("next_date is not null")


def momentum_positions(values: DataFrame, periods: DataFrame, last: dt.date, lookback: int, share: int) -> DataFrame:
    """Every ticker that could be bought at the start of each period, and whether it was.

    ``values`` (ticker, date, value) are the tickers' worth per bar. Momentum is the growth over
    the ``lookback`` days before ``date``. One in ``share`` tickers is bought, rounded up, those with
    the greatest momentum. A ticker that is delisted before ``next_date`` counts with its last value.
    """
    moments = {"start": F.date_sub("date", lookback), "now": F.col("date"), "later": F.col("next_date")}
    days = F.explode(F.array(*[F.struct(F.lit(name).alias("moment"), day.alias("day")) for name, day in moments.items()]))
    days = periods.select(F.col("date").alias("bought_on"), "next_date", days.alias("at")).select("bought_on", "next_date", "at.*")
    found = latest_by_day(values.select("ticker", "date", "value"), days, last)
    found = found.filter("moment <> 'now' or date = day")
    worth = [F.max(F.when(F.col("moment") == name, F.col("value"))).alias(name) for name in moments]
    candidates = found.groupBy("ticker", "bought_on", "next_date").agg(*worth).filter("start > 0 and now > 0")
    candidates = candidates.select(
        F.col("bought_on").alias("date"),
        "next_date",
        "ticker",
        (F.col("now") / F.col("start") - 1).alias("momentum"),
        (F.col("later") / F.col("now") - 1).alias("return"),
    )
    # One row per ticker in each date's group.
    of_date = Window.partitionBy("date")
    place = F.row_number().over(of_date.orderBy(F.desc("momentum"), "ticker"))
    return candidates.withColumn("bought", place <= F.ceil(F.count("*").over(of_date) / share))


def backtest(positions: DataFrame) -> DataFrame:
    """Per period, the mean return of what was bought and of all candidates, and the growth of one unit so far."""
    periods = positions.groupBy("date", "next_date").agg(
        F.count("*").alias("candidates"),
        F.count_if("bought").alias("bought"),
        F.avg(F.when(F.col("bought"), F.col("return"))).alias("strategy_return"),
        F.avg("return").alias("market_return"),
    )
    return periods.withColumn("growth", F.product(1 + F.col("strategy_return")).over(Window.orderBy("date")))


def indicator_changes(indicators: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Each observation (indicator_code, day) and its ``change`` since the code's previous one; NULL values don't count."""
    observed = indicators.filter(F.col("indicator_code").isin(*codes)).filter("value is not null")
    before = F.lag("value").over(Window.partitionBy("indicator_code").orderBy("date"))
    return observed.select("indicator_code", F.col("date").alias("day"), (F.col("value") - before).cast("double").alias("change"))


def indicator_sensitivity(bars: DataFrame, changes: DataFrame, last: dt.date) -> DataFrame:
    """Slope and correlation of each ticker's returns against the changes of each indicator.

    A return runs between the latest bars at two observations in a row. It has no pair where
    no bar came in between or the first close isn't positive. Where all changes are equal there is no
    slope, and no correlation where all returns are.
    """
    at = latest_by_day(bars.select("ticker", "date", F.col("close").cast("double").alias("close")), changes, last)
    in_time = Window.partitionBy("ticker", "indicator_code").orderBy("day")
    at = at.withColumns({"start": F.lag("close").over(in_time), "start_date": F.lag("date").over(in_time)})
    pairs = at.filter("start > 0 and start_date < date and close is not null")
    pairs = pairs.select("ticker", "indicator_code", "change", (F.col("close") / F.col("start") - 1).alias("return"))
    moved, paid = (F.min(c) < F.max(c) for c in ("change", "return"))
    together = F.covar_samp("return", "change")
    return pairs.groupBy("ticker", "indicator_code").agg(
        F.count("*").alias("pairs"),
        F.when(moved, F.try_divide(together, F.var_samp("change"))).alias("beta"),
        F.when(moved & paid, F.try_divide(together, F.stddev_samp("change") * F.stddev_samp("return"))).alias("correlation"),
    )
