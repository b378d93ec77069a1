"""How soon after the close bars arrive, which tickers are missing, and what to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import normalize_ticker, seconds_between
from marketframe.operators.common import attach_scalars

# Quantile sketches of this size are off by well under 1% in rank.
SKETCH_SIZE = 400


def arrivals(landings: DataFrame, closes: DataFrame) -> DataFrame:
    """Per vendor and bar, the first landing after the session's close, and how many minutes after.

    ``closes`` is :func:`marketframe.operators.calendar.session_closes`. Bars count whatever
    their prices. ``late`` marks those that came after the close of the next trading day.
    """
    # One row per trading day.
    dated = landings.select("vendor", normalize_ticker("ticker").alias("ticker"), "date", "run_id", "fetched_at").join(F.broadcast(closes), "date")
    after = dated.filter(F.col("fetched_at") >= F.col("closes_at"))
    first = after.groupBy("vendor", "ticker", "date", "closes_at", "next_closes_at").agg(F.min(F.struct("fetched_at", "run_id")).alias("first"))
    return first.select(
        "vendor",
        "ticker",
        "date",
        "first.run_id",
        "first.fetched_at",
        (seconds_between("first.fetched_at", "closes_at") / 60).alias("delay"),
        (F.col("first.fetched_at") > F.col("next_closes_at")).alias("late"),
    )


def feed_latency(arrived: DataFrame) -> DataFrame:
    """Delays per vendor and landing run, with quantiles from a mergeable sketch of bounded size."""
    per_run = arrived.groupBy("vendor", "run_id").agg(
        F.count("*").alias("bars"),
        F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("sketch"),
        F.max("delay").alias("max_delay"),
        F.count_if("late").alias("late"),
    )

    def quantile(q: float):
        return F.kll_sketch_get_quantile_double("sketch", F.lit(q))

    return per_run.select(
        "vendor", "run_id", "bars", quantile(0.5).alias("median_delay"), quantile(0.95).alias("p95_delay"), "max_delay", "late"
    )


def approx_missing_tickers(landings: DataFrame, active: DataFrame, days: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per trading day, about how many active tickers have no landed bar.

    Sketches of the tickers of each day are subtracted from one of the active tickers.
    That is exact up to about ``2 ** lg_entries`` tickers; beyond, the error is about
    1% of the active tickers for the default size. It is never negative.
    """
    landed = landings.select("date", normalize_ticker("ticker").alias("ticker")).groupBy("date")
    landed = landed.agg(F.theta_sketch_agg("ticker", lg_entries).alias("landed"))
    expected = active.agg(F.theta_sketch_agg("ticker", lg_entries).alias("expected"))
    per_day = attach_scalars(days.join(landed, "date", "left"), expected)
    missing = F.when(F.col("landed").isNull(), F.col("expected")).otherwise(F.theta_difference("expected", "landed"))
    return per_day.select(
        "date",
        F.theta_sketch_estimate("expected").alias("approx_expected"),
        F.theta_sketch_estimate(missing).alias("approx_missing"),
    )


def refetch_plan(missing: DataFrame, rate: int) -> DataFrame:
    """Requests that fill the gaps ``missing`` (ticker, date), longest gaps first, ``rate`` of them a minute."""
    gaps = missing.groupBy("ticker").agg(
        F.count("*").alias("missing_days"), F.min("date").alias("first_missing"), F.max("date").alias("last_missing")
    )
    # One row per ticker, so the order needs no partitions.
    position = F.row_number().over(Window.orderBy(F.desc("missing_days"), "ticker")).cast("bigint")
    planned = gaps.withColumn("position", position)
    return planned.withColumn("start_minute", F.floor((F.col("position") - 1) / rate).cast("bigint"))
