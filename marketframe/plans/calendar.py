"""Calendar reports over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketframe import defaults
from marketframe.operators import calendar as cal
from marketframe.operators import universe as uni
from marketframe.plans.prices import stored_bars
from marketframe.sources.tables import read_landed


def calendar(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "trading_calendar")


def trading_day_flags(
    spark: SparkSession, root: str, first: dt.date = defaults.CALENDAR_FIRST, last: dt.date = defaults.FLAGS_LAST
) -> DataFrame:
    return cal.trading_day_flags(spark, calendar(spark, root), first, last)


def session_dates(
    spark: SparkSession, root: str, first: dt.date = defaults.FIRST_SESSION, last: dt.date = defaults.LAST_SESSION
) -> DataFrame:
    """Trading days of the span, the dates the daily reports cover."""
    return cal.trading_days(spark, calendar(spark, root), first, last)


def next_trading_day(
    spark: SparkSession, root: str, first: dt.date = defaults.CALENDAR_FIRST, last: dt.date = defaults.CALENDAR_LAST
) -> DataFrame:
    return cal.next_trading_day(spark, calendar(spark, root), first, last)


def trading_days_between(spark: SparkSession, root: str) -> DataFrame:
    """Trading days of every month of the span, plus one reversed range."""
    months = cal.month_ranges(spark, defaults.CALENDAR_FIRST, defaults.CALENDAR_LAST)
    reversed_range = spark.createDataFrame(
        [(dt.date(2024, 6, 10), dt.date(2024, 6, 3))], "range_start date, range_end date"
    )
    return cal.trading_days_between(months.unionByName(reversed_range), calendar(spark, root))


def market_open_flags(spark: SparkSession, root: str) -> DataFrame:
    snaps = read_landed(spark, root, "option_chains").select("snapshot_ts").distinct()
    return cal.market_open_flags(snaps, calendar(spark, root))


def seed_calendar(
    spark: SparkSession, root: str, first: dt.date = defaults.CALENDAR_FIRST, last: dt.date = defaults.CALENDAR_LAST
) -> DataFrame:
    return cal.seed_calendar(spark, calendar(spark, root), first, last)


def off_calendar_bars(spark: SparkSession, root: str) -> DataFrame:
    return cal.off_calendar_bars(stored_bars(spark, root), calendar(spark, root))


def missing_bars(spark: SparkSession, root: str, last: dt.date = defaults.LAST_SESSION) -> DataFrame:
    active = uni.active_universe(uni.build_universe(read_landed(spark, root, "ticker_lists")))
    return cal.missing_bars(stored_bars(spark, root), active, calendar(spark, root), last)
