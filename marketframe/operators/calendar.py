"""Trading-calendar operators.

The calendar lists only exceptions: holidays, early closes and a few confirmed
open days. A weekday that is not listed is an ordinary session; a weekend is
never a session, even when listed as open. The calendar has at most one row per
date, so its size is bounded by the days of history and it is broadcast.
Date spines cover a requested span of dates, never the data, so they stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import date_lit, weekday

NY_ZONE = "America/New_York"
SESSION_OPEN = "09:30:00"
SESSION_CLOSE = "16:00:00"


def date_spine(spark: SparkSession, first: dt.date, last: dt.date, name: str = "date") -> DataFrame:
    """One row per date from first to last, both inclusive."""
    days = (last - first).days + 1
    return spark.range(max(days, 0)).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias(name))


def _listed(calendar: DataFrame) -> DataFrame:
    return F.broadcast(
        calendar.select(
            F.col("cal_date").alias("_cal_date"),
            F.col("is_trading_day").alias("_listed_open"),
            F.col("holiday_name").alias("_holiday_name"),
            F.col("early_close").alias("_early_close"),
        )
    )


def trading_flag(date_col: str, listed_open: str = "_listed_open") -> F.Column:
    """Weekends are closed; a weekday follows its listing, open when unlisted."""
    return (weekday(date_col) < 5) & F.coalesce(F.col(listed_open), F.lit(True))


def with_trading_flag(df: DataFrame, calendar: DataFrame, date_col: str = "date", keep=()) -> DataFrame:
    """Add ``is_trading_day`` (and optionally listed fields) for ``date_col``."""
    joined = df.join(_listed(calendar), F.col(date_col) == F.col("_cal_date"), "left")
    out = joined.withColumn("is_trading_day", trading_flag(date_col))
    drop = [c for c in ("_cal_date", "_listed_open", "_holiday_name", "_early_close") if c not in keep]
    return out.drop(*drop)


def trading_day_flags(spark: SparkSession, calendar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Whether each date of a span is a trading day, with its listed holiday name."""
    flagged = with_trading_flag(date_spine(spark, first, last), calendar, keep=("_holiday_name",))
    return flagged.select("date", "is_trading_day", F.col("_holiday_name").alias("holiday_name"))


def trading_days(spark: SparkSession, calendar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The trading dates of a span, one column ``date``."""
    return trading_day_flags(spark, calendar, first, last).where("is_trading_day").select("date")


def next_trading_day(spark: SparkSession, calendar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For every date of a span, the first trading day strictly after it.

    The spine reaches a week past the span and the last listed date. After that
    date every weekday is a session, so the last dates always find theirs. The
    running minimum runs over the date spine only.
    """
    listed = calendar.agg(F.max("cal_date")).collect()[0][0] or last
    flags = trading_day_flags(spark, calendar, first, max(last, listed) + dt.timedelta(days=7))
    following = Window.orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    nxt = flags.select(
        "date", F.min(F.when(F.col("is_trading_day"), F.col("date"))).over(following).alias("next_day")
    )
    return nxt.where(F.col("date").between(date_lit(first), date_lit(last)))


def trading_days_between(ranges: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trading days inside each [range_start, range_end]; empty when start > end."""
    days = ranges.select(
        "range_start",
        "range_end",
        F.explode_outer(
            F.when(
                F.col("range_start") <= F.col("range_end"),
                F.sequence("range_start", "range_end", F.expr("INTERVAL 1 DAY")),
            )
        ).alias("date"),
    )
    flagged = with_trading_flag(days, calendar)
    per_range = flagged.groupBy("range_start", "range_end").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_trading_day"), F.col("date")))).alias("days")
    )
    return per_range.select("range_start", "range_end", "days", F.size("days").cast("int").alias("n_days"))


def month_ranges(spark: SparkSession, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """[first day, last day] of every calendar month from first_month to last_month."""
    months = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 1
    start = F.add_months(date_lit(first_month.replace(day=1)), F.col("id").cast("int"))
    return spark.range(months).select(start.alias("range_start"), F.last_day(start).alias("range_end"))


def closing_time(d: F.Column) -> F.Column:
    """New York time at which the session of a date ends: 16:00, or the listed early close cut to the minute."""
    parts = F.split(F.trim(F.col("_early_close")), ":")
    hour = F.coalesce(parts[0].try_cast("int"), F.lit(16))
    minute = F.when(parts[0].try_cast("int").isNotNull(), F.coalesce(parts[1].try_cast("int"), F.lit(0)))
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, F.coalesce(minute, F.lit(0)), F.lit(0))


def session_closes(spark: SparkSession, calendar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per trading day of a span: when it closes in UTC, and when the next trading day does."""
    listed = calendar.agg(F.max("cal_date")).collect()[0][0] or last
    spine = date_spine(spark, first, max(last, listed) + dt.timedelta(days=7))
    days = with_trading_flag(spine, calendar, keep=("_early_close",)).where("is_trading_day")
    closes = days.select("date", F.convert_timezone(F.lit(NY_ZONE), F.lit("UTC"), closing_time(F.col("date"))).alias("closes_at"))
    following = F.lead("closes_at").over(Window.orderBy("date")).alias("next_closes_at")
    return closes.select("date", "closes_at", following).where(F.col("date") <= date_lit(last))


def market_open_flags(times: DataFrame, calendar: DataFrame, ts_col: str = "snapshot_ts") -> DataFrame:
    """Whether the market was open at each UTC instant, in New York local time.

    Open from 09:30:00 to the close, both inclusive. The close is 16:00:00 or the
    listed early close cut to the minute.
    """
    local = times.select(
        F.col(ts_col),
        F.convert_timezone(F.lit("UTC"), F.lit(NY_ZONE), F.col(ts_col)).alias("ny_time"),
    ).withColumn("_local_date", F.to_date("ny_time"))
    flagged = with_trading_flag(local, calendar, "_local_date", keep=("_early_close",))
    d = F.col("_local_date")
    open_ts = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(9), F.lit(30), F.lit(0))
    is_open = F.col("is_trading_day") & (F.col("ny_time") >= open_ts) & (F.col("ny_time") <= closing_time(d))
    return flagged.select(ts_col, "ny_time", is_open.alias("is_open"))


def seed_calendar(spark: SparkSession, calendar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Insert-if-absent: a default row for each unlisted date; listed rows win."""
    batch = date_spine(spark, first, last, "cal_date").select(
        "cal_date",
        (weekday("cal_date") < 5).alias("is_trading_day"),
        F.lit("NYSE").alias("market"),
        F.lit(None).cast("string").alias("holiday_name"),
        F.lit(None).cast("string").alias("early_close"),
        F.lit(None).cast("string").alias("notes"),
    )
    from marketframe.sinks.merge import insert_ignore

    return insert_ignore(calendar, batch, ["cal_date"])


def off_calendar_bars(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stored bars dated on a weekend or a market holiday."""
    flagged = with_trading_flag(bars.select("ticker", "date"), calendar)
    return flagged.where(~F.col("is_trading_day")).select(
        "ticker",
        "date",
        F.when(weekday("date") >= 5, F.lit("weekend")).otherwise(F.lit("holiday")).alias("reason"),
    )


def missing_bars(bars: DataFrame, active: DataFrame, calendar: DataFrame, last: dt.date) -> DataFrame:
    """Trading days without a bar, per active ticker, from its first bar to ``last``."""
    # A month's bars are one number with a bit per day, so joins see months instead of days.
    month, day = F.trunc("date", "month").alias("_month"), F.dayofmonth("date")
    stored = bars.groupBy("ticker", month).agg(F.min("date").alias("_first"), F.bit_or(F.expr("shiftleft(1L, day(date))")).alias("_days"))
    first_bar = stored.groupBy("ticker").agg(F.min("_first").alias("_first")).join(active, "ticker", "left_semi")
    until = F.when(F.col("_first") <= date_lit(last), date_lit(last))
    months = first_bar.select("ticker", "_first", F.explode(F.sequence(F.trunc("_first", "month"), until, F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    months = months.join(stored.drop("_first"), ["ticker", "_month"], "left")
    span = F.sequence(F.greatest("_month", "_first"), F.least(F.last_day("_month"), date_lit(last)), F.expr("INTERVAL 1 DAY"))
    expected = months.select("ticker", F.coalesce("_days", F.lit(0)).alias("_days"), F.explode(span).alias("date"))
    without = expected.filter(F.getbit("_days", day) == 0)
    return with_trading_flag(without, calendar).where("is_trading_day").select("ticker", "date")
