"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.schemas import PRICE


def ts_lit(value) -> Column:
    """A timestamp literal without zone, from a datetime or an ISO string."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("date")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_ticker(c: str | Column) -> Column:
    """Vendor spelling of a ticker: trimmed, upper-case, share-class dot as dash."""
    return F.translate(F.upper(F.trim(col(c))), ".", "-")


def dot_to_dash(c: str | Column) -> Column:
    """Replace every literal '.' by '-' and change nothing else."""
    return F.translate(col(c), ".", "-")


def nan_to_null(c: str | Column) -> Column:
    """A floating NaN means "missing", as it does in the vendor feeds."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def to_decimal(c: str | Column, type_=PRICE) -> Column:
    """Cast to decimal, rounding half away from zero; NaN and overflow give NULL."""
    c = col(c)
    return c.try_cast(type_)


def pct_change(start: str | Column, end: str | Column) -> Column:
    """(end - start) / start * 100 as double; NULL when start is 0 or missing."""
    start, end = col(start), col(end)
    return F.try_divide((end - start).cast("double"), start.cast("double")) * F.lit(100.0)


def simple_return(prev: str | Column, cur: str | Column) -> Column:
    """cur / prev - 1 as double, NULL when prev is 0 or missing."""
    return F.try_divide(col(cur).cast("double"), col(prev).cast("double")) - F.lit(1.0)


def date_of(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def at_time(d: str | Column, hhmmss: str) -> Column:
    """Timestamp (no zone) of a date at a given time of day."""
    return F.to_timestamp_ntz(F.concat(F.date_format(col(d), "yyyy-MM-dd"), F.lit(" " + hhmmss)))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in fractional seconds, for timestamps without zone."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)) / F.lit(1_000_000.0)


def plus_seconds(ts: str | Column, seconds: int) -> Column:
    return col(ts) + F.expr(f"INTERVAL {int(seconds)} SECONDS")


def weekday(d: str | Column) -> Column:
    """Day of week with Monday 0 ... Sunday 6."""
    return F.weekday(col(d))
