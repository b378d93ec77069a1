"""Per-key request quotas over idle-gap sessions.

Every call renews the quota's expiry, so a key's count resets only after an
idle gap longer than the window: the count is the call's position in its
idle-gap session. Denied calls count too.

A single API key can make a large share of all calls, so calls are never
ordered per key in one task. They are ordered per (key, hour) instead, and a
small summary carries the running session across the hours: one row per key and
hour with calls, ordered per key by a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _gap_exceeds(later: Column, earlier: Column, window_seconds: int) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later) > F.lit(window_seconds * 1_000_000)


def sessionize(calls: DataFrame, window_seconds: int, key: str = "identifier", ts: str = "called_at", tie: str = "call_id") -> DataFrame:
    """Add ``call_count`` (1-based position in the idle-gap session) and ``session_start``.

    Input rows must be unique per ``tie``.
    """
    bucketed = calls.withColumn("_bucket", F.date_trunc("hour", ts))
    w_local = Window.partitionBy(key, "_bucket").orderBy(ts, tie)
    local = bucketed.withColumn("_prev", F.lag(ts).over(w_local)).withColumn(
        "_break", F.coalesce(_gap_exceeds(F.col(ts), F.col("_prev"), window_seconds), F.lit(False)).cast("int")
    )
    local = local.withColumn("_idx", F.sum("_break").over(w_local.rowsBetween(Window.unboundedPreceding, 0)))
    w_sess = Window.partitionBy(key, "_bucket", "_idx").orderBy(ts, tie)
    local = local.withColumn("_pos", F.row_number().over(w_sess)).withColumn(
        "_local_start", F.min(ts).over(Window.partitionBy(key, "_bucket", "_idx"))
    )

    summary = local.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max("_idx").alias("_breaks"),
        F.max_by("_local_start", "_idx").alias("_tail_start"),
        # Size of the hour's last local session: position of its last call.
        F.max_by("_pos", F.struct("_idx", "_pos")).alias("_tail"),
    )
    w_hours = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(w_hours)).withColumn(
        "_fresh", F.col("_prev_last").isNull() | _gap_exceeds(F.col("_first"), F.col("_prev_last"), window_seconds)
    )
    reset = F.col("_fresh") | (F.col("_breaks") > 0)
    summary = summary.withColumn("_reset", reset).withColumn(
        "_c", F.when(reset, F.col("_tail")).otherwise(F.col("_n"))
    ).withColumn(
        "_group", F.sum(F.col("_reset").cast("int")).over(w_hours.rowsBetween(Window.unboundedPreceding, 0))
    )
    w_group = Window.partitionBy(key, "_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("_carry_out", F.sum("_c").over(w_group)).withColumn(
        "_start_out",
        F.last(F.when(reset, F.col("_tail_start")), ignorenulls=True).over(
            w_hours.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    summary = summary.select(
        key,
        "_bucket",
        F.when(F.col("_fresh"), F.lit(0)).otherwise(F.lag("_carry_out").over(w_hours)).alias("_carry_in"),
        F.when(~F.col("_fresh"), F.lag("_start_out").over(w_hours)).alias("_start_in"),
    )
    joined = local.join(summary, [key, "_bucket"])
    first_session = F.col("_idx") == 0
    count = F.col("_pos") + F.when(first_session, F.col("_carry_in")).otherwise(F.lit(0))
    start = F.when(first_session & F.col("_start_in").isNotNull(), F.col("_start_in")).otherwise(F.col("_local_start"))
    return joined.select(
        *calls.columns, count.cast("bigint").alias("call_count"), start.alias("session_start")
    )


def request_quota(calls: DataFrame, window_seconds: int, limit: int) -> DataFrame:
    """Per call: its count in the key's idle-gap session and whether it is allowed."""
    unique = calls.select("call_id", "identifier", "called_at").distinct()
    counted = sessionize(unique, window_seconds)
    return counted.select(
        "call_id", "identifier", "called_at", "call_count", (F.col("call_count") <= limit).alias("allowed")
    )


def session_parts(calls: DataFrame, window_seconds: int) -> DataFrame:
    """Sessions of distinct calls within each hour: identifier, session_start, last_call, calls.

    Parts of different hours, or of different loads, become whole sessions in
    :func:`merge_sessions`. A key has at most ``3600 / window_seconds + 1`` of them per hour.
    """
    # Spark's windows end at the gap; here a gap of exactly the window continues the session.
    session = F.session_window("called_at", f"{window_seconds} seconds 1 microsecond")
    hour = F.date_trunc("hour", "called_at")
    parts = calls.filter("identifier is not null").groupBy("identifier", hour.alias("hour"), session.alias("session")).agg(
        F.min("called_at").alias("session_start"), F.max("called_at").alias("last_call"), F.count("*").alias("calls")
    )
    return parts.drop("hour", "session")


def merge_sessions(parts: DataFrame, window_seconds: int, limit: int) -> DataFrame:
    """Whole sessions from parts that come in any order and may overlap.

    Two parts belong together if no gap longer than the window lies between them.
    Per key and session: first and last call, end of quota, calls, denied.
    """
    by_key = Window.partitionBy("identifier").orderBy("session_start")
    last_before = F.max("last_call").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(_gap_exceeds(F.col("session_start"), F.col("_last"), window_seconds), F.lit(True))
    joined = parts.withColumn("_last", last_before).withColumn(
        "_session", F.sum(starts.cast("bigint")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = joined.groupBy("identifier", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("last_call").alias("last_call"), F.sum("calls").alias("calls")
    )
    return sessions.select(
        "identifier",
        "session_start",
        "last_call",
        (F.col("last_call") + F.make_dt_interval(secs=F.lit(window_seconds))).alias("session_end"),
        "calls",
        F.greatest(F.col("calls") - limit, F.lit(0)).cast("bigint").alias("denied"),
    )


def request_sessions(calls: DataFrame, window_seconds: int, limit: int) -> DataFrame:
    """Per key and idle-gap session: first and last call, end of quota, calls, denied."""
    unique = calls.select("call_id", "identifier", "called_at").distinct()
    return merge_sessions(session_parts(unique, window_seconds), window_seconds, limit)
