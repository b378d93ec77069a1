"""Ingest summary of a bar fetch: requested, succeeded and failed tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ABORT_FAILURE_RATE = 0.5


def ingest_summary(classified: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per request day: tickers requested, succeeded, failed; rows and date range.

    ``abort`` marks a day whose failure rate is above one half.
    """
    day = F.to_date("requested_at")
    tickers = classified.groupBy(day.alias("request_date")).agg(
        F.count_distinct("ticker").alias("tickers_requested"),
        F.count_distinct(F.when(F.col("status") == "ok", F.col("ticker"))).alias("tickers_succeeded"),
    )
    rows = parsed.groupBy(day.alias("request_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )
    out = tickers.join(rows, "request_date", "left")
    failed = F.col("tickers_requested") - F.col("tickers_succeeded")
    return out.select(
        "request_date",
        "tickers_requested",
        "tickers_succeeded",
        failed.alias("tickers_failed"),
        (F.col("tickers_succeeded") / F.col("tickers_requested") * F.lit(100.0)).alias("success_rate"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "min_date",
        "max_date",
        (failed / F.col("tickers_requested") > ABORT_FAILURE_RATE).alias("abort"),
    )
