"""Expiring documents for serving, and alert rows.

A key-value cache with time-to-live becomes a keyed table of JSON documents
with an ``expires_at`` column: writes are last-write-wins per key, and a read at
time ``t`` sees a document only while ``expires_at > t``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import date_lit, plus_seconds, ts_lit, weekday

PRICE_KEY_PREFIX = "price:latest:"


def price_key(ticker_col) -> F.Column:
    return F.concat(F.lit(PRICE_KEY_PREFIX), ticker_col)


def option_key(ticker_col) -> F.Column:
    return F.concat(F.lit("Options:"), ticker_col, F.lit(":snapshot"))


def validation_key(dag_id: str, run_id: str) -> F.Column:
    return F.concat_ws(":", F.lit("validation"), dag_id, F.col(run_id).cast("string"))


def latest_price_documents(bars: DataFrame, as_of: dt.datetime, ttl: int) -> DataFrame:
    """One latest-price document per ticker, from the ticker's own latest bar."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    latest = bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    document = F.to_json(
        F.struct(
            F.col("close").cast("double").alias("close"),
            F.col("open").cast("double").alias("open"),
            F.col("high").cast("double").alias("high"),
            F.col("low").cast("double").alias("low"),
            F.col("volume").alias("volume"),
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            F.lit(as_of.isoformat()).alias("timestamp"),
        )
    )
    return latest.select(
        price_key(F.col("ticker")).alias("doc_key"),
        document.alias("document"),
        plus_seconds(ts_lit(as_of), ttl).alias("expires_at"),
    )


def lookup_documents(keys: DataFrame, documents: DataFrame, at: dt.datetime) -> DataFrame:
    """The live document of each requested key at time ``at``, or NULL."""
    live = documents.where(F.col("expires_at") > ts_lit(at)).select("doc_key", "document")
    return keys.select("doc_key").distinct().join(live, "doc_key", "left").select(
        "doc_key", "document", F.col("document").isNotNull().alias("found")
    )


def lookup_validations(runs: DataFrame, documents: DataFrame, at: dt.datetime) -> DataFrame:
    """The live validation result of each requested job and run at time ``at``.

    ``runs`` has ``dag_id`` and ``run_id``, a number or text. One row per request:
    these two and success, errors and warnings, which are NULL for an unknown run or an
    expired result.
    """
    wanted = runs.select("dag_id", "run_id", validation_key("dag_id", "run_id").alias("doc_key"))
    found = lookup_documents(wanted, documents, at)
    result = F.from_json("document", "success boolean, errors array<string>, warnings array<string>")
    return wanted.join(found, "doc_key", "left").select("dag_id", "run_id", result.alias("result")).select("dag_id", "run_id", "result.*")


def option_snapshot_documents(options: DataFrame, ttl: int) -> DataFrame:
    """Each ticker's latest stored snapshot as one document keyed Options:{ticker}:snapshot."""
    latest = options.groupBy("ticker").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    rows = options.join(latest, ["ticker", "snapshot_ts"], "left_semi")
    quote = F.struct(
        "expiration", "strike", "option_type", "bid", "ask", "last", "volume", "open_interest", "implied_volatility"
    )
    per_ticker = rows.groupBy("ticker", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sort_array(F.collect_set("expiration")).alias("expirations"),
        F.sort_array(F.collect_list(quote)).alias("_quotes"),
    )
    document = F.to_json(
        F.struct(
            F.col("ticker"),
            F.date_format("snapshot_ts", "yyyy-MM-dd'T'HH:mm:ss").alias("snapshot_ts"),
            F.col("_quotes").alias("contracts"),
        )
    )
    return per_ticker.select(
        option_key("ticker").alias("doc_key"),
        "snapshot_ts",
        "contracts",
        "expirations",
        document.alias("document"),
        plus_seconds("snapshot_ts", ttl).alias("expires_at"),
    )


def alert_rows(runs: DataFrame, flags: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """An info alert per failed validation run and per closed weekday in [first, last]."""
    in_range = F.to_date("validation_timestamp").between(date_lit(first), date_lit(last))
    failed = (
        runs.where((F.col("validation_success") == F.lit(False)) & in_range)
        .groupBy("run_id")
        .agg(F.min("dag_id").alias("dag_id"), F.min(F.to_date("validation_timestamp")).alias("alert_date"))
        .select(
            F.lit("validation_failed").alias("kind"),
            F.col("run_id").cast("string").alias("ref"),
            "alert_date",
            F.lit("info").alias("severity"),
            F.format_string("Validation failed for %s run %s", F.col("dag_id"), F.col("run_id").cast("string")).alias(
                "message"
            ),
        )
    )
    closed = flags.where(
        (weekday("date") < 5) & ~F.col("is_trading_day") & F.col("date").between(date_lit(first), date_lit(last))
    ).select(
        F.lit("market_closed").alias("kind"),
        F.date_format("date", "yyyy-MM-dd").alias("ref"),
        F.col("date").alias("alert_date"),
        F.lit("info").alias("severity"),
        F.concat(
            F.lit("Market closed on "),
            F.date_format("date", "yyyy-MM-dd"),
            F.coalesce(F.concat(F.lit(" ("), F.col("holiday_name"), F.lit(")")), F.lit("")),
            F.lit("; load skipped"),
        ).alias("message"),
    )
    return failed.unionByName(closed)
