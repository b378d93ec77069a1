"""Corporate actions: dividends and splits in canonical long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import normalize_ticker

DIVIDEND = "dividend"
SPLIT = "split"


def normalize_corporate_actions(actions: DataFrame) -> DataFrame:
    """Long form ``(ticker, action_type, ex_date, amount, split_ratio, ...)``.

    Tickers take the vendor spelling, the action type is lower-case, and the
    currency is upper-case (a missing currency stays missing; loaders default it).
    """
    return actions.select(
        normalize_ticker("ticker").alias("ticker"),
        F.lower(F.trim("action_type")).alias("action_type"),
        "ex_date",
        "amount",
        "split_ratio",
        "payment_date",
        F.upper(F.trim("currency")).alias("currency"),
        "fetched_at",
    )


def recent_actions(actions: DataFrame, since) -> DataFrame:
    """Actions with ex_date on or after ``since`` (a date column or literal); no upper bound."""
    return actions.where(F.col("ex_date") >= since)


def extract_dividends(actions: DataFrame) -> DataFrame:
    return actions.where((F.col("action_type") == DIVIDEND) & (F.col("amount") > 0)).select(
        "ticker", "ex_date", "amount", "payment_date", "currency", "fetched_at"
    )


def extract_splits(actions: DataFrame) -> DataFrame:
    return actions.where((F.col("action_type") == SPLIT) & (F.col("split_ratio") > 0)).select(
        "ticker", "ex_date", "split_ratio", "fetched_at"
    )
