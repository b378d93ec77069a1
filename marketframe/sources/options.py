"""Option chains: nested vendor snapshots to one row per contract quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null

QUOTE_FIELDS = ("contract", "strike", "bid", "ask", "last", "volume", "open_interest", "implied_volatility")


def _side(array_col: str, option_type: str) -> F.Column:
    """Tag each quote of one side with its type and 1-based position."""
    return F.transform(
        F.coalesce(F.col(array_col), F.array()),
        lambda q, i: F.struct(
            F.lit(option_type).alias("option_type"),
            (i + 1).cast("int").alias("position"),
            q["contract"].alias("contract"),
            nan_to_null(q["strike"]).alias("strike"),
            nan_to_null(q["bid"]).alias("bid"),
            nan_to_null(q["ask"]).alias("ask"),
            nan_to_null(q["lastPrice"]).alias("last"),
            nan_to_null(q["volume"]).try_cast("int").alias("volume"),
            nan_to_null(q["openInterest"]).try_cast("int").alias("open_interest"),
            nan_to_null(q["impliedVolatility"]).alias("implied_volatility"),
        ),
    )


def flatten_option_chains(chains: DataFrame) -> DataFrame:
    """One row per call and put quote of each chain row (repeated chains once).

    Vendor names are renamed (``lastPrice`` to ``last`` and so on); doubles stay
    double so out-of-range values remain visible to validation.
    """
    unique = chains.dropDuplicates(["chain_id"])
    quotes = unique.select(
        "chain_id",
        "ticker",
        F.try_to_date("expiration", "yyyy-MM-dd").alias("expiration"),
        "snapshot_ts",
        F.inline(F.concat(_side("calls", "call"), _side("puts", "put"))),
    )
    return quotes.select(
        "chain_id",
        "option_type",
        "position",
        "ticker",
        "expiration",
        "snapshot_ts",
        *QUOTE_FIELDS,
    )
