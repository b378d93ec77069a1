"""Cast landed rows to a stored schema and list the constraints each breaks.

A relational load would abort the whole transaction on the first bad row;
here every row is kept with the reasons it could not be stored, so a caller
can store the good rows and quarantine the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null, to_decimal
from marketframe.schemas import IV, PRICE

PRICE_LIMIT = 10**8  # decimal(12,4) holds absolute values below 10^8
IV_LIMIT = 10**2  # decimal(8,6) holds absolute values below 100
TICKER_MAX = 10


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.sort_array(F.array_distinct(F.array_compact(flags)))


def conform_bars(landings: DataFrame) -> DataFrame:
    """Landed bars cast to the bar schema, with the reasons a row breaks it."""
    prices = ("open", "high", "low", "close")
    clean = landings.select("ticker", "date", *[nan_to_null(c).alias(c) for c in prices], "volume")
    checks = [(f"null_{c}", F.col(c).isNull()) for c in ("ticker", "date", *prices, "volume")]
    checks += [(f"overflow_{c}", F.abs(F.col(c)) >= PRICE_LIMIT) for c in prices]
    checks += [("ticker_length", F.length("ticker") > TICKER_MAX)]
    reasons = _reasons(checks)
    return clean.select(
        "ticker",
        "date",
        *[to_decimal(c, PRICE).alias(c) for c in prices],
        F.col("volume").cast("bigint").alias("volume"),
        F.lit(False).alias("adjusted_for_splits"),
        reasons.alias("reasons"),
    ).withColumn("ok", F.size("reasons") == 0)


def conform_options(quotes: DataFrame) -> DataFrame:
    """Flattened quotes cast to the option schema, with the reasons a row breaks it."""
    decimals = {"strike": PRICE, "bid": PRICE, "ask": PRICE, "last": PRICE, "implied_volatility": IV}
    checks = [(f"null_{c}", F.col(c).isNull()) for c in ("ticker", "expiration", "strike", "option_type", "snapshot_ts")]
    checks += [("check_option_type", ~F.col("option_type").isin("call", "put"))]
    checks += [
        (f"overflow_{c}", F.col(c).isNotNull() & to_decimal(c, t).isNull()) for c, t in decimals.items()
    ]
    reasons = _reasons(checks)
    return quotes.select(
        "chain_id",
        "option_type",
        "position",
        "ticker",
        "expiration",
        to_decimal("strike", PRICE).alias("strike"),
        "snapshot_ts",
        *[to_decimal(c, t).alias(c) for c, t in decimals.items() if c != "strike"],
        "volume",
        "open_interest",
        reasons.alias("reasons"),
    ).select(
        "chain_id", "option_type", "position", "ticker", "expiration", "strike", "snapshot_ts", "bid", "ask", "last",
        "volume", "open_interest", "implied_volatility", "reasons",
    ).withColumn("ok", F.size("reasons") == 0)
