"""The ticker universe: membership lists, spellings and index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import dot_to_dash, normalize_ticker
from marketframe.operators.common import attach_scalars

OPTIONS_LIST = "options_liquid"
BROAD_INDEX_LIST = "broad_index"


def normalize_tickers(lists: DataFrame) -> DataFrame:
    """Each distinct listed spelling and its vendor form ('.' becomes '-')."""
    return lists.select("ticker").distinct().select("ticker", dot_to_dash("ticker").alias("normalized"))


def build_universe(lists: DataFrame) -> DataFrame:
    """One row per normalised ticker with its active flag and its lists.

    A ticker is active when any of its rows says so, inactive when all known
    flags are false, and unknown when no row has a flag.
    """
    members = lists.select(normalize_ticker("ticker").alias("ticker"), "list_name", "is_active")
    per_ticker = members.groupBy("ticker").agg(
        F.max(F.col("is_active").cast("int")).alias("_active"),
        F.sort_array(F.collect_set("list_name")).alias("lists"),
    )
    return per_ticker.select(
        "ticker",
        (F.col("_active") == 1).alias("is_active"),
        "lists",
        F.array_contains("lists", OPTIONS_LIST).alias("options_eligible"),
    )


def active_universe(universe: DataFrame) -> DataFrame:
    return universe.where(F.col("is_active")).select("ticker")


def constituent_universe(constituents: DataFrame, universe: DataFrame) -> DataFrame:
    """Index members from pages, or from the stored lists when pages yield none.

    The choice is made per run: if the primary yields any ticker, its tickers are
    the universe. The decision is a one-row flag broadcast to both sides, so
    neither side is collected to the driver.
    """
    primary = (
        constituents.select(normalize_ticker("ticker").alias("ticker"))
        .where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
        .distinct()
        .withColumn("source", F.lit("pages"))
    )
    fallback = (
        universe.where(F.array_contains("lists", BROAD_INDEX_LIST))
        .select("ticker")
        .withColumn("source", F.lit("lists"))
    )
    has_primary = primary.agg((F.count(F.lit(1)) > 0).alias("_has_primary"))
    chosen = attach_scalars(primary.unionByName(fallback), has_primary)
    return chosen.where(
        (F.col("source") == "pages") == F.col("_has_primary")
    ).select("ticker", "source")
