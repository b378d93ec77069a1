"""Stored tables rebuilt from the landed feeds, and reports over them.

Each stored table is what its keyed upsert leaves after applying every landed
batch in order; see ``marketframe.operators.stored``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import defaults
from marketframe.functions.columns import date_lit, ts_lit
from marketframe.operators import adjust
from marketframe.operators import bars as bar_ops
from marketframe.operators import options as opt_ops
from marketframe.operators import prices as price_ops
from marketframe.operators import stored
from marketframe.operators import universe as uni
from marketframe.plans.prices import stored_bars
from marketframe.plans.quality import stored_indicators
from marketframe.sinks.files import materialize
from marketframe.sinks.store import Store, new_store
from marketframe.sources import actions as act
from marketframe.sources import payloads as pay
from marketframe.sources.indicators import parse_macro_series, parse_volatility_index
from marketframe.sources.options import flatten_option_chains
from marketframe.sources.tables import read_landed


def normalized_actions(spark: SparkSession, root: str) -> DataFrame:
    return act.normalize_corporate_actions(read_landed(spark, root, "corporate_actions"))


def stored_splits(spark: SparkSession, root: str) -> DataFrame:
    return stored.upsert_splits(normalized_actions(spark, root))


def stored_dividends(spark: SparkSession, root: str) -> DataFrame:
    return stored.upsert_dividends(normalized_actions(spark, root))


def stored_options(spark: SparkSession, root: str) -> DataFrame:
    return stored.upsert_options(flatten_option_chains(read_landed(spark, root, "option_chains")))


def upsert_options(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Store every landed snapshot's quotes by day; snapshots stored before are replaced."""
    store = store or new_store(spark, "options")
    store.replace_snapshots(stored_options(spark, root), read_landed(spark, root, "option_chains").select("snapshot_ts"))
    return store.read_options()


def upsert_indicators(spark: SparkSession, root: str) -> DataFrame:
    return stored_indicators(spark, root).drop("updated_from")


def upsert_dividends(spark: SparkSession, root: str) -> DataFrame:
    return stored_dividends(spark, root)


def upsert_splits(spark: SparkSession, root: str) -> DataFrame:
    return stored_splits(spark, root)


def normalize_corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    return normalized_actions(spark, root)


def recent_actions(
    spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF, days: int = defaults.ACTION_LOOKBACK_DAYS
) -> DataFrame:
    return act.recent_actions(normalized_actions(spark, root), F.date_sub(date_lit(as_of.date()), days))


def extract_dividends(spark: SparkSession, root: str) -> DataFrame:
    return act.extract_dividends(normalized_actions(spark, root))


def extract_splits(spark: SparkSession, root: str) -> DataFrame:
    return act.extract_splits(normalized_actions(spark, root))


def recent_dividends(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF, days: int = 30) -> DataFrame:
    since = F.date_sub(date_lit(as_of.date()), days)
    return (
        stored_dividends(spark, root)
        .where(F.col("ex_date") >= since)
        .select("ticker", "ex_date", "amount")
        .orderBy(F.col("ex_date").desc(), "ticker")
    )


def split_adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    return adjust.split_adjusted_bars(stored_bars(spark, root), stored_splits(spark, root))


def adjusted_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return price_ops.daily_returns(split_adjusted_bars(spark, root))


def adjusted_return_stats(spark: SparkSession, root: str) -> DataFrame:
    return price_ops.return_stats(adjusted_daily_returns(spark, root))


def _period_returns(bars: DataFrame, end: dt.date) -> DataFrame:
    requests = adjust.period_requests(bars.select("ticker").distinct(), end)
    return adjust.period_returns(bars, requests)


def period_returns(spark: SparkSession, root: str, end: dt.date = defaults.LAST_SESSION) -> DataFrame:
    return _period_returns(stored_bars(spark, root), end)


def adjusted_period_returns(spark: SparkSession, root: str, end: dt.date = defaults.LAST_SESSION) -> DataFrame:
    adjusted = split_adjusted_bars(spark, root)
    requests = adjust.period_requests(stored_bars(spark, root).select("ticker").distinct(), end)
    return adjust.period_returns(adjusted, requests)


def option_spreads(spark: SparkSession, root: str) -> DataFrame:
    quotes = flatten_option_chains(read_landed(spark, root, "option_chains"))
    return opt_ops.option_spreads(opt_ops.drop_unquoted_options(quotes))


def flatten_option_chains_report(spark: SparkSession, root: str) -> DataFrame:
    return flatten_option_chains(read_landed(spark, root, "option_chains"))


def drop_unquoted_options(spark: SparkSession, root: str) -> DataFrame:
    quotes = flatten_option_chains(read_landed(spark, root, "option_chains"))
    return opt_ops.drop_unquoted_options(quotes).drop("contract")


def nearest_expirations(spark: SparkSession, root: str, n: int = defaults.NEAREST_EXPIRATIONS) -> DataFrame:
    return opt_ops.nearest_expirations(read_landed(spark, root, "option_chains"), n)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five stored data tables."""
    tables = {
        "bars": stored_bars(spark, root),
        "options": stored_options(spark, root),
        "indicators": stored_indicators(spark, root),
        "dividends": stored_dividends(spark, root),
        "splits": stored_splits(spark, root),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("table_name"), "records") for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def classified_payloads(spark: SparkSession, root: str) -> DataFrame:
    return pay.classify_payloads(read_landed(spark, root, "bar_payloads"))


def classify_payloads(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Status of every payload; those that are not ok are quarantined once each."""
    store = store or new_store(spark, "payloads")
    classified = materialize(spark, classified_payloads(spark, root).drop("series"), "classified-payloads")
    store.replace_keys("quarantine", pay.quarantine(classified), ["payload_id"])
    return classified


def parse_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return pay.parse_daily_bars(classified_payloads(spark, root)).drop("requested_at")


def combine_feeds(spark: SparkSession, root: str) -> DataFrame:
    parsed = pay.parse_daily_bars(classified_payloads(spark, root))
    return bar_ops.combine_feeds(read_landed(spark, root, "bar_landings"), parsed)


def parse_macro_series_report(spark: SparkSession, root: str) -> DataFrame:
    return parse_macro_series(read_landed(spark, root, "indicator_payloads"))


def parse_volatility_index_report(spark: SparkSession, root: str) -> DataFrame:
    return parse_volatility_index(read_landed(spark, root, "indicator_payloads"))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    from marketframe.operators.ingest import ingest_summary as summarize

    classified = classified_payloads(spark, root)
    return summarize(classified, pay.parse_daily_bars(classified))


def upsert_bars(
    spark: SparkSession,
    root: str,
    cutoff: dt.datetime = dt.datetime(2024, 10, 1),
    as_of: dt.datetime = defaults.AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Merge JSON bars requested from ``cutoff`` into the table stored before it.

    Only the months that the batch touches are rewritten. The store's table
    ``bar_merges`` gets the size of the batch and how many rows it inserted and
    updated.
    """
    store = store or new_store(spark, "bars")
    if not store.exists("bars"):
        landings = read_landed(spark, root, "bar_landings").where(F.col("fetched_at") < ts_lit(cutoff))
        store.write_bars(bar_ops.current_bars(landings))
    payloads = read_landed(spark, root, "bar_payloads").where(F.col("requested_at") >= ts_lit(cutoff))
    batch = stored.bar_batch_from_payloads(pay.parse_daily_bars(pay.classify_payloads(payloads)))
    counts = store.upsert_bars(materialize(spark, batch, "bar-batch"), ts_lit(as_of))
    store.append("bar_merges", counts.withColumn("merged_at", ts_lit(as_of)))
    return store.read_bars()


def build_universe(spark: SparkSession, root: str) -> DataFrame:
    return uni.build_universe(read_landed(spark, root, "ticker_lists"))


def normalize_tickers(spark: SparkSession, root: str) -> DataFrame:
    return uni.normalize_tickers(read_landed(spark, root, "ticker_lists"))


def extract_constituents(spark: SparkSession, root: str) -> DataFrame:
    from marketframe.sources.constituents import extract_constituents as extract

    return extract(read_landed(spark, root, "index_pages"), defaults.CONSTITUENT_COLUMNS)


def constituent_universe(spark: SparkSession, root: str) -> DataFrame:
    return uni.constituent_universe(extract_constituents(spark, root), build_universe(spark, root))
