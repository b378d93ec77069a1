"""Quality reports: rule results, verdicts, reports and quarantines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import defaults
from marketframe.functions.columns import normalize_ticker
from marketframe.operators import conform as conform_ops
from marketframe.operators import options as opt_ops
from marketframe.operators import quality as q
from marketframe.operators.bars import current_bars
from marketframe.operators.stored import upsert_indicators
from marketframe.sinks.files import materialize
from marketframe.sinks.store import Store, new_store
from marketframe.sources.indicators import combine_indicators, parse_macro_series, parse_volatility_index
from marketframe.sources.options import flatten_option_chains
from marketframe.sources.tables import read_landed

BARS_DAG = "bars_daily"


def bar_batches(spark: SparkSession, root: str) -> DataFrame:
    return q.bar_batches(read_landed(spark, root, "bar_landings"))


def bar_validation(spark: SparkSession, root: str) -> DataFrame:
    return q.bar_validation(bar_batches(spark, root))


def bar_verdicts(batches: DataFrame) -> DataFrame:
    """Verdict per landing run, shaped as a quality-log row."""
    verdict = q.validation_verdict(q.bar_validation(batches))
    stamp = batches.groupBy("run_id").agg(F.max("fetched_at").alias("validation_timestamp"))
    return verdict.join(stamp, "run_id").select(
        "run_id",
        F.lit(BARS_DAG).alias("dag_id"),
        "validation_timestamp",
        "validation_success",
        "errors",
        "warnings",
        "error_count",
        "warning_count",
    )


def validation_verdict(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Every bar run's verdict, recorded in the quality log."""
    store = store or new_store(spark, "quality")
    verdicts = materialize(spark, bar_verdicts(bar_batches(spark, root)), "verdicts")
    store.log_validation(verdicts)
    return verdicts


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    return q.validation_report(bar_verdicts(bar_batches(spark, root)), "bars")


def bar_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return q.bar_rule_violations(bar_batches(spark, root))


def approx_low_volume_check(spark: SparkSession, root: str) -> DataFrame:
    return q.approx_low_volume_check(bar_batches(spark, root))


def option_batches(chains: DataFrame, n: int = defaults.NEAREST_EXPIRATIONS) -> DataFrame:
    """Quotes as the option job validates them: nearest expirations, quoted only."""
    quotes = flatten_option_chains(chains)
    return opt_ops.drop_unquoted_options(opt_ops.keep_nearest(quotes, opt_ops.nearest_expirations(chains, n)))


def option_validation(spark: SparkSession, root: str) -> DataFrame:
    chains = read_landed(spark, root, "option_chains")
    return q.option_validation(option_batches(chains), chains)


def stored_indicators(spark: SparkSession, root: str) -> DataFrame:
    payloads = read_landed(spark, root, "indicator_payloads")
    return upsert_indicators(combine_indicators(parse_macro_series(payloads), parse_volatility_index(payloads)))


def indicator_validation(spark: SparkSession, root: str, as_of: dt.date = defaults.LAST_SESSION) -> DataFrame:
    observed = stored_indicators(spark, root).where(F.col("value").isNotNull())
    return q.indicator_validation(observed, as_of, defaults.REQUIRED_INDICATORS, defaults.STALE_AFTER_DAYS)


def conform_bars(spark: SparkSession, root: str) -> DataFrame:
    return conform_ops.conform_bars(read_landed(spark, root, "bar_landings"))


def conform_options(spark: SparkSession, root: str) -> DataFrame:
    return conform_ops.conform_options(flatten_option_chains(read_landed(spark, root, "option_chains")))


def gated_bar_history(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """The bar table rebuilt and stored from the landings of runs whose validation passed."""
    store = store or new_store(spark, "gated-bars")
    landings = read_landed(spark, root, "bar_landings")
    passed = validation_verdict(spark, root, store).where("validation_success").select("run_id")
    store.write_bars(current_bars(landings.join(passed, "run_id", "left_semi")))
    return store.read_bars()


def approx_daily_tickers(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct tickers per landed bar date, from mergeable HLL sketches."""
    landings = read_landed(spark, root, "bar_landings").where(F.col("date").isNotNull())
    rows = landings.select("date", normalize_ticker("ticker").alias("ticker"))
    per_date = rows.groupBy("date").agg(
        F.hll_sketch_agg("ticker", lg_config_k).alias("_sketch"), F.count(F.lit(1)).alias("rows")
    )
    return per_date.select("date", F.hll_sketch_estimate("_sketch").alias("approx_tickers"), "rows")

