"""Research reports over a folder of landed tables: history, returns, options, breadth and feed checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import defaults
from marketframe.functions.columns import date_lit, plus_seconds, ts_lit
from marketframe.operators import activity, feeds, history, options, risk, stored, strategy, timeliness
from marketframe.operators import calendar as cal
from marketframe.operators.serving import validation_key
from marketframe.operators.universe import active_universe
from marketframe.plans import tables
from marketframe.plans.calendar import calendar, missing_bars, session_dates
from marketframe.plans.prices import stored_bars
from marketframe.plans.quality import bar_batches, bar_verdicts
from marketframe.sinks.files import materialize
from marketframe.sinks.store import Store, new_store
from marketframe.sources import payloads as pay
from marketframe.sources.indicators import combine_indicators, parse_macro_series, parse_volatility_index
from marketframe.sources.options import flatten_option_chains
from marketframe.sources.tables import read_landed, table_path

MARKET_STATS_KEY = "market:stats:latest"


def bar_versions(spark: SparkSession, root: str) -> DataFrame:
    return history.bar_versions(read_landed(spark, root, "bar_landings"))


def archive_backfill(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Merge every archive delivery that passes validation into the stored bars.

    Writes the merged bars by month, each delivery's verdict, and an alert per
    failed delivery.
    """
    store = store or new_store(spark, "archive-backfill")
    archive = read_landed(spark, root, "bar_archive")
    verdicts = materialize(spark, history.delivery_verdicts(archive), "delivery-verdicts")
    merged = materialize(spark, history.merge_archive(stored_bars(spark, root), archive, verdicts), "backfilled-bars")
    store.write_monthly("backfilled_bars", merged)
    store.replace_keys("delivery_log", verdicts, ["delivery_id"])
    ref = F.col("delivery_id").cast("string")
    alerts = verdicts.filter("not validation_success").select(
        F.lit("delivery_failed").alias("kind"),
        ref.alias("ref"),
        F.to_date("delivered_at").alias("alert_date"),
        F.lit("info").alias("severity"),
        F.concat(F.lit("archive delivery "), ref, F.lit(" failed: "), F.array_join("errors", ", ")).alias("message"),
    )
    store.replace_keys("alerts", alerts, ["kind", "ref"])
    return merged


def total_returns(spark: SparkSession, root: str) -> DataFrame:
    return history.total_returns(
        tables.split_adjusted_bars(spark, root), tables.stored_dividends(spark, root), tables.stored_splits(spark, root)
    )


def indicator_panel(
    spark: SparkSession, root: str, first: dt.date = defaults.FIRST_SESSION, last: dt.date = defaults.LAST_SESSION
) -> DataFrame:
    payloads = read_landed(spark, root, "indicator_payloads")
    observations = combine_indicators(parse_macro_series(payloads), parse_volatility_index(payloads))
    return history.indicator_panel(observations, session_dates(spark, root, first, last), last)


def split_gaps(spark: SparkSession, root: str, factor: float = 1.4) -> DataFrame:
    bars = archive_backfill(spark, root)
    sessions = cal.with_trading_flag(bars, calendar(spark, root)).filter("is_trading_day")
    return history.split_gaps(sessions, tables.stored_splits(spark, root), factor)


def option_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.option_summary(tables.stored_options(spark, root), stored_bars(spark, root))


def stale_quotes(spark: SparkSession, root: str, distance: str = "0.1") -> DataFrame:
    return activity.stale_quotes(flatten_option_chains(read_landed(spark, root, "option_chains")), distance)


def market_stats(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = defaults.AS_OF,
    ttl: int = defaults.STATS_TTL_SECONDS,
    store: Store | None = None,
) -> DataFrame:
    """Market breadth per session; the latest one is published as an expiring document."""
    store = store or new_store(spark, "market-stats")
    stats = materialize(spark, activity.market_stats(stored_bars(spark, root), tables.adjusted_daily_returns(spark, root)), "market-stats")
    latest = stats.orderBy(F.desc("date")).limit(1)
    document = F.to_json(F.struct(*stats.columns), {"ignoreNullFields": "false"})
    latest = latest.select(
        F.lit(MARKET_STATS_KEY).alias("doc_key"), document.alias("document"), plus_seconds(ts_lit(as_of), ttl).alias("expires_at")
    )
    store.replace_keys("documents", latest, ["doc_key"])
    return stats


def validation_documents(
    spark: SparkSession,
    root: str,
    at: dt.datetime = defaults.AS_OF,
    ttl: int = defaults.VALIDATION_TTL_SECONDS,
    store: Store | None = None,
) -> DataFrame:
    """Each bar run's verdict as an expiring document, and whether a look-up at ``at`` finds it.

    ``operators.serving.lookup_validations`` finds them in the document table by job and run.
    """
    store = store or new_store(spark, "validation-documents")
    verdicts = bar_verdicts(bar_batches(spark, root)).withColumnRenamed("validation_success", "success")
    documents = verdicts.select(
        validation_key("dag_id", "run_id").alias("doc_key"),
        F.to_json(F.struct("success", "errors", "warnings")).alias("document"),
        "success",
        "errors",
        "warnings",
        plus_seconds("validation_timestamp", ttl).alias("expires_at"),
    )
    documents = materialize(spark, documents, "validation-documents")
    store.replace_keys("documents", documents.select("doc_key", "document", "expires_at"), ["doc_key"])
    return documents.withColumn("found", F.col("expires_at") > ts_lit(at))


def feed_reconciliation(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """How the tabular and the JSON bar feed compare per ticker; differing keys are written with both values."""
    store = store or new_store(spark, "feed-reconciliation")
    json = stored.bar_batch_from_payloads(pay.parse_daily_bars(tables.classified_payloads(spark, root)))
    compared = materialize(spark, activity.compare_feeds(stored_bars(spark, root), json), "compared-feeds")
    store.write("feed_differences", compared.filter("status = 'differing'").drop("status"))
    return activity.feed_reconciliation(compared)


def feed_latency(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Per vendor and landing run, how long after the close bars arrived; late ones are written one by one."""
    store = store or new_store(spark, "feed-latency")
    landings = read_landed(spark, root, "bar_landings")
    span = landings.agg(F.min("date"), F.max("date")).first()
    closes = cal.session_closes(spark, calendar(spark, root), *(day or defaults.LAST_SESSION for day in span))
    arrived = materialize(spark, timeliness.arrivals(landings, closes), "arrivals")
    store.write("late_arrivals", arrived.filter("late").drop("late"))
    return timeliness.feed_latency(arrived)


def approx_missing_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day, about how many active tickers have no landed bar yet."""
    active = active_universe(tables.build_universe(spark, root))
    return timeliness.approx_missing_tickers(read_landed(spark, root, "bar_landings"), active, session_dates(spark, root))


def refetch_plan(spark: SparkSession, root: str, rate: int = defaults.REQUESTS_PER_MINUTE) -> DataFrame:
    """The vendor requests that fill all gaps in the stored bars of active tickers."""
    active = active_universe(tables.build_universe(spark, root))
    every_day = F.explode(F.sequence(date_lit(defaults.FIRST_SESSION), date_lit(defaults.LAST_SESSION)))
    seen = stored_bars(spark, root).select("ticker").distinct()
    unseen = active.join(seen, "ticker", "left_anti").select("ticker", every_day.alias("date"))
    unseen = unseen.join(session_dates(spark, root), "date", "left_semi").select("ticker", "date")
    return timeliness.refetch_plan(missing_bars(spark, root).unionByName(unseen), rate)


def liquidity_profile(
    spark: SparkSession, root: str, window: int = 20, position: float = 1_000_000.0, participation: float = 0.1
) -> DataFrame:
    return risk.liquidity_profile(stored_bars(spark, root), window, position, participation)


def risk_history(spark: SparkSession, root: str, decay: float = 0.94) -> DataFrame:
    return risk.risk_history(total_returns(spark, root), decay)


def momentum_backtest(
    spark: SparkSession,
    root: str,
    first: dt.date = defaults.FIRST_SESSION,
    last: dt.date = defaults.LAST_SESSION,
    lookback: int = 365,
    share: int = 10,
    store: Store | None = None,
) -> DataFrame:
    """Buy the tickers that gained most over ``lookback`` days, one in ``share``, and hold them for a month.

    Returns the result of each month beside that of all tickers. What was bought on each date is
    written with its momentum and return.
    """
    store = store or new_store(spark, "momentum-backtest")
    values = total_returns(spark, root).select("ticker", "date", F.col("growth").alias("value"))
    periods = strategy.month_ends(session_dates(spark, root, first, last))
    positions = materialize(spark, strategy.momentum_positions(values, periods, last, lookback, share), "positions")
    store.write("bought", positions.filter("bought").drop("bought"))
    return strategy.backtest(positions)


def option_greeks(spark: SparkSession, root: str, rate_code: str = "DFF") -> DataFrame:
    """How the price of every stored option quote reacts to the share price and to volatility.

    The interest rate is the value of ``rate_code``, in percent, that was known on the snapshot's day.
    """
    rates = indicator_panel(spark, root).filter(F.col("indicator_code") == rate_code)
    rates = rates.select("date", (F.col("value").cast("double") / 100).alias("rate"))
    return options.option_greeks(activity.with_spot(tables.stored_options(spark, root), stored_bars(spark, root)), rates)


def indicator_sensitivity(spark: SparkSession, root: str, codes: tuple[str, ...] = defaults.MARKET_INDICATORS) -> DataFrame:
    """How each ticker's split-adjusted price moves with the changes of macro and volatility indicators."""
    changes = materialize(spark, strategy.indicator_changes(tables.upsert_indicators(spark, root), codes), "indicator-changes")
    last = changes.agg(F.max("day")).first()[0] or defaults.LAST_SESSION
    return strategy.indicator_sensitivity(tables.split_adjusted_bars(spark, root), changes, last)


def feed_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns of the tabular, option and JSON feeds: how many rows lack them or have another type."""
    bars, options, json = (spark.read.parquet(table_path(root, name)) for name in ("bar_landings", "option_chains", "bar_payloads"))
    return feeds.check_bars(bars).union(feeds.check_options(options)).union(feeds.check_json(json))
