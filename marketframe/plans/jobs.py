"""End-to-end load jobs: the daily bar load, option snapshots, corporate actions,
economic indicators, daily metrics and exports.

Each job reads landed tables, gates the load on quality rules, merges into a
store folder and returns the rows it reports. Only one-row control decisions
(the status of a run) reach the Spark driver; data stays on the executors.
When no store is given, a fresh one is made under the checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import defaults, schemas
from marketframe.functions.columns import date_lit, ts_lit
from marketframe.operators import adjust
from marketframe.operators import calendar as cal
from marketframe.operators import metrics as m
from marketframe.operators import quality as q
from marketframe.operators import serving as srv
from marketframe.operators import stored
from marketframe.operators import universe as uni
from marketframe.operators.bars import current_bars as build_current_bars
from marketframe.plans.prices import stored_bars
from marketframe.plans.quality import BARS_DAG, option_batches
from marketframe.sinks import files
from marketframe.sinks.store import Store, new_store
from marketframe.sources import actions as act
from marketframe.sources import payloads as pay
from marketframe.sources.indicators import (
    combine_indicators,
    parse_macro_series,
    parse_volatility_index,
    unparseable,
)
from marketframe.sources.options import flatten_option_chains
from marketframe.sources.tables import read_landed
from marketframe.session import new_work_dir

STATUS_SCHEMA = (
    "run_date date, status string, payloads bigint, ok_payloads bigint, bar_rows bigint, loaded_rows bigint, "
    "errors array<string>, warnings array<string>"
)


def current_bars(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Build the stored bar table from every landing, write it by month, read it back.

    Writing is deterministic and overwrites the partitions it produces, so
    replaying the same landings leaves the same table.
    """
    store = store or new_store(spark, "bars")
    store.write_bars(build_current_bars(read_landed(spark, root, "bar_landings")))
    return store.read_bars()


def _is_trading_day(spark: SparkSession, calendar: DataFrame, day: dt.date) -> bool:
    flags = cal.trading_day_flags(spark, calendar, day, day).collect()
    return bool(flags and flags[0]["is_trading_day"])


def daily_bar_load(
    spark: SparkSession,
    root: str,
    run_date: dt.date = defaults.LAST_SESSION,
    store: Store | None = None,
) -> DataFrame:
    """The daily bar job for one run date.

    Gate on the calendar, classify and parse the day's payloads, validate the
    parsed batch, then upsert, publish latest prices and metrics, and log.
    Closed, empty and failed runs skip the load and the metrics.
    """
    as_of = dt.datetime.combine(run_date, dt.time(23, 59, 59))
    store = store or new_store(spark, "daily-bar-load")
    calendar = read_landed(spark, root, "trading_calendar")
    payloads = read_landed(spark, root, "bar_payloads").where(F.to_date("requested_at") == date_lit(run_date))
    classified = files.materialize(spark, pay.classify_payloads(payloads), "classified-payloads")
    store.replace_keys("quarantine", pay.quarantine(classified), ["payload_id"])
    parsed = pay.parse_daily_bars(classified)
    counts = classified.agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if(F.col("status") == pay.STATUS_OK).alias("ok_payloads")
    ).collect()[0]
    bar_rows = parsed.select("ticker", "date").distinct().count()

    errors: list[str] = []
    warnings: list[str] = []
    if not _is_trading_day(spark, calendar, run_date):
        status = "closed"
    elif bar_rows == 0:
        status = "empty"
    else:
        batch = parsed.select(
            "ticker", "date", "open", "high", "low", "close", "volume",
            F.lit(run_date.isoformat()).alias("run_id"), ts_lit(as_of).alias("fetched_at"),
        )
        verdict = q.validation_verdict(q.bar_validation(batch)).collect()[0]
        errors, warnings = list(verdict["errors"]), list(verdict["warnings"])
        status = "loaded" if verdict["validation_success"] else "failed"
        row = (BARS_DAG, run_date.isoformat(), as_of, verdict["validation_success"], len(errors), len(warnings))
        store.log_validation(spark.createDataFrame([row], ", ".join(map(" ".join, schemas.QUALITY_LOG.items()))))

    if status == "loaded":
        if not store.exists("bars"):
            history = read_landed(spark, root, "bar_landings").where(F.col("fetched_at") < ts_lit(as_of))
            store.write_bars(build_current_bars(history))
        upsert_batch = stored.bar_batch_from_payloads(parsed)
        store.upsert_bars(upsert_batch, ts_lit(as_of))
        bars = store.read_bars()
        store.replace_keys(
            "documents", srv.latest_price_documents(bars, as_of, defaults.PRICE_TTL_SECONDS), ["doc_key"]
        )
        active = uni.active_universe(uni.build_universe(read_landed(spark, root, "ticker_lists")))
        day = spark.createDataFrame([(run_date,)], "date date")
        bars_of_day = store.read_bars([f"{run_date:%Y-%m}"]).where(F.col("date") == date_lit(run_date))
        daily = m.daily_metrics(day, bars_of_day, active, read_landed(spark, root, "validation_runs"))
        store.replace_keys("metrics", m.metrics_long(daily), ["date", "metric_name"])
    if status in ("closed", "failed"):
        kind = "market_closed" if status == "closed" else "validation_failed"
        alert = spark.createDataFrame(
            [(kind, run_date.isoformat(), run_date, "info", f"daily bar load {status} for {run_date.isoformat()}")],
            "kind string, ref string, alert_date date, severity string, message string",
        )
        store.replace_keys("alerts", alert, ["kind", "ref"])

    loaded_rows = bar_rows if status == "loaded" else 0
    row = (run_date, status, counts["payloads"], counts["ok_payloads"], bar_rows, loaded_rows, errors, warnings)
    return spark.createDataFrame([row], STATUS_SCHEMA)


def _option_statuses(spark: SparkSession, chains: DataFrame, calendar: DataFrame) -> DataFrame:
    """Status of every snapshot in ``chains``: closed, empty, failed or loaded."""
    snaps = chains.select("snapshot_ts").distinct()
    open_flags = cal.market_open_flags(snaps, calendar).select("snapshot_ts", "is_open")
    batches = option_batches(chains)
    results = q.option_validation(batches, chains)
    verdicts = q.validation_verdict(results, "snapshot_ts")
    sizes = batches.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("contracts"))
    joined = open_flags.join(sizes, "snapshot_ts", "left").join(verdicts, "snapshot_ts", "left")
    contracts = F.coalesce("contracts", F.lit(0)).cast("bigint")
    status = (
        F.when(~F.col("is_open"), F.lit("closed"))
        .when(contracts == 0, F.lit("empty"))
        .when(~F.col("validation_success"), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    validated = F.col("is_open") & (contracts > 0)
    empty = F.array().cast("array<string>")
    return joined.select(
        "snapshot_ts",
        status.alias("status"),
        contracts.alias("contracts"),
        F.when(status == "loaded", contracts).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.when(validated, F.col("errors")).otherwise(empty).alias("errors"),
        F.when(validated, F.col("warnings")).otherwise(empty).alias("warnings"),
        F.when(validated, F.col("validation_success")).alias("validation_success"),
    )


def load_option_snapshots(spark: SparkSession, chains: DataFrame, calendar: DataFrame, store: Store) -> DataFrame:
    """Validate and store every snapshot in ``chains``; returns one status row per snapshot.

    Loaded snapshots replace what the options table holds of them; snapshots that
    do not load leave nothing there. Other snapshots stay. Failed ones are recorded
    in the quality log.
    """
    statuses = files.materialize(spark, _option_statuses(spark, chains, calendar), "option-statuses")
    loaded = statuses.where(F.col("status") == "loaded").select("snapshot_ts")
    quotes = option_batches(chains.join(loaded, "snapshot_ts", "left_semi"))
    tickers = store.replace_snapshots(stored.upsert_options(quotes), statuses.select("snapshot_ts"))
    log = statuses.where(F.col("validation_success").isNotNull()).select(
        F.lit("options_intraday").alias("dag_id"),
        F.date_format("snapshot_ts", "yyyy-MM-dd'T'HH:mm:ss").alias("run_id"),
        F.col("snapshot_ts").alias("validation_timestamp"),
        "validation_success",
        F.size("errors").cast("int").alias("error_count"),
        F.size("warnings").cast("int").alias("warning_count"),
    )
    store.log_validation(log)
    docs = srv.option_snapshot_documents(store.latest_options(tickers), defaults.OPTIONS_TTL_SECONDS)
    # A ticker whose last snapshot is gone loses its document.
    keys = tickers.select(srv.option_key("ticker").alias("doc_key"))
    store.replace_keys("documents", docs.select("doc_key", "document", "expires_at"), ["doc_key"], keys)
    return statuses.drop("validation_success")


def option_snapshot_load(
    spark: SparkSession,
    root: str,
    snapshot_ts: dt.datetime | None = None,
    store: Store | None = None,
    raise_on_failure: bool | None = None,
) -> DataFrame:
    """The option job for one snapshot time, or for every snapshot when none is given.

    With ``raise_on_failure``, the default for a single snapshot, a failed one
    fails the run after its verdict has been recorded.
    """
    if raise_on_failure is None:
        raise_on_failure = snapshot_ts is not None
    store = store or new_store(spark, "option-load")
    chains = read_landed(spark, root, "option_chains")
    if snapshot_ts is not None:
        chains = chains.where(F.col("snapshot_ts") == ts_lit(snapshot_ts))
    statuses = load_option_snapshots(spark, chains, read_landed(spark, root, "trading_calendar"), store)
    if raise_on_failure:
        failed = statuses.where(F.col("status") == "failed").select("snapshot_ts").limit(1).collect()
        if failed:
            raise RuntimeError(f"option snapshot {failed[0]['snapshot_ts']} failed validation")
    return statuses


def corporate_actions_load(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = defaults.AS_OF,
    lookback_days: int = defaults.ACTION_LOOKBACK_DAYS,
    store: Store | None = None,
) -> DataFrame:
    """Merge the look-back window's dividends and splits into the stored tables and adjust all bars.

    Stored rows older than the window stay. Bars are adjusted by every known
    split, however old.
    """
    store = store or new_store(spark, "actions-load")
    actions = act.normalize_corporate_actions(read_landed(spark, root, "corporate_actions"))
    recent = act.recent_actions(actions, F.date_sub(date_lit(as_of.date()), lookback_days))
    key = ["ticker", "ex_date"]
    store.merge("dividends", stored.upsert_dividends(recent), schemas.DIVIDENDS.ddl, key, ["payment_date", "amount"])
    store.merge("splits", stored.upsert_splits(recent), schemas.SPLITS.ddl, key, ["split_ratio"])
    dividends = store.read("dividends", schemas.DIVIDENDS.ddl)
    splits = store.read("splits", schemas.SPLITS.ddl)
    store.write("adjusted_bars", adjust.split_adjusted_bars(stored_bars(spark, root), stored.upsert_splits(actions)))
    long_div = dividends.select(
        "ticker", F.lit(act.DIVIDEND).alias("action_type"), "ex_date", "amount",
        F.lit(None).cast(schemas.RATIO).alias("split_ratio"), "payment_date", "currency",
    )
    long_split = splits.select(
        "ticker", F.lit(act.SPLIT).alias("action_type"), "ex_date", F.lit(None).cast(schemas.PRICE).alias("amount"),
        "split_ratio", F.lit(None).cast("date").alias("payment_date"), F.lit(None).cast("string").alias("currency"),
    )
    return long_div.unionByName(long_split)


def economic_indicator_load(
    spark: SparkSession, root: str, as_of: dt.date = defaults.LAST_SESSION, store: Store | None = None
) -> DataFrame:
    """Parse, combine and check every indicator payload, and merge them into the stored observations.

    Of all observations ever loaded for a series and date, the last fetched one is
    kept; those that these payloads lack stay. Unparseable payloads are quarantined and the
    rest still load; validation only warns and never blocks the load.
    """
    store = store or new_store(spark, "indicator-load")
    payloads = read_landed(spark, root, "indicator_payloads")
    store.replace_keys("indicator_quarantine", unparseable(payloads), ["payload_id"])
    observations = combine_indicators(parse_macro_series(payloads), parse_volatility_index(payloads))
    loaded = stored.upsert_indicators(observations)
    store.write("indicators", stored.merge_indicators(store.read("indicators", loaded.schema), loaded))
    indicators = store.read("indicators", loaded.schema)
    checks = q.indicator_validation(
        indicators.where(F.col("value").isNotNull()), as_of, defaults.REQUIRED_INDICATORS, defaults.STALE_AFTER_DAYS
    )
    store.write("indicator_checks", checks)
    return indicators.select("indicator_code", "date", "value", "updated_from")


def daily_metrics_load(
    spark: SparkSession,
    root: str,
    first: dt.date = defaults.FIRST_SESSION,
    last: dt.date = defaults.LAST_SESSION,
    store: Store | None = None,
) -> DataFrame:
    """Daily metrics of [first, last] stored as one row per present metric.

    Rows of the dates in range replace earlier rows of those dates; other dates
    stay untouched, so a rerun yields the same rows.
    """
    store = store or new_store(spark, "metrics-load")
    calendar = read_landed(spark, root, "trading_calendar")
    dates = cal.trading_days(spark, calendar, first, last)
    active = uni.active_universe(uni.build_universe(read_landed(spark, root, "ticker_lists")))
    daily = m.daily_metrics(dates, stored_bars(spark, root), active, read_landed(spark, root, "validation_runs"))
    rows = m.metrics_long(daily)
    others = store.read("metrics", rows.schema).where(~F.col("date").between(date_lit(first), date_lit(last)))
    store.write("metrics", others.unionByName(rows))
    return store.read("metrics", rows.schema).where(F.col("date").between(date_lit(first), date_lit(last)))


def export_bars_csv(
    spark: SparkSession, root: str, since: dt.date = dt.date(2024, 12, 1), location: str | None = None
) -> DataFrame:
    """Write recent stored bars as CSV with a header; return the rows read back."""
    location = location or new_work_dir(spark, "bars-csv")
    bars = stored_bars(spark, root).where(F.col("date") >= date_lit(since))
    files.export_csv(bars, location)
    return files.read_csv(spark, location, schemas.BARS.ddl)
