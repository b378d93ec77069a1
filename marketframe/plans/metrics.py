"""Daily health metrics over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketframe import defaults
from marketframe.operators import bars as bar_ops
from marketframe.operators import metrics as m
from marketframe.operators import universe as uni
from marketframe.plans.calendar import session_dates
from marketframe.plans.prices import stored_bars
from marketframe.schemas import BARS
from marketframe.sinks.files import materialize
from marketframe.sinks.store import Store, partitions_of
from marketframe.sources.tables import read_landed


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return m.bar_day_stats(stored_bars(spark, root))


def _active(spark: SparkSession, root: str) -> DataFrame:
    return uni.active_universe(uni.build_universe(read_landed(spark, root, "ticker_lists")))


def collection_rate(spark: SparkSession, root: str) -> DataFrame:
    return m.collection_rate(session_dates(spark, root), _stats(spark, root), _active(spark, root))


def validity_rates(spark: SparkSession, root: str) -> DataFrame:
    return m.validity_rates(session_dates(spark, root), _stats(spark, root))


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    return m.data_freshness(session_dates(spark, root), _stats(spark, root))


def volume_stats(spark: SparkSession, root: str) -> DataFrame:
    return m.volume_stats(session_dates(spark, root), _stats(spark, root))


def price_movement_stats(spark: SparkSession, root: str) -> DataFrame:
    return m.price_movement_stats(session_dates(spark, root), _stats(spark, root))


def validation_stats(spark: SparkSession, root: str) -> DataFrame:
    return m.validation_stats(read_landed(spark, root, "validation_runs"))


def daily_metrics(
    spark: SparkSession, root: str, first: dt.date = defaults.FIRST_SESSION, last: dt.date = defaults.LAST_SESSION
) -> DataFrame:
    return m.daily_metrics(
        session_dates(spark, root, first, last),
        stored_bars(spark, root),
        _active(spark, root),
        read_landed(spark, root, "validation_runs"),
    )


def update_bar_stats(spark: SparkSession, landings: DataFrame, store: Store) -> None:
    """Bring the store's per-date bar statistics up to date with further landings.

    The store keeps, per key, what decides between competing landings. That merges with
    later, earlier and repeated landings alike, so the result does not depend on how they
    arrive. Only the months of the new landings are read, and only their dates are computed again.
    """
    new = materialize(spark, bar_ops.bar_standings(landings), "bar-standings")
    months = partitions_of(new, "month", "date")
    held = store.table("bar_standings").read(bar_ops.STANDINGS, partitions=months)
    store.write_monthly("bar_standings", bar_ops.merge_standings(held, new), months)
    dates = new.select("date").distinct()
    merged = store.table("bar_standings").read(bar_ops.STANDINGS, partitions=months).join(dates, "date", "left_semi")
    store.replace_keys("bar_day_stats", m.bar_day_stats(bar_ops.bars_of(merged)), ["date"], dates)


def stored_daily_metrics(
    spark: SparkSession,
    root: str,
    store: Store,
    first: dt.date = defaults.FIRST_SESSION,
    last: dt.date = defaults.LAST_SESSION,
) -> DataFrame:
    """The daily metrics from a store's statistics, one row per date, instead of from all bars."""
    schema = m.bar_day_stats(spark.createDataFrame([], BARS.ddl)).schema
    return m.daily_metrics_of(
        session_dates(spark, root, first, last),
        store.read("bar_day_stats", schema),
        _active(spark, root),
        read_landed(spark, root, "validation_runs"),
    )


def health_and_sla(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_metrics(spark, root)
    return daily.select(
        "date", "overall_health_score", "sla_checks_passed", "sla_checks_total", "sla_compliance_rate"
    )


def health_summary(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return m.health_summary(daily_metrics(spark, root), days)


def validation_failures(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return m.validation_failures(session_dates(spark, root), read_landed(spark, root, "validation_runs"), days)
