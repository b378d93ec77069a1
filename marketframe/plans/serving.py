"""Serving documents and alerts over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import defaults
from marketframe.operators import calendar as cal
from marketframe.operators import serving as srv
from marketframe.plans.calendar import calendar
from marketframe.plans.prices import stored_bars
from marketframe.plans.tables import build_universe, stored_options
from marketframe.sinks.files import materialize
from marketframe.sinks.store import Store, new_store
from marketframe.sources.tables import read_landed


def latest_price_documents(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = defaults.AS_OF,
    ttl: int = defaults.PRICE_TTL_SECONDS,
    store: Store | None = None,
) -> DataFrame:
    """Each ticker's latest price as an expiring document, published to the document table."""
    store = store or new_store(spark, "documents")
    documents = materialize(spark, srv.latest_price_documents(stored_bars(spark, root), as_of, ttl), "price-documents")
    store.replace_keys("documents", documents, ["doc_key"])
    return documents


def lookup_documents(
    spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF, after_seconds: int = 600
) -> DataFrame:
    keys = build_universe(spark, root).select(srv.price_key(F.col("ticker")).alias("doc_key"))
    documents = latest_price_documents(spark, root, as_of)
    return srv.lookup_documents(keys, documents, as_of + dt.timedelta(seconds=after_seconds))


def option_snapshot_documents(spark: SparkSession, root: str, ttl: int = defaults.OPTIONS_TTL_SECONDS) -> DataFrame:
    return srv.option_snapshot_documents(stored_options(spark, root), ttl)


def alert_rows(
    spark: SparkSession, root: str, first: dt.date = defaults.FIRST_SESSION, last: dt.date = defaults.LAST_SESSION
) -> DataFrame:
    flags = cal.trading_day_flags(spark, calendar(spark, root), first, last)
    return srv.alert_rows(read_landed(spark, root, "validation_runs"), flags, first, last)
