"""Research reports on small hand-worked tables, and laws that tie them to the stored tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marketframe.operators import activity, bars, feeds
from marketframe.plans import research
from marketframe.plans.prices import stored_bars
from marketframe.sinks.store import new_store

LANDING = "ticker string, date date, open double, high double, low double, close double, volume bigint, vendor string, run_id bigint, fetched_at timestamp_ntz"
DAY = dt.date(2024, 3, 1)


def landing(close, day, vendor="vendor_a", hour=20):
    return ("AAA", DAY, 9.0, 12.0, 8.0, close, 100, vendor, day, dt.datetime(2024, 3, day, hour))


def test_backfill_replays_and_alerts(spark, sf001):
    store = new_store(spark, "test")
    first = research.archive_backfill(spark, sf001, store)
    again = research.archive_backfill(spark, sf001, store)
    assert first.exceptAll(again).isEmpty() and first.count() == again.count() >= stored_bars(spark, sf001).count()
    log = store.read("delivery_log")
    assert log.filter("not validation_success").count() == store.read("alerts").count() > 0


def test_quotes_traded_outside_of_the_spread_are_stale(spark):
    at = dt.datetime(2024, 1, 2, 15)
    rows = [("A", at, f"c{last}", 2.0, 3.0, last) for last in (1.8, 3.3, 1.79, 3.31)] + [("A", at, "crossed", 3.0, 2.0, 3.3), ("A", at, "x", None, 1.0, 9.0), ("A", at, None, 2.0, 3.0, 9.0)]
    found = activity.stale_quotes(spark.createDataFrame(rows, "ticker string, snapshot_ts timestamp_ntz, contract string, bid double, ask double, last double")).collect()
    assert [(r["quotes"], r["stale"], r["stale_pct"], r["contracts"]) for r in found] == [(6, 3, 50.0, ["c1.79", "c3.31"])]


def test_option_summary_takes_the_lower_of_two_near_strikes(spark):
    at, expires = dt.datetime(2024, 1, 2, 15), dt.date(2024, 1, 19)
    quotes = [(100, "call", 10, None, "0.2"), (100, "put", 5, 1, None), (110, "call", None, 3, "0.4"), (90, "put", 7, 2, "0.9")]
    rows = [("B.C", at, expires, Decimal(s), side, v, o, iv and Decimal(iv)) for s, side, v, o, iv in quotes]
    options = spark.createDataFrame(rows, "ticker string, snapshot_ts timestamp_ntz, expiration date, strike decimal(12,4), option_type string, volume int, open_interest int, implied_volatility decimal(8,6)")
    opens = spark.createDataFrame([("B-C", at.date(), Decimal(105))], "ticker string, date date, open decimal(12,4)")
    row = activity.option_summary(options, opens).collect()[0]
    assert (row["call_volume"], row["put_volume"], row["call_open_interest"], row["put_open_interest"]) == (10, 12, 3, 3)
    assert (row["put_call_ratio"], row["atm_strike"], row["atm_iv"]) == (1.2, Decimal(100), 0.2)
    unknown = activity.option_summary(options, opens.limit(0)).collect()[0]
    assert unknown["spot"] is unknown["atm_strike"] is unknown["atm_iv"] is None


def test_breadth_and_its_document(spark, sf001):
    store = new_store(spark, "test")
    stats = research.market_stats(spark, sf001, store=store)
    assert stats.agg(F.sum("bars")).first()[0] == stored_bars(spark, sf001).count()
    assert stats.filter("advancers + decliners + unchanged > bars").isEmpty()
    document = store.read("documents").collect()
    assert len(document) == 1 and str(stats.agg(F.max("date")).first()[0]) in document[0]["document"]


def test_feeds_compare_key_by_key(spark, sf001):
    store = new_store(spark, "test")
    found = research.feed_reconciliation(spark, sf001, store)
    total = found.agg(F.sum(F.col("matching") + F.col("differing") + F.col("only_tabular")), F.sum("differing")).first()
    assert total[0] == stored_bars(spark, sf001).count() and total[1] == store.read("feed_differences").count()


def test_validation_documents_expire(spark, sf001):
    documents = research.validation_documents(spark, sf001)
    assert documents.filter("found <> (expires_at > timestamp_ntz'2024-12-31 23:59:59')").isEmpty()
    assert documents.filter(F.get_json_object("document", "$.success").cast("boolean") != F.col("success")).isEmpty()


def test_absent_columns_are_reported_not_raised(spark):
    """Vendor responses made up for this test."""
    bars_feed = spark.createDataFrame([("A", 1.0, 2)] * 3, "ticker string, open double, volume int")
    found = {r["column_name"]: (r["missing"], r["wrong_type"], r["passed"]) for r in feeds.check_bars(bars_feed).collect()}
    assert found["ticker"] == found["open"] == (0, 0, True) and found["date"] == found["close"] == (3, 0, False)
    assert found["volume"] == (0, 3, True)

    chain = "chain_id bigint, ticker string, calls array<struct<strike: double, bid: double>>, puts array<struct<strike: double>>"
    chains = spark.createDataFrame([(1, "A", [(1.0, 2.0)] * 2, [(1.0,)]), (1, "A", [(1.0, 2.0)] * 2, [(1.0,)]), (2, "A", None, [(3.0,)])], chain)
    found = {r["column_name"]: (r["total"], r["missing"]) for r in feeds.check_options(chains).collect()}
    assert found["strike"] == (4, 0) and found["bid"] == (4, 2) and found["ask"] == found["expiration"] == (4, 4)

    entry = '"1. open": "1", "2. high": "x", "3. low": null, "4. close": "1.5"'
    payload = '{"Time Series (Daily)": {"2024-01-02": {%s}, "2024-01-03": 5}}' % entry
    rows = [(1, payload), (1, payload), (2, '{"Time Series (Daily)": 5}'), (3, "no json")]
    found = feeds.check_json(spark.createDataFrame(rows, "payload_id bigint, payload string")).collect()
    assert [(r["total"], r["missing"], r["wrong_type"]) for r in found] == [(2, 1, 0), (2, 1, 1), (2, 1, 1), (2, 1, 0), (2, 2, 0)]
