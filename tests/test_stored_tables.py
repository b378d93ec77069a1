"""What the load jobs leave in their stores: merges, replays, and outputs read back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marketframe.operators import calendar
from marketframe.plans import jobs, quality, serving, tables
from marketframe.sinks.store import new_store
from marketframe.sources import payloads

QUOTE = "struct<contract: string, strike: double, bid: double, ask: double, lastPrice: double, volume: double, openInterest: double, impliedVolatility: double>"
CHAIN = f"chain_id bigint, ticker string, expiration string, snapshot_ts timestamp_ntz, calls array<{QUOTE}>, puts array<{QUOTE}>"
CALENDAR = "cal_date date, is_trading_day boolean, market string, holiday_name string, early_close string, notes string"


def chain(chain_id, hour, bid=1.0, ask=1.2, day=10):
    quote = ("c", 100.0, bid, ask, 1.1, 5.0, 7.0, 0.3)
    return (chain_id, "AAA", "2024-12-20", dt.datetime(2024, 12, day, hour, 0), [quote], [])


@pytest.fixture
def load(spark):
    closed = spark.createDataFrame([], CALENDAR)

    def run(store, *chains):
        return jobs.load_option_snapshots(spark, spark.createDataFrame(list(chains), CHAIN), closed, store)

    return run


def hours(store):
    return sorted((r["snapshot_ts"].day, r["snapshot_ts"].hour) for r in store.read_options().collect())


def test_snapshots_of_one_day_are_kept_side_by_side(spark, load):
    store = new_store(spark, "test")
    load(store, chain(1, 17))
    load(store, chain(2, 19))
    load(store, chain(3, 18, day=11))
    assert hours(store) == [(10, 17), (10, 19), (11, 18)]
    before = store.read_options().collect()
    load(store, chain(2, 19))
    assert sorted(store.read_options().collect()) == sorted(before)


def test_a_snapshot_that_fails_later_is_taken_out(spark, load):
    store = new_store(spark, "test")
    load(store, chain(1, 17), chain(3, 18, day=11))
    # A negative strike breaks an error rule of the same snapshot.
    bad = chain(2, 17)
    bad = (*bad[:4], [("c", -5.0, 1.0, 1.2, 1.1, 5.0, 7.0, 0.3)], [])
    statuses = load(store, chain(1, 17), bad).collect()
    assert [r["status"] for r in statuses] == ["failed"] and hours(store) == [(11, 18)]


def test_a_single_failed_snapshot_fails_its_run(spark, tmp_path):
    bad = (*chain(2, 17)[:4], [("c", -5.0, 1.0, 1.2, 1.1, 5.0, 7.0, 0.3)], [])
    spark.createDataFrame([bad], CHAIN).write.parquet(str(tmp_path / "option_chains.parquet"))
    spark.createDataFrame([], CALENDAR).write.parquet(str(tmp_path / "trading_calendar.parquet"))
    store = new_store(spark, "test")
    with pytest.raises(RuntimeError):
        jobs.option_snapshot_load(spark, str(tmp_path), dt.datetime(2024, 12, 10, 17), store)
    assert store.exists("quality_log")
    assert jobs.option_snapshot_load(spark, str(tmp_path)).collect()[0]["status"] == "failed"


def test_corporate_actions_merge_and_adjust_with_every_split(spark, sf001):
    store = new_store(spark, "test")
    first = jobs.corporate_actions_load(spark, sf001, store=store).collect()
    adjusted = store.read("adjusted_bars")
    expected = tables.split_adjusted_bars(spark, sf001)
    assert adjusted.exceptAll(expected).isEmpty() and expected.exceptAll(adjusted).isEmpty()
    assert sorted(map(str, jobs.corporate_actions_load(spark, sf001, store=store).collect())) == sorted(map(str, first))
    later = jobs.corporate_actions_load(spark, sf001, as_of=dt.datetime(2025, 9, 1), store=store).collect()
    assert sorted(map(str, later)) == sorted(map(str, first))


def test_next_trading_day_looks_past_a_long_closure(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), False, None, None, None, None) for i in range(500)]
    found = calendar.next_trading_day(spark, spark.createDataFrame(days, CALENDAR), dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert {r["next_day"] for r in found.collect()} == {dt.date(2025, 5, 15)}


def test_payloads_are_classified_strictly(spark):
    """Vendor responses made up for this test."""
    good = '"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "%s", "5. volume": "%s"'

    def series(close="1.5", volume="10", day="2024-01-02"):
        return '{"Meta Data": {}, "Time Series (Daily)": {"%s": {%s}}}' % (day, good % (close, volume))

    cases = {
        series(): "ok", series(close="NaN"): "bad_field", series(close="1.5f"): "bad_field", series(volume="1.5"): "bad_field",
        series(day="2024-02-30"): "bad_field", '{"Time Series (Daily)": {"2024-01-02": 5}}': "bad_field", series() + " more": "unexpected",
        series().replace('"', "'"): "unexpected", series() + series(): "unexpected", "[]": "unexpected", "{}": "empty", " \n": "empty",
        '{"Error Message": "x"}': "error", '{"Note": "THANK YOU for using it"}': "throttled", '{"Note": "other"}': "unexpected",
        '{"Information": "x"}': "unexpected",
    }
    rows = [(i, "A", dt.datetime(2024, 1, 3), payload) for i, payload in enumerate(cases)]
    landed = spark.createDataFrame(rows, "payload_id bigint, ticker string, requested_at timestamp_ntz, payload string")
    found = {r["payload_id"]: r["status"] for r in payloads.classify_payloads(landed).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_reports_write_what_they_return(spark, sf001):
    store = new_store(spark, "test")
    bars = tables.upsert_bars(spark, sf001, store=store)
    counts = store.read("bar_merges").collect()[0]
    assert counts["batch_rows"] == counts["inserted"] + counts["updated"] > 0
    assert bars.filter("updated_at = timestamp_ntz'2024-12-31 23:59:59'").count() == counts["updated"]
    options = tables.upsert_options(spark, sf001, store)
    assert options.count() == tables.stored_options(spark, sf001).count() > 0
    statuses = tables.classify_payloads(spark, sf001, store)
    tables.classify_payloads(spark, sf001, store)
    assert store.read("quarantine").count() == statuses.filter("status <> 'ok'").count() > 0
    documents = serving.latest_price_documents(spark, sf001, store=store)
    assert store.read("documents").count() == documents.count() > 0
    gated = new_store(spark, "test")
    history = quality.gated_bar_history(spark, sf001, gated)
    assert history.select(F.count_distinct("ticker", "date")).first()[0] == history.count()
    assert gated.read("quality_log").count() == quality.bar_verdicts(quality.bar_batches(spark, sf001)).count()
