"""Reports over the sf0.01 tables: approximations within bounds, replays, round trips."""

from pyspark.sql import functions as F

from marketframe.functions.columns import normalize_ticker
from marketframe.plans import jobs, quality, serving
from marketframe.sinks.store import new_store
from marketframe.sources.tables import read_landed


def test_approx_daily_tickers_within_bounds(spark, sf001):
    approx = quality.approx_daily_tickers(spark, sf001)
    landed = read_landed(spark, sf001, "bar_landings").where(F.col("date").isNotNull())
    exact = landed.groupBy("date").agg(F.count_distinct(normalize_ticker("ticker")).alias("exact"))
    for r in approx.join(exact, "date").collect():
        if r.exact < 100:
            assert r.approx_tickers == r.exact
        else:
            assert abs(r.approx_tickers - r.exact) <= 0.05 * r.exact


def test_current_bars_replay_changes_nothing(spark, sf001):
    store = new_store(spark, "replay")
    first = sorted(tuple(r) for r in jobs.current_bars(spark, sf001, store).collect())
    second = sorted(tuple(r) for r in jobs.current_bars(spark, sf001, store).collect())
    assert first == second


def test_csv_export_round_trip(spark, sf001):
    exported = jobs.export_bars_csv(spark, sf001)
    stored = jobs.build_current_bars(read_landed(spark, sf001, "bar_landings")).where("date >= DATE'2024-12-01'")
    assert sorted(tuple(r) for r in exported.collect()) == sorted(tuple(r) for r in stored.collect())


def test_lookup_sees_live_documents_only(spark, sf001):
    found = serving.lookup_documents(spark, sf001)
    assert found.where("found").count() > 0
    expired = serving.lookup_documents(spark, sf001, after_seconds=901)
    assert expired.where("found").count() == 0


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_latest_session_reads_one_month(spark, sf001):
    from marketframe.plans import prices

    assert "PartitionFilters: [isnotnull(part" in _plan(prices.top_movers(spark, sf001))
