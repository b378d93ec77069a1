"""Arrival delays, missing tickers, refetching, liquidity and risk against plain computations."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import calendar, risk, timeliness
from marketframe.plans import research
from marketframe.plans.prices import stored_bars
from marketframe.sinks.store import new_store

DAY = dt.date(2024, 7, 2)


def test_arrivals_are_the_first_landing_after_the_close(spark):
    """The 3rd closes at 13:00 New York time, the 4th is a holiday."""
    listed = [(dt.date(2024, 7, 3), True, None, None, "13:00:59", None), (dt.date(2024, 7, 4), False, None, None, None, None)]
    closes = calendar.session_closes(spark, spark.createDataFrame(listed, schemas.LANDED["trading_calendar"]), DAY, dt.date(2024, 7, 5))
    assert [(r["date"].day, r["closes_at"].hour, r["next_closes_at"].day) for r in closes.orderBy("date").collect()] == [(2, 20, 3), (3, 17, 5), (5, 20, 8)]

    def bar(ticker, day, run, fetched):
        return (ticker, dt.date(2024, 7, day), None, None, None, None, None, "vendor_a", run, fetched)

    at = dt.datetime
    landed = [
        bar("a.b", 2, 1, at(2024, 7, 2, 19, 59)), bar("a.b", 2, 2, at(2024, 7, 2, 20, 30)), bar(" A-B", 2, 3, at(2024, 7, 2, 21)),
        bar("C", 2, 3, at(2024, 7, 3, 17)), bar("D", 2, 3, at(2024, 7, 3, 17, 0, 1)), bar("C", 4, 3, at(2024, 7, 5)), bar("C", 3, 3, at(2024, 7, 3, 17)),
    ]
    arrived = timeliness.arrivals(spark.createDataFrame(landed, schemas.LANDED["bar_landings"]), closes)
    found = {(r["ticker"], r["date"].day): (r["run_id"], round(r["delay"], 3), r["late"]) for r in arrived.collect()}
    assert found == {("A-B", 2): (2, 30.0, False), ("C", 2): (3, 1260.0, False), ("D", 2): (3, 1260.017, True), ("C", 3): (3, 0.0, False)}


def test_delay_quantiles_are_within_two_percent_in_rank(spark):
    random.seed(1)
    delays = [random.expovariate(0.01) for _ in range(20_000)] + [5.0] * 3_000
    rows = spark.createDataFrame([("v", 1 if i else 2, d, d > 900) for i, d in enumerate(delays)], "vendor string, run_id bigint, delay double, late boolean").repartition(7)
    found = {r["run_id"]: r for r in timeliness.feed_latency(rows).collect()}
    assert found[2]["median_delay"] == found[2]["p95_delay"] == delays[0]
    rest = delays[1:]
    for name, q in (("median_delay", 0.5), ("p95_delay", 0.95)):
        value = found[1][name]
        assert value in rest and sum(d < value for d in rest) <= (q + 0.02) * len(rest) and sum(d <= value for d in rest) >= (q - 0.02) * len(rest)
    assert (found[1]["bars"], found[1]["max_delay"], found[1]["late"]) == (len(rest), max(rest), sum(d > 900 for d in rest))


def test_late_arrivals_are_written(spark, sf001):
    store = new_store(spark, "test")
    runs = research.feed_latency(spark, sf001, store)
    assert store.read("late_arrivals").count() == runs.agg(F.sum("late")).first()[0] > 0


def test_missing_tickers_by_difference_of_sketches(spark):
    active = spark.range(60_000).select(F.concat(F.lit("T"), "id").alias("ticker"))
    days = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)]
    some = active.filter(F.pmod(F.xxhash64("ticker"), F.lit(10)) > 0)
    landed = some.withColumn("date", F.lit(days[0])).unionByName(active.limit(60_000).withColumn("date", F.lit(days[1])))
    found = timeliness.approx_missing_tickers(landed, active, spark.createDataFrame([(d,) for d in days], "date date")).orderBy("date").collect()
    assert abs(found[0]["approx_missing"] - (60_000 - some.count())) < 0.03 * 60_000
    assert found[1]["approx_missing"] == 0 and found[2]["approx_missing"] == found[2]["approx_expected"]
    few = timeliness.approx_missing_tickers(landed.limit(0), active.limit(50), spark.createDataFrame([(DAY,)], "date date")).collect()
    assert few[0]["approx_missing"] == 50


def test_missing_bars_equal_a_plain_loop_and_join_months(spark):
    random.seed(4)
    span = [dt.date(2024, 10, 15) + dt.timedelta(days=i) for i in range(80)]
    stored = {(ticker, day) for ticker in ("A", "B", "C") for day in span if random.random() < 0.6} | {("D", dt.date(2025, 1, 2)), ("E", dt.date(2024, 12, 31))}
    last, holiday = dt.date(2024, 12, 31), dt.date(2024, 12, 25)
    closed = spark.createDataFrame([(holiday, False, "Christmas", None, None, None)], schemas.LANDED["trading_calendar"])
    bars = spark.createDataFrame([*stored, ("A", None), (None, DAY)], "ticker string, date date")
    active = spark.createDataFrame([(ticker,) for ticker in "ABDEF"], "ticker string")
    missing = calendar.missing_bars(bars, active, closed, last)
    expected = []
    for ticker in "AB":
        first = min(day for of, day in stored if of == ticker)
        expected += [(ticker, day) for day in span if first <= day <= last and day.weekday() < 5 and day != holiday and (ticker, day) not in stored]
    assert sorted(tuple(row) for row in missing.collect()) == sorted(expected)
    # Days of all tickers would outgrow the memory of a task that sorts them for a join.
    assert "LeftAnti" not in missing._jdf.queryExecution().optimizedPlan().toString()


def test_refetching_starts_with_the_longest_gaps(spark, sf001):
    gaps = [("B", 1), ("B", 5), ("A", 2), ("A", 3), ("C", 1), ("C", 2), ("C", 9), ("D", 1)]
    missing = spark.createDataFrame([(t, dt.date(2024, 7, d)) for t, d in gaps], "ticker string, date date")
    plan = timeliness.refetch_plan(missing, rate=2).orderBy("position").collect()
    assert [(r["ticker"], r["missing_days"], r["last_missing"].day, r["start_minute"]) for r in plan] == [("C", 3, 9, 0), ("A", 2, 3, 0), ("B", 2, 5, 1), ("D", 1, 1, 1)]
    plan = research.refetch_plan(spark, sf001)
    assert plan.count() == plan.select("ticker").distinct().count() > 0


def test_liquidity_equals_a_plain_computation(spark, sf001):
    rows = [("A", DAY + dt.timedelta(days=i), Decimal(10), v) for i, v in enumerate((100, 300, -1, 200, None, None, None))]
    bars = spark.createDataFrame(rows, "ticker string, date date, close decimal(12,4), volume bigint")
    found = risk.liquidity_profile(bars, 3, 1_000, 0.1).orderBy("date").collect()
    assert [r["median_dollar_volume"] for r in found] == [1000, 2000, 2000, 2500, 2000, 2000, None] and found[0]["days_to_exit"] == 10
    history = {}
    for r in stored_bars(spark, sf001).select("ticker", "date", "close", "volume").collect():
        history.setdefault(r["ticker"], []).append((r["date"], float(r["close"] * r["volume"]) if r["volume"] > 0 else None))
    expected = {}
    for ticker, traded in history.items():
        traded.sort()
        for i, (date, _) in enumerate(traded):
            values = [v for _, v in traded[max(0, i - 19) : i + 1] if v is not None]
            expected[ticker, date] = (len(values), statistics.median(values) if values else None)
    for r in research.liquidity_profile(spark, sf001).collect():
        n, median = expected.pop((r["ticker"], r["date"]))
        assert r["bars"] == n and (r["median_dollar_volume"] == median or math.isclose(r["median_dollar_volume"], median))
    assert not expected


def test_volatility_equals_a_plain_loop(spark):
    random.seed(8)
    rows = [("A", DAY + dt.timedelta(days=i), random.choice([None, 0.0, random.gauss(0, 0.02)]) if i else None, 1.0 + (i % 7)) for i in range(2_000)]
    rows += [("B", DAY + dt.timedelta(days=i), r, g) for i, (r, g) in enumerate([(None, 1.0), (0.1, 1.1), (-0.2, 0.88)])] + [("C", DAY, None, 1.0)]
    expected = {}
    for ticker in "ABC":
        variance, peak = None, 0.0
        for _, date, r, growth in (row for row in rows if row[0] == ticker):
            if r is not None:
                variance = r * r if variance is None else 0.94 * variance + 0.06 * r * r
            peak = max(peak, growth)
            expected[ticker, date] = (None if variance is None else math.sqrt(variance), growth / peak - 1)
    returns = spark.createDataFrame(rows, "ticker string, date date, total_return double, growth double")
    for r in risk.risk_history(returns, 0.94).collect():
        volatility, drawdown = expected.pop((r["ticker"], r["date"]))
        assert r["volatility"] == volatility or math.isclose(r["volatility"], volatility, rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(r["drawdown"], drawdown, abs_tol=1e-12)
    assert not expected
