"""Momentum backtest, indicator sensitivity and option greeks against plain computations."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from marketframe.operators import options, strategy
from marketframe.plans import research, tables
from marketframe.plans.calendar import session_dates
from marketframe.sinks.store import new_store

LAST = dt.date(2024, 12, 31)


def by_ticker(rows, value):
    found = {}
    for row in sorted(rows, key=lambda r: (r["ticker"], r["date"])):
        found.setdefault(row["ticker"], []).append((row["date"], row[value]))
    return found


def as_of(history, day):
    return next((bar for bar in reversed(history) if bar[0] <= day), None)


def test_backtest_equals_a_plain_loop(spark, sf001):
    store = new_store(spark, "test")
    got = research.momentum_backtest(spark, sf001, store=store).orderBy("date").collect()
    values = by_ticker(research.total_returns(spark, sf001).collect(), "growth")
    ends = {}
    for row in session_dates(spark, sf001).orderBy("date").collect():
        ends[row["date"].year, row["date"].month] = row["date"]
    ends, growth, expected, bought = sorted(ends.values()), 1.0, [], set()
    for day, following in zip(ends, ends[1:]):
        candidates = []
        for ticker, history in values.items():
            start, now = as_of(history, day - dt.timedelta(days=365)), as_of(history, day)
            if start and now[0] == day and start[1] > 0 and now[1] > 0:
                candidates.append((-(now[1] / start[1] - 1), ticker, as_of(history, following)[1] / now[1] - 1))
        if candidates:
            best = sorted(candidates)[: math.ceil(len(candidates) / 10)]
            bought |= {(day, ticker) for _, ticker, _ in best}
            mine, market = (statistics.fmean(r for _, _, r in some) for some in (best, candidates))
            growth *= 1 + mine
            expected.append((day, following, len(candidates), len(best), mine, market, growth))
    assert len(got) == len(expected) > 12
    for row, wanted in zip(got, expected):
        assert tuple(row)[:4] == wanted[:4] and all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(row[4:], wanted[4:]))
    assert {(r["date"], r["ticker"]) for r in store.read("bought").collect()} == bought


def test_equal_momentum_delisting_and_worthless_tickers(spark):
    """B and A gain the same, C is delisted while held, D was worthless, E has no bar on the day."""
    start, day, following = dt.date(2023, 1, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    rows = [(t, start, 1.0) for t in "ABC"] + [(t, day, 2.0) for t in "AB"] + [("A", following, 3.0), ("B", following, 1.0)]
    rows += [("C", day, 1.0), ("C", dt.date(2024, 2, 5), 0.5), ("C", dt.date(2024, 3, 1), 9.0), ("D", start, 0.0), ("D", day, 1.0)]
    rows += [("E", start, 1.0), ("E", dt.date(2024, 1, 30), 5.0)]
    values = spark.createDataFrame(rows, "ticker string, date date, value double")
    periods = spark.createDataFrame([(day, following)], "date date, next_date date")
    found = strategy.momentum_positions(values, periods, LAST, 365, 10)
    assert [(r["ticker"], r["momentum"], r["return"], r["bought"]) for r in found.orderBy("ticker").collect()] == [
        ("A", 1.0, 0.5, True), ("B", 1.0, -0.5, False), ("C", 0.0, -0.5, False)
    ]
    assert strategy.backtest(found.limit(0)).collect() == []


def test_sensitivity_equals_a_plain_loop(spark, sf001):
    got = {(r["ticker"], r["indicator_code"]): r for r in research.indicator_sensitivity(spark, sf001).collect()}
    closes = by_ticker(tables.split_adjusted_bars(spark, sf001).collect(), "close")
    observed = {}
    for row in tables.upsert_indicators(spark, sf001).orderBy("date").collect():
        if row["value"] is not None and row["indicator_code"] in ("DFF", "T10Y2Y", "UNRATE", "CPIAUVSL", "GDP", "VIX", "VVIX"):
            observed.setdefault(row["indicator_code"], []).append((row["date"], row["value"]))
    for ticker, history in closes.items():
        for code, values in observed.items():
            pairs = []
            for (before, old), (day, new) in zip(values, values[1:]):
                start, end = as_of(history, before), as_of(history, day)
                if start and start != end and start[1] > 0:
                    pairs.append((float(new - old), float(end[1]) / float(start[1]) - 1))
            if not pairs:
                continue
            row = got.pop((ticker, code))
            changes, returns = zip(*pairs)
            assert row["pairs"] == len(pairs)
            if len(set(changes)) == 1:
                assert row["beta"] is None and row["correlation"] is None
                continue
            beta = statistics.covariance(changes, returns) / statistics.variance(changes)
            assert math.isclose(row["beta"], beta, rel_tol=1e-6, abs_tol=1e-9)
            if len(set(returns)) > 1:
                assert math.isclose(row["correlation"], statistics.correlation(changes, returns), rel_tol=1e-6, abs_tol=1e-9)
    assert not got


def test_sensitivity_of_few_and_constant_pairs(spark):
    day = dt.date(2024, 1, 1)
    closes = {"A": [100, 102, "99.96"], "FLAT": [5, 5, 5], "ONE": [7]}
    bars = [(t, day + dt.timedelta(days=i), Decimal(c)) for t, prices in closes.items() for i, c in enumerate(prices)]
    seen = {"UP": [1, 2, 1], "SAME": [1, 2, 3], "NONE": [1, None, None]}
    seen = [(code, day + dt.timedelta(days=i), v and Decimal(v)) for code, values in seen.items() for i, v in enumerate(values)]
    changes = strategy.indicator_changes(spark.createDataFrame(seen, "indicator_code string, date date, value decimal(18,6)"), ("UP", "SAME", "NONE"))
    found = strategy.indicator_sensitivity(spark.createDataFrame(bars, "ticker string, date date, close decimal(12,4)"), changes, LAST)
    found = {(r[0], r[1]): tuple(None if v is None else round(v, 9) for v in r[2:]) for r in found.collect()}
    assert found == {("A", "UP"): (2, 0.02, 1.0), ("A", "SAME"): (2, None, None), ("FLAT", "UP"): (2, 0.0, None), ("FLAT", "SAME"): (2, None, None)}


def test_normal_distribution_is_close_enough(spark):
    points = [x / 50 for x in range(-500, 501)]
    rows = spark.createDataFrame([(x,) for x in points], "x double").select("x", options.normal_distribution(F.col("x")).alias("n")).collect()
    assert max(abs(r["n"] - statistics.NormalDist().cdf(r["x"])) for r in rows) < 1e-7


def test_greeks_equal_a_plain_computation(spark):
    random.seed(3)
    at = dt.datetime(2024, 1, 2, 15)
    rows = [("X", dt.date(2025, 1, 1), Decimal(100), "call", at, Decimal(100), Decimal("0.2"))]
    for _ in range(300):
        spot, strike, iv = (random.choice([None, Decimal(0), *[Decimal(random.randint(1, 30_000)) / 100] * 8]) for _ in range(3))
        expiration = at.date() + dt.timedelta(days=random.choice([-3, 0, 1, 30, 400]))
        rows.append(("X", expiration, strike, random.choice(["call", "put"]), at + dt.timedelta(days=random.randint(0, 1)), spot, iv and iv / 100))
    ddl = "ticker string, expiration date, strike decimal(12,4), option_type string, snapshot_ts timestamp_ntz, spot decimal(12,4), implied_volatility decimal(8,4)"
    quotes = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"n int, {ddl}")
    rates = spark.createDataFrame([(dt.date(2024, 1, 3), 0.05)], "date date, rate double")
    normal = statistics.NormalDist()
    volatility = {}
    for r in quotes.collect():
        volatility.setdefault(tuple(r[c] for c in ("expiration", "strike", "option_type", "snapshot_ts", "spot")), []).append(r["implied_volatility"])
    found = options.option_greeks(quotes, rates).collect()
    assert len(found) == len(rows)
    first = next(r for r in found if r["strike"] == r["spot"] == 100 and r["expiration"] == dt.date(2025, 1, 1))
    assert (round(first["delta"], 6), round(first["gamma"], 7), round(first["vega"], 4)) == (0.539828, 0.0198476, 39.6953)
    for r in found:
        ivs = volatility[r["expiration"], r["strike"], r["option_type"], r["snapshot_ts"], r["spot"]]
        if len(ivs) > 1:
            continue
        s, k, v, t = r["spot"], r["strike"], ivs[0], (r["expiration"] - r["snapshot_ts"].date()).days / 365
        assert r["rate"] == (0.05 if r["snapshot_ts"].day == 3 else 0)
        if any(value is None or value <= 0 for value in (s, k, v, t)):
            assert r["delta"] is r["gamma"] is r["vega"] is None
            continue
        s, k, v = float(s), float(k), float(v)
        d = (math.log(s / k) + (r["rate"] + v * v / 2) * t) / (v * math.sqrt(t))
        assert abs(r["delta"] - normal.cdf(d) + (r["option_type"] == "put")) < 1e-6
        assert math.isclose(r["gamma"], normal.pdf(d) / (s * v * math.sqrt(t)), rel_tol=1e-9, abs_tol=1e-300)
        assert math.isclose(r["vega"], s * normal.pdf(d) * math.sqrt(t), rel_tol=1e-9, abs_tol=1e-300)
