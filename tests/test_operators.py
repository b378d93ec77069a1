"""Hand-worked cases for the operators, on small frames built in the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketframe.operators import calendar, metrics, quality, stored
from marketframe.operators.bars import current_bars
from marketframe.sinks.merge import insert_ignore, merge_into

D = dt.date
T = dt.datetime

BAR_DDL = "ticker string, date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), volume bigint"
LANDING_DDL = (
    "ticker string, date date, open double, high double, low double, close double, volume bigint, "
    "vendor string, run_id bigint, fetched_at timestamp_ntz"
)
CAL_DDL = "cal_date date, is_trading_day boolean, market string, holiday_name string, early_close string, notes string"
SEED_CAL = [
    (D(2026, 1, 1), False, "NYSE", "New Year", None, None),
    (D(2026, 1, 14), True, "NYSE", None, None, None),
    (D(2026, 1, 19), False, "NYSE", "MLK Day", None, None),
]


def bars_df(spark, rows):
    return spark.createDataFrame(
        [(t, d, Decimal(o), Decimal(h), Decimal(lo), Decimal(c), v) for t, d, o, h, lo, c, v in rows], BAR_DDL
    )


def test_current_bars_vendor_precedence_and_audit_times(spark):
    rows = [
        # Primary vendor lands twice; the later fetch wins and sets updated_at.
        (" abc.b ", D(2024, 1, 2), 10.0, 11.0, 9.0, 10.5, 100, "vendor_a", 1, T(2024, 1, 2, 21)),
        ("ABC-B", D(2024, 1, 2), 10.0, 11.0, 9.0, 10.7, 120, "vendor_a", 2, T(2024, 1, 3, 21)),
        # Fallback rows never compete with a primary row of the same key.
        ("ABC-B", D(2024, 1, 2), 99.0, 99.0, 99.0, 99.0, 1, "vendor_b", 3, T(2024, 1, 4, 21)),
        # Only the fallback has this key; an exact repeat is one row.
        ("XYZ", D(2024, 1, 2), 1.00005, 1.0, 1.0, 1.0, 5, "vendor_b", 1, T(2024, 1, 2, 22)),
        ("XYZ", D(2024, 1, 2), 1.00005, 1.0, 1.0, 1.0, 5, "vendor_b", 1, T(2024, 1, 2, 22)),
        # Incomplete, NaN and future-dated rows are dropped.
        ("XYZ", D(2024, 1, 3), None, 1.0, 1.0, 1.0, 5, "vendor_a", 1, T(2024, 1, 3, 22)),
        ("XYZ", D(2024, 1, 4), float("nan"), 1.0, 1.0, 1.0, 5, "vendor_a", 1, T(2024, 1, 4, 22)),
        ("XYZ", D(2024, 3, 4), 1.0, 1.0, 1.0, 1.0, 5, "vendor_a", 1, T(2024, 1, 4, 22)),
    ]
    out = {(r.ticker, r.date): r for r in current_bars(spark.createDataFrame(rows, LANDING_DDL)).collect()}
    assert set(out) == {("ABC-B", D(2024, 1, 2)), ("XYZ", D(2024, 1, 2))}
    abc = out[("ABC-B", D(2024, 1, 2))]
    assert abc.close == Decimal("10.7000") and abc.volume == 120
    assert abc.created_at == T(2024, 1, 2, 21) and abc.updated_at == T(2024, 1, 3, 21)
    xyz = out[("XYZ", D(2024, 1, 2))]
    assert xyz.open == Decimal("1.0001")  # half away from zero
    assert xyz.updated_at is None and xyz.adjusted_for_splits is False


def test_trading_flags_and_next_day(spark):
    cal = spark.createDataFrame(SEED_CAL, CAL_DDL)
    flags = {
        r.date: r.is_trading_day
        for r in calendar.trading_day_flags(spark, cal, D(2026, 1, 17), D(2026, 1, 20)).collect()
    }
    assert flags[D(2026, 1, 17)] is False and flags[D(2026, 1, 19)] is False and flags[D(2026, 1, 20)] is True
    nxt = {r.date: r.next_day for r in calendar.next_trading_day(spark, cal, D(2026, 1, 2), D(2026, 1, 16)).collect()}
    assert nxt[D(2026, 1, 2)] == D(2026, 1, 5) and nxt[D(2026, 1, 16)] == D(2026, 1, 20)
    ranges = spark.createDataFrame(
        [(D(2026, 1, 12), D(2026, 1, 20)), (D(2026, 1, 20), D(2026, 1, 12))], "range_start date, range_end date"
    )
    between = {r.range_start: r.n_days for r in calendar.trading_days_between(ranges, cal).collect()}
    assert between == {D(2026, 1, 12): 6, D(2026, 1, 20): 0}


def test_market_open_inclusive_bounds_and_early_close(spark):
    cal = spark.createDataFrame([(D(2024, 3, 12), True, "NYSE", None, "13:00:30", None)], CAL_DDL)
    times = spark.createDataFrame(
        [(T(2024, 3, 8, 14, 29, 59),), (T(2024, 3, 8, 14, 30),), (T(2024, 3, 8, 21, 0),), (T(2024, 3, 8, 21, 0, 1),),
         (T(2024, 3, 11, 13, 30),), (T(2024, 3, 12, 17, 0),), (T(2024, 3, 12, 17, 0, 1),)],
        "snapshot_ts timestamp_ntz",
    )
    out = {r.snapshot_ts: r.is_open for r in calendar.market_open_flags(times, cal).collect()}
    assert [out[t] for t in sorted(out)] == [False, True, True, False, True, True, False]


def test_bar_suite_rules(spark):
    rows = [
        ("GOOD", D(2024, 1, 2), 99.0, 101.0, 98.0, 100.0, 1000, 7, T(2024, 1, 2, 22)),
        ("bad", D(2024, 1, 2), 0.009, 100000.0, 0.005, None, 1, 7, T(2024, 1, 2, 22)),
        ("ZERO", D(2024, 3, 2), 0.0, 1.0, 0.0, 1.0, 1000, 7, T(2024, 1, 2, 22)),
    ]
    batch = spark.createDataFrame(
        rows, "ticker string, date date, open double, high double, low double, close double, volume bigint, run_id bigint, fetched_at timestamp_ntz"
    )
    out = {r.rule: r for r in quality.bar_validation(batch).collect()}
    assert out["low_gt_open"].violations == 0  # an ordinary bar passes
    assert out["price_range_open"].violations == 2 and out["price_range_high"].violations == 0
    assert out["not_null_close"].violations == 1 and out["future_dates"].violations == 1
    assert out["extreme_moves"].violations == 1 and out["ticker_format"].violations == 1
    verdict = quality.validation_verdict(quality.bar_validation(batch)).collect()[0]
    assert verdict.validation_success is False
    assert verdict.errors == sorted(verdict.errors) and "future_dates" in verdict.errors


def test_low_volume_tolerance(spark):
    def run(volumes):
        rows = [("AAA", D(2024, 1, i + 1), 1.0, 1.0, 1.0, 1.0, v, 1, T(2024, 2, 1)) for i, v in enumerate(volumes)]
        batch = spark.createDataFrame(
            rows, "ticker string, date date, open double, high double, low double, close double, volume bigint, run_id bigint, fetched_at timestamp_ntz"
        )
        return {r.rule: r for r in quality.bar_validation(batch).collect()}["low_volume"]

    assert run([1000] * 9 + [1]).passed is True
    assert run([1000] * 8 + [1, 1]).passed is False


def test_volume_median_interpolates(spark):
    bars = bars_df(spark, [(f"T{i}", D(2024, 1, 2), "1", "1", "1", "1", v) for i, v in enumerate([0, 1, 2, 3, 10])])
    bars = bars.withColumn("created_at", F.lit(T(2024, 1, 2, 21)).cast("timestamp_ntz"))
    stats = metrics.bar_day_stats(bars).collect()[0]
    assert stats.avg_volume == pytest.approx(4.0) and stats.median_volume == pytest.approx(2.5)


def test_health_score_and_sla(spark):
    rates = spark.createDataFrame(
        [(D(2024, 1, 2), 100.0, 100.0, 100.0, 100.0, 15.0), (D(2024, 1, 3), 0.0, None, None, None, None)],
        "date date, collection_rate double, validation_pass_rate double, price_validity_rate double, "
        "ohlc_logic_rate double, data_freshness_minutes double",
    )
    out = {r.date: r for r in metrics.health_and_sla(rates).collect()}
    assert out[D(2024, 1, 2)].overall_health_score == 100.0 and out[D(2024, 1, 2)].sla_checks_passed == 2
    assert out[D(2024, 1, 3)].overall_health_score == 0.0 and out[D(2024, 1, 3)].sla_checks_passed == 0


def test_health_summary_reliability_is_capped(spark):
    daily = spark.createDataFrame(
        [(D(2024, 1, d), 100.0, 100.0, 1.0, 100.0) for d in range(1, 9)],
        "date date, collection_rate double, validation_pass_rate double, data_freshness_minutes double, overall_health_score double",
    )
    out = {r.period_end: r for r in metrics.health_summary(daily, 7).collect()}
    assert out[D(2024, 1, 8)].days_with_data == 7 and out[D(2024, 1, 8)].reliability_pct == 100.0
    assert out[D(2024, 1, 1)].days_with_data == 1


def test_dividend_merge_keeps_first_currency(spark):
    actions = spark.createDataFrame(
        [("T", "dividend", D(2024, 1, 5), 0.20, 0.0, D(2024, 2, 1), "USD", T(2024, 1, 1)),
         ("T", "dividend", D(2024, 1, 5), 0.25, 0.0, None, "EUR", T(2024, 1, 2))],
        "ticker string, action_type string, ex_date date, amount double, split_ratio double, payment_date date, "
        "currency string, fetched_at timestamp_ntz",
    )
    row = stored.upsert_dividends(actions).collect()[0]
    assert (row.payment_date, row.amount, row.currency) == (None, Decimal("0.2500"), "USD")


def test_merge_into_replaces_with_incoming_nulls(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, n int")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    out = {r.k: r for r in merge_into(target, batch, ["k"], ["v"], on_insert={"n": F.lit(0)}).collect()}
    assert out[1].v == "a" and out[2].v is None and out[2].n == 20 and (out[3].v, out[3].n) == ("c", 0)
    seeded = insert_ignore(target, spark.createDataFrame([(2, "z", 0), (4, "d", 4)], "k int, v string, n int"), ["k"])
    assert sorted((r.k, r.v) for r in seeded.collect()) == [(1, "a"), (2, "b"), (4, "d")]
