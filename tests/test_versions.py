"""Versioned tables, loads and statistics: killed writes, replays, any order of arrival."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import metrics
from marketframe.plans.metrics import daily_metrics, stored_daily_metrics, update_bar_stats
from marketframe.sinks.store import new_store
from marketframe.sinks.versions import VersionedTable

LANDING = schemas.LANDED["bar_landings"]


def same(one, other):
    return Counter(map(tuple, one.collect())) == Counter(map(tuple, other.collect()))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_partitions_that_are_not_replaced_stay(spark, table):
    def write(values, **options):
        df = spark.createDataFrame(values, "k string, v int")
        return table.write(df, F.col("k"), **options)

    assert table.versions() == [] and table.read("k string, v int").count() == 0
    write([("x", 1), ("y", 2), ("y", 3)])
    write([("y", 4)], replaces=["y", "z"])
    assert rows(table.read()) == [("x", 1), ("y", 4)]
    write([], replaces=["x"])
    assert rows(table.read("k string, v int")) == [("y", 4)] and rows(table.read(version=1)) == [("x", 1), ("y", 2), ("y", 3)]
    assert table.restore(1) == 4 and rows(table.read(partitions=["y", "none"])) == [("y", 2), ("y", 3)]


def test_a_write_that_dies_leaves_the_table_as_it_was(spark, table, monkeypatch):
    table.write(spark.createDataFrame([(1,)], "v int"))
    fails_late = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("killed"))).otherwise(1).cast("int").alias("v"))
    with pytest.raises(Exception, match="killed"):
        table.write(fails_late)
    assert rows(table.read()) == [(1,)]
    # All files are written, but the process ends before they are listed.
    monkeypatch.setattr(VersionedTable, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        table.write(spark.createDataFrame([(2,)], "v int"))
    monkeypatch.undo()
    assert rows(table.read()) == [(1,)]
    table.append(table.read())  # a write may read the table itself
    assert rows(table.read()) == [(1,), (1,)]


def landing(run, close, vendor, day=1, hour=20, ticker="AAA"):
    return (ticker, dt.date(2024, 3, day), 9.0, 12.0, 8.0, close, 100, vendor, run, dt.datetime(2024, 3, 10 + run, hour))


def rounded(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_statistics_do_not_depend_on_the_order_of_loads(spark, sf001):
    """Parts that cut across dates, fetches and vendors, latest first, one of them twice."""
    landings = spark.read.schema(LANDING).parquet(f"{sf001}/bar_landings.parquet")
    part = F.pmod(F.xxhash64("ticker", "fetched_at", "vendor"), F.lit(3))
    store = new_store(spark, "test")
    for number in (2, 0, 2, 1):
        update_bar_stats(spark, landings.filter(part == number), store)
    assert str(rounded(stored_daily_metrics(spark, sf001, store))) == str(rounded(daily_metrics(spark, sf001)))


def test_a_load_leaves_the_statistics_of_other_dates(spark):
    store = new_store(spark, "test")
    update_bar_stats(spark, spark.createDataFrame([landing(1, 10.0, "vendor_b", day=1), landing(1, 10.0, "vendor_b", day=2)], LANDING), store)
    update_bar_stats(spark, spark.createDataFrame([landing(2, 11.0, "vendor_a", day=2)], LANDING), store)
    before, after = (store.table("bar_day_stats").read(version=v).orderBy("date").collect() for v in (1, 2))
    assert before[0] == after[0] and round(after[1]["avg_price_change_pct"], 6) == round(200 / 9, 6)
    update_bar_stats(spark, spark.createDataFrame([], LANDING), store)
    assert store.read("bar_day_stats").count() == 2
