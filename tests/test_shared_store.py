"""All load jobs in one store, odd splits and indicators from several folders, look-ups, and as-of closes."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import serving
from marketframe.plans import jobs, quality, research, tables
from marketframe.sinks.store import new_store

BARS = "ticker string, date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), volume bigint"
PAYLOADS = schemas.LANDED["indicator_payloads"]


def test_all_jobs_share_a_store_and_can_be_repeated(spark, sf001):
    store = new_store(spark, "test")
    kept = []
    for _ in range(2):
        jobs.option_snapshot_load(spark, sf001, store=store)
        quality.gated_bar_history(spark, sf001, store)
        jobs.daily_bar_load(spark, sf001, store=store)
        research.validation_documents(spark, sf001, store=store)
        jobs.economic_indicator_load(spark, sf001, store=store)
        log = store.read("quality_log")
        assert log.count() == log.select("dag_id", "run_id").distinct().count()
        kept.append([sorted(map(str, store.read(name).collect())) for name in ("quality_log", "documents", "indicators", "options")])
    assert kept[0] == kept[1]
    assert {r["dag_id"] for r in log.select("dag_id").distinct().collect()} >= {"bars_daily", "options_intraday"}


SERIES = '{"Meta Data": {}, "Time Series (Daily)": {"2024-03-0%d": {"1. open": "10", "2. high": "12", "3. low": "%s", "4. close": "11", "5. volume": "500"}}}'


@pytest.mark.parametrize(
    "day, low, status", [(4, "9", "loaded"), (4, "13", "failed"), (2, "9", "closed"), (5, "9", "empty")], ids=["loaded", "failed", "closed", "empty"]
)
def test_daily_load_logs_each_run_once(spark, tmp_path, day, low, status):
    """Vendor responses made up for this test: requested on the 2nd (a Saturday) and on the 4th."""
    payloads = [(i, "AAA", dt.datetime(2024, 3, d, 22), SERIES % (1, low)) for i, d in enumerate((2, 4))]
    landed = {
        "bar_payloads": payloads,
        "trading_calendar": [],
        "bar_landings": [("AAA", dt.date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 5, "vendor_a", 1, dt.datetime(2024, 2, 1, 23))],
        "ticker_lists": [("AAA", "broad_index", True, None)],
        "validation_runs": [],
    }
    for name, rows in landed.items():
        spark.createDataFrame(rows, schemas.LANDED[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    store = new_store(spark, "test")
    for _ in range(2):
        assert jobs.daily_bar_load(spark, str(tmp_path), dt.date(2024, 3, day), store).collect()[0]["status"] == status
    assert (store.read("quality_log").count() if store.exists("quality_log") else 0) == (status in ("loaded", "failed"))
    assert store.exists("bars") == (status == "loaded") and store.exists("alerts") == (status in ("failed", "closed"))
    if status == "loaded":
        assert sorted(r["date"].month for r in store.read_bars().collect()) == [2, 3]


def test_later_indicators_keep_earlier_ones(spark, tmp_path):
    def folder(name, *payloads):
        rows = [(i, "macro", "DFF", dt.datetime(2024, 5, day), payload) for i, day, payload in payloads]
        spark.createDataFrame(rows, PAYLOADS).write.parquet(str(tmp_path / name / "indicator_payloads.parquet"))
        return str(tmp_path / name)

    first = folder("first", (1, 1, '{"DFF": {"2024-01-01": 1.5, "2024-01-02": 2}}'), (2, 1, '{"DFF": '))
    later = folder("later", (3, 9, '{"DFF": {"2024-01-02": 2.5, "2024-01-03": null}}'))
    store = new_store(spark, "test")
    for root in (first, later, first, later):  # an old folder that comes again doesn't bring old values back
        rows = jobs.economic_indicator_load(spark, root, store=store)
    found = sorted((r["date"].day, r["value"] and float(r["value"]), r["updated_from"]) for r in rows.collect())
    assert found == [(1, 1.5, 1), (2, 2.5, 3), (3, None, 3)]
    assert store.read("indicator_quarantine").count() == 1


def test_validation_results_are_found_by_job_and_run(spark):
    at = dt.datetime(2024, 3, 1)
    documents = [("validation:bars:7", '{"success": false, "errors": ["null_close"], "warnings": []}', dt.datetime(2024, 3, 2)), ("validation:bars:8", "{}", at)]
    documents = spark.createDataFrame(documents, "doc_key string, document string, expires_at timestamp_ntz")
    runs = spark.createDataFrame([("bars", 7), ("bars", 8), ("options", 7)], "dag_id string, run_id bigint")
    found = {(r["dag_id"], r["run_id"]): (r["success"], r["errors"]) for r in serving.lookup_validations(runs, documents, at).collect()}
    assert found == {("bars", 7): (False, ["null_close"]), ("bars", 8): (None, None), ("options", 7): (None, None)}


def test_recent_dividends_and_table_counts(spark, tmp_path):
    def dividend(day, amount, kind="Dividend"):
        return ("AAA", kind, day, amount, 0.0, None, None, dt.datetime(2024, 12, 30))

    actions = [dividend(dt.date(2024, 12, 20), 0.5), dividend(dt.date(2024, 12, 27), 0.6), dividend(dt.date(2023, 1, 5), 0.4), dividend(dt.date(2024, 12, 28), 0.0)]
    empty = {name: [] for name in ("bar_landings", "option_chains", "indicator_payloads")}
    for name, rows in (empty | {"corporate_actions": [*actions, actions[0]]}).items():
        spark.createDataFrame(rows, schemas.LANDED[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    recent = tables.recent_dividends(spark, str(tmp_path)).collect()
    assert [(r["ex_date"].day, float(r["amount"])) for r in recent] == [(27, 0.6), (20, 0.5)]
    counts = {r[0]: r[1] for r in tables.table_counts(spark, str(tmp_path)).collect()}
    assert sorted(counts.values()) == [0, 0, 0, 0, 3]
