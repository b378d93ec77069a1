"""Sessionized quotas against a brute-force loop, and streams against batch."""

import datetime as dt
import os
import random
import tempfile
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators import quota
from marketframe.plans import quota as quota_plan

CALLS = "call_id bigint, identifier string, called_at timestamp_ntz"


def brute_force_counts(calls, window, limit):
    """Per call: position in its idle-gap session, by a plain loop over each key."""
    out = {}
    by_key = {}
    for call_id, key, ts in calls:
        by_key.setdefault(key, []).append((ts, call_id))
    for key, rows in by_key.items():
        rows.sort()
        count, prev = 0, None
        for ts, call_id in rows:
            if prev is None or (ts - prev).total_seconds() > window:
                count = 0
            count += 1
            prev = ts
            out[call_id] = (count, count <= limit)
    return out


def test_quota_matches_brute_force_across_days(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1, 22, 0)
    calls = []
    call_id = 0
    for key in ("hot", "cold", "k 2"):
        ts = start
        for _ in range(400 if key == "hot" else 60):
            # Gaps around the window (exactly equal included), crossing midnights.
            ts += dt.timedelta(seconds=rng.choice([1, 10, 59, 60, 61, 300, 3600, 7200]))
            calls.append((call_id, key, ts))
            if rng.random() < 0.05:  # a tie on called_at
                call_id += 1
                calls.append((call_id, key, ts))
            call_id += 1
    df = spark.createDataFrame(calls, CALLS)
    df = df.unionByName(df.limit(5))  # repeated call ids count once
    got = {r.call_id: (r.call_count, r.allowed) for r in quota.request_quota(df, 60, 3).collect()}
    assert got == brute_force_counts(calls, 60, 3)


def brute_force_sessions(calls, window, limit):
    """Per key and session start: last call, calls and denied calls, from the counts of the plain loop."""
    counts = brute_force_counts(calls, window, limit)
    sessions, start = {}, {}
    for call_id, key, ts in sorted(set(calls), key=lambda call: (call[1], call[2], call[0])):
        if counts[call_id][0] == 1:
            start[key] = ts
        last, number, denied = sessions.get((key, start[key]), (ts, 0, 0))
        sessions[key, start[key]] = (max(last, ts), number + 1, denied + (not counts[call_id][1]))
    return sessions


def random_calls(seed, number, window):
    rng = random.Random(seed)
    ts, calls = dt.datetime(2024, 1, 1, 22, 30), []
    for call_id in range(number):
        ts += dt.timedelta(seconds=rng.choice([0, 1, window // 2, window, window + 1, window * 3]))
        calls.append((call_id, rng.choice(["hot", "hot", "hot", "Hot", "k 2"]), ts))
    return calls


def found_sessions(df):
    return {(r.identifier, r.session_start): (r.last_call, r.calls, r.denied) for r in df.collect()}


def test_sessions_merge_from_parts_in_any_order(spark):
    """Loads that are cut at random, so parts overlap and later ones bridge earlier sessions."""
    for window in (60, 3600):
        calls = random_calls(window, 600, window)
        whole = quota.request_sessions(spark.createDataFrame(calls, CALLS), window, 3)
        assert found_sessions(whole) == brute_force_sessions(calls, window, 3)
        load = F.pmod(F.xxhash64("call_id"), F.lit(3))
        loads = [spark.createDataFrame(calls, CALLS).filter(load == n) for n in range(3)]
        parts = reduce(DataFrame.unionByName, [quota.session_parts(calls_of, window) for calls_of in loads])
        assert found_sessions(quota.merge_sessions(parts, window, 3)) == brute_force_sessions(calls, window, 3)


def test_session_totals_equal_quota(spark, sf001):
    per_call = quota_plan.request_quota(spark, sf001)
    sessions = quota_plan.request_sessions(spark, sf001)
    assert sessions.agg({"calls": "sum"}).collect()[0][0] == per_call.count()
    denied = per_call.where("NOT allowed").count()
    assert sessions.agg({"denied": "sum"}).collect()[0][0] == denied


def _split_table(src_root, name, parts, also=()):
    """Copy one landed table into several parquet files, to stream in pieces.

    Tables named in ``also`` are linked unchanged beside it.
    """
    root = tempfile.mkdtemp(prefix="stream-input-")
    for other in also:
        os.symlink(os.path.join(src_root, f"{other}.parquet"), os.path.join(root, f"{other}.parquet"))
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())
