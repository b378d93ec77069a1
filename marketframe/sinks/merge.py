"""Keyed merges for tables stored as plain parquet files.

Parquet tables have no ``MERGE INTO``, so a merge is a pure function
``(target, batch) -> new table`` followed by a partition rewrite. Matches are
chosen by a *matched* marker, never by ``coalesce``: an incoming NULL replaces
the stored value, as an upsert's ``SET col = EXCLUDED.col`` would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row of each key that comes last in ``order`` (later rows replace earlier).

    One aggregation on the key: the maximum of a struct whose leading fields
    are the order columns. Remaining columns break exact ties deterministically.
    Repeats are folded map-side before the shuffle.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    won = df.groupBy(*key).agg(F.max(packed).alias("_last"))
    return won.select(*key, *[F.col("_last")[c].alias(c) for c in list(order) + rest])


def first_and_last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], first_cols: Sequence[str], last_cols: Sequence[str]
) -> DataFrame:
    """Fields of the first and of the last row of each key in ``order``.

    Output columns: the key, ``first_<c>`` for ``first_cols`` and ``last_<c>``
    for ``last_cols``, and ``first_<o>``/``last_<o>`` for every order column.
    """
    first = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in first_cols])
    last = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in last_cols])
    agg = df.groupBy(*key).agg(F.min(first).alias("_first"), F.max(last).alias("_last"))
    return agg.select(
        *key,
        *[F.col("_first")[c].alias(f"first_{c}") for c in list(order) + [c for c in first_cols if c not in order]],
        *[F.col("_last")[c].alias(f"last_{c}") for c in list(order) + [c for c in last_cols if c not in order]],
    )


def merge_into(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str],
    on_update: dict[str, Column] | None = None,
    on_insert: dict[str, Column] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``.

    * key in both: ``update_cols`` from the batch, ``on_update`` expressions,
      every other column kept from the target;
    * batch only: the batch row, with ``on_insert`` expressions for columns the
      batch lacks;
    * target only: unchanged.

    The batch must already hold one row per key. Expressions may refer to
    target columns as ``t.<c>`` and batch columns as ``b.<c>``.
    """
    on_update = on_update or {}
    on_insert = on_insert or {}
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = batch.withColumn("_in_batch", F.lit(True)).alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in key]
    joined = t.join(b, cond, "full_outer")
    matched = F.col("t._in_target").isNotNull() & F.col("b._in_batch").isNotNull()
    batch_only = F.col("t._in_target").isNull()
    out = []
    for c in target.columns:
        if c in key:
            value = F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}"))
        else:
            if c in update_cols:
                when_matched = F.col(f"b.{c}")
            elif c in on_update:
                when_matched = on_update[c]
            else:
                when_matched = F.col(f"t.{c}")
            if c in batch.columns:
                when_new = F.col(f"b.{c}")
            else:
                when_new = on_insert.get(c, F.lit(None))
            value = F.when(matched, when_matched).when(batch_only, when_new).otherwise(F.col(f"t.{c}"))
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def merge_counts(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch size and how many batch keys insert or update."""
    hits = batch.select(*key).join(target.select(*key).withColumn("_hit", F.lit(1)), list(key), "left")
    return hits.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.col("_hit").isNull()).alias("inserted"),
        F.count_if(F.col("_hit").isNotNull()).alias("updated"),
    )


def insert_ignore(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert-if-absent: batch rows whose key is not stored; stored rows win."""
    new = batch.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new.select(*target.columns))
