"""Small relational helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    Each value becomes an uncorrelated scalar subquery, evaluated once and
    inlined into the plan: no join, and nothing whose size grows with the data.
    """
    for name in one_row.columns:
        df = df.withColumn(name, one_row.select(name).scalar())
    return df
