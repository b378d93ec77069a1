"""Writers for the stored tables.

Bars are partitioned by month and options by day, the way the time series are
chunked. Writes use dynamic partition overwrite, so a rerun replaces exactly
the partitions it produces and leaves the others untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import new_work_dir

PARTITION_COLUMN = "part"
# Spark's own format for CSV stops at milliseconds.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def partition_value(df: DataFrame, by: str, column: str) -> F.Column:
    if by == "month":
        return F.date_format(F.col(column), "yyyy-MM")
    if by == "day":
        return F.date_format(F.col(column), "yyyy-MM-dd")
    raise ValueError(f"unknown partitioning {by!r}")


def write_partitioned(
    df: DataFrame, location: str, by: str, column: str, sort_by: tuple[str, ...] = ()
) -> None:
    """Write ``df`` under ``location`` partitioned by month or day of ``column``.

    Rows are clustered by partition and sorted within files (ticker, then date),
    so readers get min/max skipping on both.
    """
    part = partition_value(df, by, column)
    # Range-partition on (partition, sort keys): a large month is spread over
    # many tasks, and each task writes files for only a few partitions.
    staged = df.withColumn(PARTITION_COLUMN, part).repartitionByRange(PARTITION_COLUMN, *sort_by)
    staged = staged.sortWithinPartitions(PARTITION_COLUMN, *sort_by)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(location)
    )


def read_partitioned(spark: SparkSession, location: str, ddl: str) -> DataFrame:
    """Read a partitioned table back with its declared columns."""
    df = spark.read.schema(f"{ddl}, {PARTITION_COLUMN} string").parquet(location)
    return df.drop(PARTITION_COLUMN)


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage of a long plan; a lost executor then recomputes from the
    written files instead of from the landed feeds.
    """
    location = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def export_csv(df: DataFrame, location: str) -> None:
    """CSV files with a header row."""
    df.write.mode("overwrite").options(header=True, timestampNTZFormat=MICROSECONDS).csv(location)


def read_csv(spark: SparkSession, location: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).option("header", True).csv(location)
