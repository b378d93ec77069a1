"""Typed scans of the landed tables.

Each landed table lives in ``<root>/<name>.parquet`` (a file or a folder of
files). Scans declare their schema, so Spark plans column pruning and filter
pushdown straight into the parquet reader without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.schemas import LANDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: each new parquet file is new input.

    A table stored as a folder is streamed from that folder; a table stored
    as a single file is streamed from its parent folder, filtered to its name.
    """
    reader = spark.readStream.schema(LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)

