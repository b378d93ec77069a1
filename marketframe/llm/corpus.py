"""Reading corpus tables, staging results, and carrying verdicts back to whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sinks.files import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Texts differ in length by orders of magnitude, so batches handed to Python are bounded by bytes.
ARROW_BATCH_BYTES = "8m"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one corpus table; its schema comes from the files, cast to the types the operators use."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    fields = [part.split() for part in SCHEMAS[name].split(", ")]
    return table.withColumns({column: F.col(column).cast(kind) for column, kind in fields})


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Its shuffle files are removed as soon as it is written. By default they would
    stay until the driver's JVM collects its garbage, which may be after the disks are full.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return materialize(df.sparkSession, df, purpose)
    finally:
        conf.set(FREE_SHUFFLES, before)


def keep_documents(docs: DataFrame, kept: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept``; a null key matches a null key."""
    wanted = kept.select(F.col(key).alias("_kept"))
    return docs.join(wanted, docs[key].eqNullSafe(wanted["_kept"]), "left_semi")
