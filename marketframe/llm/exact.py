"""Exact deduplication against a persistent index of text digests.

The index is a table of (digest, keep_id), bucketed and sorted by digest. New
documents are first reduced to one row per digest; a sort-merge anti-join finds
the digests that the index lacks, and those are appended. The index is not
shuffled for it. Each bucket has a sorted file per batch that added to it, so it is
sorted as a whole when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.corpus import stage


def create_index(spark: SparkSession, table: str, location: str | None = None, buckets: int | None = None) -> None:
    """Create the digest index unless it exists. By default it has one bucket per shuffle partition."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    where = f"LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {where}"
    )


def deduplicate(docs: DataFrame, index: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Verdicts for new documents, whose digests are added to the table ``index``.

    Returns one row per input row: key, keep_id, group_size (equal texts among
    these documents), kept and text_sha256. Texts are equal when all their bytes
    are; a null text counts as empty. A text that the index knows keeps the
    document it has there; of new equal texts the largest key stays. A null key
    stays only if no equal text has a key. Rows that repeat a key and text share
    their verdict. Running the same documents again changes nothing.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    digests = stage(docs.select(F.col(key).alias("key"), digest.alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stage(groups, "digest-groups")

    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "keep_id").write.insertInto(index)

    # Written out before the last join, so that a digest with very many copies can be split there.
    settled = stage(groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest"), "digest-verdicts")
    return digests.join(settled, "digest").select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
