"""From a table of documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before it left, and
the folder of tables. All but the last return documents again. ``run`` writes
every stage's result as Parquet to the shared checkpoint folder and reads it
back, so a lost executor repeats part of one stage at most.

Documents with a null ``doc_id`` or text pass through like others (a null text
is empty), a row that landed several times is packed once, columns beyond those of
``documents`` are carried along, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import jobs, passages, simhash
from marketframe.llm.corpus import keep_documents, read_table, stage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = jobs.judge_quality(docs, read_table(spark, sf_dir, "labels"))
    return keep_documents(docs, verdicts.filter("kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row of it if it landed several times."""
    kept = jobs.deduplicate_documents(docs).filter("kept").select(F.col("doc_id").alias("_id"), "text_sha256")
    rows = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    same = rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_digest"] == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return keep_documents(docs, groups.filter("doc_id <=> component_id"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` is counted anew."""
    rest = F.struct(*[F.col(c) for c in docs.columns if c not in ("text", "n_chars")])
    cut = passages.remove_repeated(docs, length=13, carried=rest)
    whole = cut.select("carried.*", F.col("kept_text").alias("text"), F.length("kept_text").cast("bigint").alias("n_chars"))
    return whole.select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents and their places in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact deduplication", distinct_texts),
    ("near-duplicates", distinct_contents),
    ("repeated passages", without_repeats),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
