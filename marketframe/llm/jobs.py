"""Corpus jobs over a folder of tables: each reads whole tables and returns one DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (
    bpe,
    clustering,
    exact,
    extraction,
    lines,
    ngram_classifier,
    packing,
    passages,
    quality_rules,
    resampling,
    simhash,
    toxicity,
    urls,
)
from marketframe.llm.corpus import read_table, stage
from marketframe.session import new_work_dir

# Verdict, host with its subdomains, and start of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def tokenizer_definition(path: str | None = None) -> str:
    """The byte-level BPE vocabulary at ``path``, by default the 50k one in ``TOKENIZER_DIR``."""
    return bpe.read_definition(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    definition = tokenizer_definition(tokenizer)
    ids = read_table(spark, root, "documents").select("doc_id", bpe.encoder(definition)("text").alias("ids"))
    return ids.select(
        "doc_id",
        bpe.token_count("ids").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoder(definition)("ids").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_documents(
    spark: SparkSession, root: str, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Every document's token pieces with their place in the packed training sequences."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer, capacity, end_id)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode texts, end each document with ``end_id``, and pack the pieces into sequences."""
    encode = bpe.encoder(tokenizer_definition(tokenizer))
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    encoded = docs.select("doc_id", F.concat(encode("text"), end).alias("ids"))
    return packing.pack(packing.cut_pieces(encoded, "ids", capacity), capacity)


def distinct_documents(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Which document stays of each group of equal texts, checked against and added to a digest index.

    ``index`` names the persistent table; without one, this run starts an index of its own.
    """
    return deduplicate_documents(read_table(spark, root, "documents"), index)


def deduplicate_documents(docs: DataFrame, index: str | None = None) -> DataFrame:
    """Verdicts of :func:`exact.deduplicate`; without a persistent index, one of this run's own is used and dropped."""
    if index is not None:
        return exact.deduplicate(docs, index)
    spark, own = docs.sparkSession, f"text_digests_{uuid.uuid4().hex}"
    exact.create_index(spark, own, new_work_dir(spark, "digest-index"))
    verdicts = exact.deduplicate(docs, own)
    spark.sql(f"DROP TABLE {own}")  # only its name: the verdicts are written out already
    return verdicts


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, whether it fails a base rule, and whether it is kept."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdicts of the quality rules, with cutoffs proven on the documents labelled good."""
    measured = stage(quality_rules.measure(docs), "quality-counts")
    cutoffs = quality_rules.choose_cutoffs(measured, labels.filter("quality = 1"))
    return quality_rules.judge(measured, cutoffs).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that an earlier document has are removed."""
    cut = passages.remove_repeated(read_table(spark, root, "documents"), length=13)
    spaced = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(spaced.cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once lines that an earlier document has are removed."""
    cut = lines.remove_repeated_lines(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the tenth drawn by it."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The k-means cluster of every embedding, with distances and a digest of its centroid."""
    return clustering.cluster(clustering.whole_numbers(read_table(spark, root, "embeddings")))


def held_out() -> F.Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Texts and labels of all labelled documents that are not held out."""
    known = labels.select("doc_id", F.col(label).alias("label")).filter("label in (0, 1)")
    texts = docs.select("doc_id", "text").filter(~held_out())
    # Merged at every size: a table of labels that still fits in memory would not stay so.
    return stage(texts.join(known.hint("merge"), "doc_id").select("text", "label"), "training")


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """How likely every document is of good quality."""
    docs = read_table(spark, root, "documents")
    model = ngram_classifier.train(training_texts(docs, read_table(spark, root, "labels"), "quality"))
    score = ngram_classifier.scorer(spark, model)("text")
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """How likely every document is toxic, with the passages that speak for it."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, training_texts(docs, read_table(spark, root, "labels"), "toxic"))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity.scored_texts(model)("text").alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.passages"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which listed rule."""
    return urls.judge(read_table(spark, root, "pages"), URL_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", extraction.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))
