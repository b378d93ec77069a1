"""Importance resampling: drawing the documents that look most like a target text collection.

Texts are described by hashed n-grams. A bucket of n-grams has a gain, the log of
how much more frequent it is in the target than in the corpus, and a document's
weight is the mean gain of its n-grams. Adding Gumbel noise to the weights and
taking the highest draws documents without replacement, in proportion to them.

Within a batch of texts every distinct n-gram is interned once in an
open-addressed table, so its bucket is computed and its occurrences are counted
once; each occurrence keeps the number of its slot and fetches its gain by it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.corpus import stage

# Words are made of digits, letters and whatever is not ASCII; A-Z count as a-z, other bytes separate words.
WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else ord(" ") for c in range(128)) + bytes(range(128, 256))


def n_grams(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by spaces."""
    grams = list(words)
    for size in range(2, longest + 1):
        grams += map(b" ".join, zip(*(words[i:] for i in range(size))))
    return grams


def intern(grams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Enter n-grams into an open-addressed table of their 64-bit hashes.

    Returns the slot of every occurrence and, for every slot, the occurrence that
    took it (-1: free). An occurrence shares a slot only if its bytes are equal, not
    just its hash; else it moves on to the next slot.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
    size = 1 << (2 * len(grams)).bit_length()
    owner = np.full(size, -1, np.int64)
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(grams))
    while len(left):
        at = slots[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]
        holder = owner[at]
        same = hashes[holder] == hashes[left]
        same[same] = [grams[a] == grams[b] for a, b in zip(holder[same].tolist(), left[same].tolist())]
        left = left[~same]
        slots[left] = (slots[left] + 1) & (size - 1)
    return slots, owner


def _interned(texts: pa.Array, longest: int, buckets: int):
    """Words and n-grams per text; the slot of every n-gram; each slot's bucket and number of occurrences."""
    words = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
    words = [text.translate(WORD_BYTES).split() for text in words]
    grams = [n_grams(of_text, longest) for of_text in words]
    n_words, n_features = (np.fromiter(map(len, lists), np.int64, len(lists)) for lists in (words, grams))
    grams = [gram for of_text in grams for gram in of_text]
    slots, owner = intern(grams)
    taken = np.flatnonzero(owner >= 0)
    bucket = np.zeros(len(owner), np.int64)
    bucket[taken] = [crc32(grams[i]) % buckets for i in owner[taken].tolist()]
    return n_words, n_features, slots, bucket, np.bincount(slots, minlength=len(owner))


def _bucket_counts(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        _, _, _, bucket, counts = _interned(batch.column(0), longest, buckets)
        np.add.at(total, bucket, counts)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "number"])


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""
    counted = texts.select(text).mapInArrow(partial(_bucket_counts, longest=longest, buckets=buckets), "bucket bigint, number bigint")
    total = np.zeros(buckets, np.int64)
    # One row per bucket at most, whatever the number of texts.
    for row in counted.groupBy("bucket").agg(F.sum("number").alias("number")).collect():
        total[row["bucket"]] = row["number"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its smoothed share in the target over that in the corpus, floored."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = (target + 1.0) * in_corpus / ((corpus + 1.0) * in_target)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = batch.columns
        n_words, n_features, slots, bucket, _ = _interned(texts, longest, len(gains))
        before = np.r_[0, np.cumsum(gains[bucket][slots])]
        ends = np.cumsum(n_features)
        weights = (before[ends] - before[ends - n_features]) // np.maximum(n_features, 1)
        yield pa.RecordBatch.from_arrays(
            [keys, *map(pa.array, (n_words, n_features, weights))], ["key", "n_words", "n_features", "weight"]
        )


def with_ranks(scored: DataFrame, eligible: Column, number: int) -> DataFrame:
    """Number the ``number`` eligible rows with the highest scores from 1, ties by key; other rows get a null rank.

    Scores are whole thousandths of a logarithm, so there are at most some ten thousand
    different ones, and noise spreads the rows over them. Their counts say where each
    score's ranks begin, and only rows of one score are put in order together.
    """
    firsts, before = [], 0
    for row in scored.filter(eligible).groupBy("score").count().orderBy(F.desc("score")).collect():
        if before < number:
            firsts.append((row["score"], before))
        before += row["count"]
    unranked = F.lit(None).cast("bigint")
    if not firsts:
        return scored.withColumn("rank", unranked)
    high = eligible & (F.col("score") >= firsts[-1][0])
    ranks = F.broadcast(scored.sparkSession.createDataFrame(firsts, "score bigint, before bigint"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("key").asc_nulls_last()))
    ranked = scored.filter(high).join(ranks, "score").withColumn("rank", rank).drop("before")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= number, F.col("rank")))
    return scored.filter(~high).withColumn("rank", unranked).unionByName(ranked)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like ``target`` preferred.

    Returns one row per document: key, n_features, weight, score and rank, which is
    null for documents that are not drawn. A null text has no words and weight 0.
    The noise of a document depends on its key and ``seed`` only, so rows that repeat
    a key share it; each of them can be drawn. A null key counts as an empty one.
    """
    gains = bucket_gains(*(bucket_counts(table, text, longest, buckets) for table in (docs, target)))
    weigh = partial(_weigh, gains=gains, longest=longest)
    weighed = docs.select(F.col(key).cast("bigint").alias("key"), text).mapInArrow(
        weigh, "key bigint, n_words bigint, n_features bigint, weight bigint"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = stage(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")

    eligible = F.col("n_words") >= least_words
    number = scored.filter(eligible).count() * percent // 100
    return with_ranks(scored, eligible, number).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
