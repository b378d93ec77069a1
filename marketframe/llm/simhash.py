"""Near-duplicates by SimHash, found through an index of fingerprint bytes.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most as
many of their eight bytes, so they share at least ``8 - max_bits`` bytes in
place. The index lists every fingerprint under each combination of that many
byte positions and their values. Where two meet, the bytes they share are
tallied, pairs below the guaranteed minimum are left out, and the rest are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.corpus import stage

# So many fingerprints of one index entry are compared pair by pair; beyond it they are linked through midpoints.
COMPARED_TOGETHER = 256
_HASHED_TOGETHER = 1 << 16


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z count as a-z; words are runs without ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words, like null, gives 0.
    Each bit is set if it is set in over half of the shingles' XXH64 (seed 42).
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHED_TOGETHER):
        octets = hashes[at : at + _HASHED_TOGETHER].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """SimHash of a text column, see :func:`simhash`."""

    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(partial(simhash, shingle_words=shingle_words)).astype("int64")

    return compute(text)


def _byte_masks(positions: tuple[int, ...]) -> int:
    """All bits of the bytes at ``positions``, as a signed 64-bit integer."""
    return int.from_bytes(bytes(255 if i in positions else 0 for i in range(8)), "little", signed=True)


def _compare(entries: Iterator[pa.RecordBatch], max_bits: int, together: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that stand under the same index entry.

    ``entries`` come sorted by entry (a combination of byte positions and the
    values there). Each is compared with the ``together`` before it, and a pair
    that meets under several combinations counts under the first. Pairs that the
    links returned so far connect already are left out, so a group of n costs n - 1
    links. Fingerprints with more neighbours are returned as links to themselves.
    """
    joined = Forest()
    shared = list(combinations(range(8), 8 - max_bits))
    masks = np.array([_byte_masks(c) for c in shared])
    # By the set of equal bytes (as bits): how many there are, and the first combination they contain.
    tally = np.array([equal.bit_count() for equal in range(256)])
    first = np.array([next((n for n, c in enumerate(shared) if all(equal >> i & 1 for i in c)), -1) for equal in range(256)])
    held = np.empty((2, 0), np.int64)
    for batch in entries:
        combination, prints = np.hstack([held, np.vstack(batch.columns)])
        values = prints & masks[combination]
        right = np.arange(held.shape[1], len(prints))
        for apart in range(1, together + 1):
            right = right[right >= apart]
            left = right - apart
            met = (combination[left] == combination[right]) & (values[left] == values[right])
            left, right = left[met], right[met]
            if not len(right):
                break
            differing = prints[left] ^ prints[right]
            equal = np.packbits(differing.view(np.uint8).reshape(-1, 8) == 0, axis=1, bitorder="little").ravel()
            near = (tally[equal] >= 8 - max_bits) & (first[equal] == combination[left])
            near &= np.bitwise_count(differing.view(np.uint64)) <= max_bits
            yield _links(*joined.link(prints[left[near]].tolist(), prints[right[near]].tolist()))
        else:
            yield _links(prints[left], prints[left])
            yield _links(prints[right], prints[right])
        held = np.vstack([combination[-together:], prints[-together:]])


class Forest:
    """Remembers what is connected."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, node: int) -> int:
        above = self.above
        while (up := above.get(node, node)) != node:
            above[node] = above.get(up, up)
            node = up
        return node

    def link(self, a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
        """Add links between a and b; returns those that connect what was apart."""
        new = []
        for pair in zip(a, b):
            first, second = map(self.root, pair)
            if first != second:
                self.above[first] = second
                new.append(pair)
        return [pair[0] for pair in new], [pair[1] for pair in new]


def _links(a: np.ndarray | list[int], b: np.ndarray | list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def link(prints: DataFrame, max_bits: int = 4, together: int = COMPARED_TOGETHER) -> DataFrame:
    """Links a, b that connect all distinct fingerprints ``print`` within ``max_bits`` bits of each other.

    In crowded index entries not every pair is listed. There, fingerprints are
    linked through the points halfway between them: two differ in at most
    ``max_bits`` bits exactly if some value lies within half as many of both. At
    most as many fingerprints as such a ball has points can meet in one value.
    """
    masks = [_byte_masks(c) for c in combinations(range(8), 8 - max_bits)]
    entries = prints.select(F.posexplode(F.array(*map(F.lit, masks))).alias("combination", "mask"), "print")
    value = F.col("print").bitwiseAND(F.col("mask"))
    entries = entries.repartition("combination", value).sortWithinPartitions("combination", value)
    entries = entries.select(F.col("combination").cast("bigint"), "print")
    found = stage(entries.mapInArrow(partial(_compare, max_bits=max_bits, together=together), "a bigint, b bigint"), "near-prints")

    flips = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    flips = [flip - (1 << 64) if flip >> 63 else flip for flip in flips]
    crowded = found.filter("a = b").select("a").distinct()
    points = crowded.select("a", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    around = points.groupBy(F.col("a").bitwiseXOR(F.col("flip"))).agg(F.collect_set("a").alias("near"))
    around = around.filter(F.size("near") > 1).select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    return found.union(around).filter("a <> b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: key, fingerprint (16 hex digits) and
    component_id, the smallest key of its group. Null and empty texts have
    fingerprint zero and are linked like any other. Null keys never name a group;
    rows that repeat a key get the same values.
    """
    prints = stage(docs.select(F.col(key).alias("key"), fingerprint(text, shingle_words).alias("print")), "prints")
    distinct = stage(prints.groupBy("print").agg(F.min("key").alias("least")), "distinct-prints")
    components = connected_components(link(distinct, max_bits))
    grouped = distinct.join(components, distinct["print"] == components["node"], "left")
    grouped = stage(grouped.select("print", "least", F.coalesce("component", "print").alias("component")), "print-groups")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stage(grouped.join(least, "component").select("print", "component_id"), "print-names")
    return prints.join(named, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
