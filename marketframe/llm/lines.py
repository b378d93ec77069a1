"""Removing lines that an earlier document already has, such as menus, notices and licence headers.

Every distinct line of the corpus is known by a 64-bit hash. An index of them is
split into shards. In a shard, a minimal perfect hash gives each line its place in
plain arrays: a fingerprint, the number of documents that have the line, and the
smallest of their keys. Documents send blocks of hashes to the shards and look them
up in these arrays; lines are never joined with each other.

A line that many documents have is settled where they are read: the first of a
batch asks for the line, and the others, which come after it, need not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm import perfect_hash
from marketframe.llm.corpus import stage

# Distinct lines in a shard, on average: a few megabytes of arrays.
SHARD_LINES = 100_000

WHITE_SPACE = b"\t\n\x0b\x0c\r "
MOST_DOCUMENTS = np.iinfo(np.uint32).max

ENTRIES = "line bigint, key bigint, documents bigint, settled boolean"
SHARD = "shard bigint, sizes array<int>, tables binary, fingerprints binary, documents binary, firsts binary"


def line_hash(line: bytes, least_chars: int) -> int | None:
    """Hash of a line without outer white space and in lower case (A-Z only), or None if it is too short to compare."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < least_chars or not line.isascii() and len(line.decode()) < least_chars:
        return None
    return xxhash.xxh64_intdigest(line)


def _entries(batches: Iterator[pa.RecordBatch], least_chars: int, least_documents: int) -> Iterator[pa.RecordBatch]:
    """One entry per document and distinct line. ``documents`` says for how many of the batch an entry stands.

    Where a batch alone has enough documents with a line, its first one stands for all and the others are settled.
    """
    for batch in batches:
        hashes, keys = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            own = {line_hash(line, least_chars) for line in text.split(b"\n")} - {None}
            hashes.append(np.fromiter(own, np.uint64, len(own)))
            keys.append(np.full(len(own), key, np.int64))
        lines, keys = np.concatenate([np.empty(0, np.uint64), *hashes]), np.concatenate([np.empty(0, np.int64), *keys])
        order = np.lexsort((keys, lines))
        lines, keys = lines[order], keys[order]
        new = np.ones(len(lines), bool)  # rows that repeat a key count once
        new[1:] = (lines[1:] != lines[:-1]) | (keys[1:] != keys[:-1])
        lines, keys = lines[new], keys[new]
        _, starts, which, counts = np.unique(lines, return_index=True, return_inverse=True, return_counts=True)
        enough = counts[which] >= least_documents
        settled = enough & (np.arange(len(lines)) > starts[which])
        stands_for = np.where(enough, counts[which], 1)
        columns = [pa.array(lines.view(np.int64)), pa.array(keys), pa.array(stands_for), pa.array(settled)]
        yield pa.RecordBatch.from_arrays(columns, ["line", "key", "documents", "settled"])


def _fingerprints(lines: np.ndarray) -> np.ndarray:
    return (lines * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)


def _index_shard(rows: pa.Table) -> pa.Table:
    """The perfect hash of a shard's lines, and the arrays it gives places in."""
    lines = rows["line"].to_numpy().view(np.uint64)
    sizes, tables = perfect_hash.build(lines)
    order = np.argsort(perfect_hash.numbers(lines, sizes, tables))
    documents = np.minimum(rows["documents"].to_numpy(), MOST_DOCUMENTS).astype(np.uint32)
    arrays = (_fingerprints(lines)[order], documents[order], rows["first"].to_numpy()[order])
    row = {"shard": rows["shard"][0].as_py(), "sizes": sizes, "tables": tables}
    row |= {name: array.tobytes() for name, array in zip(("fingerprints", "documents", "firsts"), arrays)}
    kinds = {"shard": pa.int64(), "sizes": pa.list_(pa.int32())}
    return pa.table({name: pa.array([value], kinds.get(name, pa.binary())) for name, value in row.items()})


def index_lines(entries: DataFrame) -> DataFrame:
    """One row per shard: the arrays over its distinct lines."""
    lines = entries.filter("not settled").groupBy("shard", "line")
    counted = lines.agg(F.sum("documents").alias("documents"), F.min("key").alias("first"))
    return counted.groupBy("shard").applyInArrow(_index_shard, SHARD)


def _look_up(entries: pa.Table, shard: pa.Table, least_documents: int) -> pa.Table:
    """The entries whose line enough documents have, a document with a smaller key among them."""
    lines, keys = entries["line"].to_numpy().view(np.uint64), entries["key"].to_numpy()
    arrays = shard.to_pylist()[0] if shard.num_rows else {"sizes": [], "tables": b"", "fingerprints": b"", "documents": b"", "firsts": b""}
    places = perfect_hash.numbers(lines, arrays["sizes"], arrays["tables"])
    known = np.flatnonzero(places >= 0)
    places = places[known]
    repeated = np.frombuffer(arrays["fingerprints"], np.uint32)[places] == _fingerprints(lines[known])
    repeated &= np.frombuffer(arrays["documents"], np.uint32)[places] >= least_documents
    repeated &= np.frombuffer(arrays["firsts"], np.int64)[places] < keys[known]
    found = known[repeated]
    return pa.table({"key": keys[found], "line": lines[found].view(np.int64)})


def _cutter(least_chars: int):
    @F.pandas_udf("n_lines bigint, n_dropped bigint, kept_text string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, hashes in zip(texts, repeated):
            lines = (text or "").split("\n")
            kept = lines
            if hashes is not None:
                dropped = {h % 2**64 for h in hashes.tolist()}
                kept = [line for line in lines if line_hash(line.encode(), least_chars) not in dropped]
            rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_text"])

    return cut


def remove_repeated_lines(
    docs: DataFrame, least_chars: int = 10, least_documents: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each text without the lines that ``least_documents`` documents have, except in the one with the smallest key.

    Lines end at ``\\n``. They are compared without outer white space and with A-Z in
    lower case, if at least ``least_chars`` characters are left. Returns one row per
    input row: key, n_lines, n_dropped and kept_text. A null text is one empty line. A
    document with a null key is left whole and removes nothing; rows that repeat a key
    don't affect each other, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    read = partial(_entries, least_chars=least_chars, least_documents=least_documents)
    entries = stage(docs.filter("key is not null and text is not null").mapInArrow(read, ENTRIES), "line-entries")
    shards = -(-entries.filter("not settled").count() // SHARD_LINES) or 1
    sharded = entries.withColumn("shard", F.pmod("line", F.lit(shards)))
    index = stage(index_lines(sharded), "line-index")

    look_up = partial(_look_up, least_documents=least_documents)
    asked = sharded.filter("not settled").select("shard", "line", "key")
    repeated = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(look_up, "key bigint, line bigint")
    repeated = repeated.unionByName(entries.filter("settled").select("key", "line"))
    repeated = stage(repeated.groupBy("key").agg(F.collect_set("line").alias("repeated")), "repeated-lines")
    cut = docs.join(repeated, "key", "left").select("key", _cutter(least_chars)("text", "repeated").alias("cut"))
    return cut.select(F.col("key").alias(key), "cut.*")
