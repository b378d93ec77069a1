"""Removing passages that an earlier document already has.

Whether a window of words occurs elsewhere is found level by level. Only
windows that repeat at one length are extended to twice that length, until the
length asked for is reached or none repeats. So unique text, which is most of a
corpus, drops out at the first and cheapest level. The levels before the last need
not look at every short window either: of those inside a full window, the one with
the least hash stands for all, and equal full windows choose the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.corpus import stage


# Shorter windows than this repeat in almost any text, so comparing them would rule out little.
SHORTEST = 5


def levels(length: int, shortest: int = SHORTEST) -> list[int]:
    """The window lengths to compare, each at most twice the one before, up to ``length``."""
    sizes = [length]
    while (half := (sizes[0] + 1) // 2) >= shortest:
        sizes.insert(0, half)
    return sizes


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def extend(hashes: np.ndarray, by: int) -> np.ndarray:
    """Hashes of the windows that join each window with the one ``by`` words further on."""
    left, right = hashes[:-by], hashes[by:]
    joined = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ right >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return joined ^ joined >> np.uint64(32)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words, by their first word, from the hashes of the words."""
    size = 1
    while size < length:
        step = min(size, length - size)
        hashes, size = extend(hashes, step) if len(hashes) > step else hashes[:0], size + step
    return hashes


def chosen(seeds: np.ndarray, among: int) -> np.ndarray:
    """For each run of ``among`` neighbouring short windows, the place of the one with the least hash."""
    if len(seeds) < among:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(seeds, among)
    return runs.argmin(axis=1) + np.arange(len(runs))


def known_earlier(windows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which entries have a window that one with a smaller key has, too."""
    order = np.lexsort((keys, windows))
    windows, sorted_keys = windows[order], keys[order]
    starts = np.r_[True, windows[1:] != windows[:-1]][: len(order)]
    least = sorted_keys[np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))]
    known = np.empty(len(order), bool)
    known[order] = sorted_keys > least
    return known


def _entries(windows: np.ndarray, keys: np.ndarray, settled: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """Entries for comparison across the corpus. Those that are ``settled`` name their key again, as ``apart``."""
    columns = {"window": windows, "key": keys, **more}
    table = {name: pa.array(values.astype(np.int64, copy=False)) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({**table, "apart": pa.array(keys.astype(np.int64), mask=~settled)})


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *parts])


def full_windows(hashes: np.ndarray, size: int, length: int, repeated: np.ndarray | None) -> np.ndarray:
    """Starts of the windows of ``length`` words whose stand-in of ``size`` words is among the ``repeated``.

    These are numbered among the text's own stand-ins in order of their hashes. None
    stands for no earlier level: then all windows are returned.
    """
    if repeated is None:
        return np.arange(max(len(hashes) - length + 1, 0))
    seeds = window_hashes(hashes, size)
    numbers = np.unique(seeds[chosen(seeds, length - size + 1)], return_inverse=True)[1]
    return np.flatnonzero(np.isin(numbers, repeated))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[int] | None]]:
    """Key, hashes of the words, and what repeated at the level before, if there was one."""
    for key, text, *repeated in zip(*(column.to_pylist() for column in batch.columns)):
        yield key, word_hashes(text.encode().split()), repeated[0] if repeated else None


def _seeds(batches: Iterator[pa.RecordBatch], size: int, before: int, length: int) -> Iterator[pa.RecordBatch]:
    """The windows of ``size`` words that stand for each document's remaining full windows.

    Those that repeat within a batch are settled there, and only the first of them
    goes on to be compared with other batches. ``place`` is a window's number among
    the document's own in order of their hashes.
    """
    for batch in batches:
        found, keys, places = [], [], []
        for key, hashes, repeated in _texts(batch):
            seeds = window_hashes(hashes, size)
            own, numbers = np.unique(seeds[chosen(seeds, length - size + 1)], return_inverse=True)
            left = np.unique(numbers[full_windows(hashes, before, length, repeated)])
            found.append(own[left].view(np.int64))
            keys.append(np.full(len(left), key))
            places.append(left)
        windows, keys, places = _joined(found), _joined(keys), _joined(places)
        later = known_earlier(windows, keys)
        repeated = np.isin(windows, windows[later])
        yield _entries(windows[~later], keys[~later], np.zeros((~later).sum(), bool), place=places[~later])
        yield _entries(windows[repeated], keys[repeated], np.ones(repeated.sum(), bool), place=places[repeated])


def _windows(batches: Iterator[pa.RecordBatch], before: int, length: int) -> Iterator[pa.RecordBatch]:
    """The remaining full windows, ``place`` being their start; settled if an earlier document of the batch has them."""
    for batch in batches:
        found, keys, starts = [], [], []
        for key, hashes, repeated in _texts(batch):
            at = full_windows(hashes, before, length, repeated)
            found.append(window_hashes(hashes, length)[at].view(np.int64))
            keys.append(np.full(len(at), key))
            starts.append(at)
        windows, keys = _joined(found), _joined(keys)
        yield _entries(windows, keys, known_earlier(windows, keys), place=_joined(starts))


def without(text: str, starts: np.ndarray, length: int) -> tuple[int, int, str]:
    """The number of words, how many of them lie under windows from ``starts``, and the text without these."""
    words = text.encode().split()
    if not len(starts):
        return len(words), 0, text
    edges = np.zeros(len(words) + length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    kept = np.cumsum(edges)[: len(words)] == 0
    left = b" ".join(word for word, keep in zip(words, kept.tolist()) if keep)
    return len(words), len(words) - int(kept.sum()), left.decode()


def _cutter(length: int):
    @F.pandas_udf("n_words bigint, n_removed bigint, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [without(t or "", np.array([] if s is None else s, np.int64), length) for t, s in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return cut


def remove_repeated(
    docs: DataFrame, length: int = 13, key: str = "doc_id", text: str = "text", carried: Column | None = None
) -> DataFrame:
    """Each text without the passages of ``length`` words or more that a document with a smaller key has.

    Every word is removed that lies in a window of ``length`` words found in such
    a document; windows are compared by 64-bit hash, on the texts as they came in.
    Returns one row per input row: key, n_words, n_removed, kept_text and whatever
    ``carried`` takes along from the row. Where words were removed, the others are
    joined by single spaces; other texts stay as they were, a null text empty. A
    document with a null key is left whole and removes nothing; rows that repeat a
    key do not affect each other.
    """
    carried = F.lit(None).cast("string") if carried is None else carried
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), carried.alias("carried"))
    compared = docs.select("key", "text").filter("key is not null and text is not null")

    # Settled entries are spread by their key, so a window that very many documents have fills no task.
    everywhere = Window.partitionBy("window", "apart")
    candidates, before = compared, 0
    for size in levels(length):
        if size < length:
            search, repeats = partial(_seeds, size=size, before=before, length=length), F.col("first") < F.col("last")
        else:
            search, repeats = partial(_windows, before=before, length=length), F.col("first") < F.col("key")
        entries = candidates.mapInArrow(search, "window bigint, key bigint, place bigint, apart bigint")
        entries = entries.withColumn("first", F.min("key").over(everywhere)).withColumn("last", F.max("key").over(everywhere))
        found = entries.filter(F.col("apart").isNotNull() | repeats).groupBy("key")
        found = stage(found.agg(F.collect_set(F.col("place").cast("int")).alias("places")), f"repeated-{size}-words")
        if found.isEmpty():
            break
        candidates, before = compared.join(found, "key"), size

    starts = found.withColumnRenamed("places", "starts")
    cut = docs.join(starts, "key", "left").select("key", "carried", _cutter(length)("text", "starts").alias("cut"))
    return cut.select(F.col("key").alias(key), "cut.*", "carried")
