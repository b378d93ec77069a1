"""Toxic passages: the segments of a text whose words speak most for toxicity.

Tokens are whole words and their beginnings, so that inflected forms share what is
known of them. They get log-odds between toxic and clean texts, with a Dirichlet prior
from the whole corpus, so a token counts only as far as the labels prove it.
Every word without such a token costs a little. One linear scan then finds all maximal scoring
segments of a text. How high a segment scores by chance in a text of a given
length follows an extreme-value distribution; what a text's segments score
beyond that is its evidence, which a logistic curve turns into a probability.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.corpus import stage
from marketframe.llm.ngram_classifier import fit_logistic, sample_texts

# Size of the filter that spares counting most tokens that toxic texts lack; a full one only spares less.
FILTER_BITS = 25
# Each word has a token for its first so many bytes, a space after the word included, and a longer word one for all of it.
TOKEN_BYTES = (8, 7, 6)
# Whole words are hashed as polynomials in this factor, modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15
# What a word without evidence costs, and how many standard errors an estimate must be worth.
WORD_COST = 0.5
STANDARD_ERRORS = 3.0
# Weight of the prior: as if so many words of the corpus had been read in either class.
PRIOR_WORDS = 10_000.0

# White space, punctuation and symbols beyond ASCII separate words, too. Those beyond 16 bits, mostly emoji, are left
# out: with them in the set, searching for it takes a hundred times as long.
_KINDS = {c: unicodedata.category(chr(c)) for c in range(0x80, 0x10000)}
_SEPARATORS = re.compile("[%s]+" % "".join(re.escape(chr(c)) for c, kind in _KINDS.items() if kind[0] in "ZPS" or kind in ("Cc", "Cf")))
_APART = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256))


def hash_words(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of all bytes of the words in a text, wherever in it they stand; none starts at 0."""
    powers, inverses = (np.cumprod(np.full(len(letters), f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.cumsum(letters * powers)
    return (sums[starts + lengths - 1] - sums[starts - 1]) * inverses[starts]


def tokens(text: str | None) -> np.ndarray:
    """One column per word of a text and one row per length of token, the bytes packed into integers.

    The last row has hashes of whole words, where these are longer than the other tokens.

    Words are runs of letters and digits, A-Z as a-z. Some scripts have no spaces between
    words; in them, and in all others with three bytes or more a character, a word starts at
    every character. A token that equals the word's longer one is 0.
    """
    text = text or ""
    if not text.isascii():
        text = _SEPARATORS.sub(" ", text)
    raw = b" " + text.encode().lower().translate(_APART) + b" " * 8
    letters = np.frombuffer(raw, np.uint8)
    inside = letters != 0x20
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | (letters[1:] >= 0xE0))) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    lengths = ends[np.searchsorted(ends, starts, "right")] - starts
    ahead = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))[starts]
    found = np.zeros((len(TOKEN_BYTES) + 1, len(starts)), np.uint64)
    for row, size in enumerate(TOKEN_BYTES):
        own = np.minimum(lengths + 1, size).astype(np.uint64)
        found[row] = ahead & np.uint64(0xFFFFFFFFFFFFFFFF) >> np.uint64(8) * (np.uint64(8) - own)
        if row:
            found[row][lengths < size] = 0
    longer = np.flatnonzero((lengths >= TOKEN_BYTES[0]) & ~inside[starts - 1])
    found[-1, longer] = hash_words(letters, starts[longer], lengths[longer])
    return found


def locate(found: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Places of tokens in the sorted lexicon, or -1."""
    if not len(lexicon):
        return np.full(found.shape, -1)
    at = np.minimum(np.searchsorted(lexicon, found), len(lexicon) - 1)
    return np.where(lexicon[at] == found, at, -1)


def maximal_segments(places: list[int], weights: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in one linear scan.

    The words at ``places`` score ``weights`` (all positive), every other word
    ``-cost``. No segment returned can be extended or shortened for a higher
    score, and none overlap.
    """
    # Start, end, sum before, sum after, and the nearest earlier segment with a lower sum before.
    found: list[tuple[int, int, float, float, int]] = []
    total, next_place = 0.0, 0
    for place, weight in zip(places, weights):
        start, before = place, total - cost * (place - next_place)
        total, next_place = before + weight, place + 1
        left = len(found) - 1
        while True:
            while left >= 0 and found[left][2] >= before:
                left = found[left][4]
            if left < 0 or found[left][3] >= total:
                break
            start, _, before, _, further = found[left]
            del found[left:]
            left = further
        found.append((start, next_place, before, total, left))
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass(frozen=True)
class Model:
    """Tokens with proven log-odds (in order), and the calibration of scores."""

    lexicon: np.ndarray
    weights: np.ndarray
    decay: float = 1.0
    chance: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and the maximal segments (first word, end, score)."""
        found = locate(tokens(text), self.lexicon)
        weights = np.append(self.weights, 0.0)[found].max(axis=0, initial=0.0)
        places = np.flatnonzero(weights)
        return found.shape[1], maximal_segments(places.tolist(), weights[places].tolist(), WORD_COST)

    def evidence(self, scores: np.ndarray, length: int) -> np.ndarray:
        """What segments score beyond chance in a text of ``length`` words, in nats; at least 0."""
        return np.maximum(self.decay * scores - np.log(self.chance * max(length, 1)), 0)

    def significant(self, text: str | None) -> list[tuple[int, int, float]]:
        """The segments that chance does not explain, with their evidence."""
        length, segments = self.passages(text)
        nats = self.evidence(np.array([score for _, _, score in segments]), length).tolist()
        return [(start, end, n) for (start, end, _), n in zip(segments, nats) if n > 0]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.offset, -500, 500)))


def _slots(found: np.ndarray) -> np.ndarray:
    """The bit of the filter that stands for each token."""
    return found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each token, the word of the filter that holds its bit, and that bit."""
    for batch in batches:
        slots = _slots(batch.columns[0].to_numpy().view(np.uint64))
        bits = np.uint64(1) << (slots & np.uint64(63))
        yield pa.RecordBatch.from_pydict({"word": (slots >> np.uint64(6)).view(np.int64), "bits": bits.view(np.int64)})


def token_filter(known: DataFrame) -> np.ndarray:
    """Bits that are set for every ``token`` of a table, and by chance for some others."""
    marks = known.select("token").mapInArrow(_mark, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    words = np.zeros(1 << FILTER_BITS - 6, np.int64)
    words[marks["word"].to_numpy(np.int64)] = marks["bits"]
    return words.view(np.uint64)


def _count(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Per batch, how often each token (that passes the filter, if given) occurs; token 0 counts the words."""
    for batch in batches:
        total, parts = 0, []
        for text in map(tokens, batch.columns[0].to_pylist()):
            total += text.shape[1]
            parts.append(text[text > 0])
        found = np.concatenate(parts)
        if wanted is not None:
            slots = _slots(found)
            found = found[wanted[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) > 0]
        found, counts = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_pydict({"token": np.r_[found.view(np.int64), 0], "count": np.r_[counts, total]})


def count_tokens(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Occurrences of each token in a one-column table of texts."""
    counted = texts.mapInArrow(partial(_count, wanted=wanted), "token bigint, count bigint").filter("count > 0")
    return counted.groupBy("token").agg(F.sum("count").alias("count"))


def compare_tokens(toxic: DataFrame, clean: DataFrame, corpus: DataFrame) -> DataFrame:
    """How often every token of the toxic texts occurs in each table: token, toxic, clean, corpus."""
    counts = stage(count_tokens(toxic).withColumnRenamed("count", "toxic"), "toxic-tokens")
    wanted = token_filter(counts)
    for name, texts in (("clean", clean), ("corpus", corpus)):
        counts = counts.join(count_tokens(texts, wanted).withColumnRenamed("count", name), "token", "left")
    return stage(counts.fillna(0), "token-counts")


def log_odds(toxic: np.ndarray, clean: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log-odds of tokens between two classes with a corpus prior, less their standard errors.

    Each array holds the counts of the tokens, then the number of all words.
    Tokens that clean texts lack count as if met there once, since the standard
    error would grow without bound as the prior gets small.
    """
    prior = PRIOR_WORDS * (corpus[:-1] + 0.5) / (corpus[-1] + 1)
    a, b = toxic[:-1] + prior, np.maximum(clean[:-1] + prior, 1)
    odds = np.log(a / (toxic[-1] + PRIOR_WORDS - a)) - np.log(b / (clean[-1] + PRIOR_WORDS - b))
    return odds - STANDARD_ERRORS * np.sqrt(1 / a + 1 / b)


def score_decay(weights: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over clean words: how fast high scores get rare."""
    low, high = 0.0, 50.0
    for _ in range(100):
        middle = (low + high) / 2
        expected = shares @ np.exp(np.minimum(middle * weights, 700)) + (1 - shares.sum()) * np.exp(-middle * WORD_COST)
        low, high = (middle, high) if expected < 1 else (low, middle)
    return max(low, 1e-3)


def train(corpus: DataFrame, labelled: DataFrame, sample_rows: int = 20_000) -> Model:
    """Learn from ``labelled`` (text, label 0 or 1), with ``corpus`` (text) as the prior.

    All rows are counted, and every token of the toxic ones is weighed; the model
    holds those with proven log-odds. ``sample_rows`` bounds the distinct texts on
    which the calibration is fitted. Without toxic rows nothing is found toxic.
    """
    toxic, clean = (labelled.filter(F.col("label") == label).select("text") for label in (1, 0))
    counts = compare_tokens(toxic, clean, corpus.select("text"))
    totals = counts.filter("token = 0").select("toxic", "clean", "corpus").first() or (0, 0, 0)

    @F.pandas_udf("double")
    def weight(toxic: pd.Series, clean: pd.Series, corpus: pd.Series) -> pd.Series:
        return pd.Series(log_odds(*map(np.append, (toxic, clean, corpus), totals)) - WORD_COST)

    weighed = counts.filter("token <> 0").select("token", "clean", weight("toxic", "clean", "corpus").alias("weight"))
    proven = weighed.filter("weight > 0").toPandas()
    lexicon = proven["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(lexicon)
    weights = proven["weight"].to_numpy(float)[order]
    shares = (proven["clean"].to_numpy(float)[order] + 0.5) / (totals[1] + 1)
    model = Model(lexicon[order], weights, score_decay(weights, shares))

    scored = sample_texts(labelled, sample_rows).select("hash", "label", _segment_scores(model)("text").alias("found"))
    sample = scored.orderBy("hash", "label").select("found.length", "found.scores", "label").toPandas()
    return calibrate(model, sample["length"].to_numpy(), list(sample["scores"]), sample["label"].to_numpy(int))


def calibrate(model: Model, lengths: np.ndarray, scores: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit how often clean texts reach a score, and the curve from evidence to probability."""
    best = np.array([max(found, default=0.0) for found in scores])
    clean = labels == 0
    # length * exp(-decay * best score) is exponentially distributed in clean texts; this is its rate.
    spread = (np.maximum(lengths, 1) * np.exp(-model.decay * best))[clean].sum()
    model = replace(model, chance=float(clean.sum() / spread) if clean.any() else 1.0)
    evidence = np.array([model.evidence(np.array(found), length).sum() for found, length in zip(scores, lengths)])
    slope, offset = fit_logistic(np.log1p(evidence), labels)
    return replace(model, slope=slope, offset=offset)


def _segment_scores(model: Model):
    @F.pandas_udf("length int, scores array<double>")
    def scores(texts: pd.Series) -> pd.DataFrame:
        found = [model.passages(text) for text in texts]
        return pd.DataFrame({"length": [n for n, _ in found], "scores": [[s for _, _, s in segments] for _, segments in found]})

    return scores


def scored_texts(model: Model):
    """A column function from texts to their probability of being toxic and their significant passages."""

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, evidence: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [model.significant(text) for text in texts]
        evidence = np.array([sum(nats for _, _, nats in passages) for passages in found], float)
        named = [[{"start": s, "end": e, "evidence": float(n)} for s, e, n in passages] for passages in found]
        return pd.DataFrame({"score": model.probability(evidence), "passages": named})

    return score
