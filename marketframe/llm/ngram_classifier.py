"""A text classifier with naive Bayes features and a linear support vector machine.

Each text is the set of its byte n-grams, hashed to a fixed number of features.
Every indicator is scaled by how much likelier the feature is in one class than
in the other (the log-count ratio of naive Bayes), and a linear model with hinge
loss is fitted on the scaled indicators by dual coordinate descent. The ratios
come from all labelled texts, counted where they lie; only the linear model is
fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NGRAM_BYTES = 4
FEATURE_BITS = 18
_READ_TOGETHER = 1 << 20


def features(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a whole text, in ascending order. A short text is padded with spaces."""
    data = np.frombuffer((text or "").encode().ljust(NGRAM_BYTES), np.uint8).astype(np.uint32)
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for at in range(0, len(data) - NGRAM_BYTES + 1, _READ_TOGETHER):
        part = data[at : at + _READ_TOGETHER + NGRAM_BYTES - 1]
        grams = np.zeros(len(part) - NGRAM_BYTES + 1, np.uint32)
        for i in range(NGRAM_BYTES):
            grams = grams << np.uint32(8) | part[i : i + len(grams)]
        seen[grams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class Model:
    """Weights per feature, and the logistic curve that turns margins into probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / np.sqrt(len(found)) + self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -500, 500))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, in how many texts of each class a feature occurs; feature -1 counts the texts."""
    counts = np.zeros((2, (1 << FEATURE_BITS) + 1), np.int64)
    for batch in batches:
        for text, label in zip(*(column.to_pylist() for column in batch.columns)):
            counts[label, features(text)] += 1
            counts[label, -1] += 1
    found = np.flatnonzero(counts.any(axis=0))
    names = np.where(found == 1 << FEATURE_BITS, -1, found)
    yield pa.RecordBatch.from_pydict({"feature": names, "negative": counts[0, found], "positive": counts[1, found]})


def log_count_ratios(labelled: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """log P(feature | 1) - log P(feature | 0) over all rows (text, label); the table has a fixed size."""
    counted = labelled.mapInArrow(_count, "feature bigint, negative bigint, positive bigint")
    sums = counted.groupBy("feature").agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive"))
    table = sums.toPandas().set_index("feature").reindex(range(-1, 1 << FEATURE_BITS), fill_value=0).to_numpy(float)
    share = (table[1:] + smoothing) / (table[0] + 2 * smoothing)
    return np.log(share[:, 1]) - np.log(share[:, 0])


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 10, seed: int = 0
) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L1-loss linear support vector machine.

    Row i holds ``scale[rows[i]]``, brought to the scale of a text of unit
    length, and a constant. Classes count equally, whatever their sizes.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    limits = cost * len(labels) / (2 * np.where(labels == 1, max((labels == 1).sum(), 1), max((labels == 0).sum(), 1)))
    values = [scale[row] / np.sqrt(len(row)) for row in rows]
    norms = np.array([value @ value + 1 for value in values])
    alphas, weights, bias = np.zeros(len(rows)), np.zeros(len(scale)), 0.0
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            alpha = min(max(alphas[i] - gradient / norms[i], 0.0), limits[i])
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alphas[i] = alpha
    return weights * scale, bias


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of P(label 1 | input), by Newton's method with step halving on smoothed targets."""
    positive, negative = (labels == 1).sum(), (labels == 0).sum()
    targets = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    centre, scale = (inputs.mean(), inputs.std() or 1.0) if len(inputs) else (0.0, 1.0)
    rows = np.column_stack([(inputs - centre) / scale, np.ones(len(inputs))])

    def loss(curve: np.ndarray) -> float:
        margins = rows @ curve
        return (np.logaddexp(0, margins) - targets * margins).sum() + ridge / 2 * curve @ curve

    curve = np.array([0.0, np.log((positive + 1) / (negative + 1))])
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-rows @ curve))
        slopes = rows.T @ (fitted - targets) + ridge * curve
        bend = rows.T @ (rows * (fitted * (1 - fitted))[:, None]) + ridge * np.eye(2)
        step = np.linalg.solve(bend, slopes)
        while loss(curve - step) > loss(curve) and np.abs(step).max() > 1e-9:
            step /= 2
        curve = curve - step
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0] / scale), float(curve[1] - curve[0] * centre / scale)


def sample_texts(labelled: DataFrame, rows: int) -> DataFrame:
    """Of the rows (text, label), those with the least hash of their text: hash, label, text.

    Copies of a text with the same label count as one row, so they cannot crowd out others.
    """
    hashed = labelled.select(F.xxhash64("text").alias("hash"), "label", "text")
    least = hashed.select("hash", "label").distinct().orderBy("hash", "label").limit(rows)
    return hashed.join(F.broadcast(least), ["hash", "label"]).groupBy("hash", "label").agg(F.first("text").alias("text"))


def train(labelled: DataFrame, sample_rows: int = 4_000, text: str = "text", label: str = "label") -> Model:
    """Learn from rows of (text, label 0 or 1); rows without a label are ignored.

    ``sample_rows`` bounds how many distinct texts the linear model is fitted on:
    those with the least hash. Four fifths fit the weights, the rest the curve
    from margins to probabilities. Without any rows every text scores 0.5.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    ratios = log_count_ratios(labelled)
    sample = sample_texts(labelled, sample_rows)

    found = sample.select("hash", "label", _found("text").alias("found")).toPandas().sort_values(["hash", "label"])
    rows = [np.frombuffer(row, "<i4") for row in found["found"]]
    labels = found["label"].to_numpy(int)
    held = np.arange(len(rows)) % 5 == 4
    weights, bias = fit_hinge([row for row, out in zip(rows, held) if not out], labels[~held], ratios)
    margins = np.array([Model(weights, bias, 1, 0).margin(row) for row in rows])
    slope, offset = fit_logistic(margins[held], labels[held]) if held.any() else (0.0, 0.0)
    return Model(weights.astype(np.float32), bias, slope, offset)


@F.pandas_udf(T.BinaryType())
def _found(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: features(text).astype("<i4").tobytes())


def scorer(spark, model: Model) -> Callable[[Column | str], Column]:
    """A column function from texts to P(label 1). The model, of fixed size, is sent to each executor once."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return score
