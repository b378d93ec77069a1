"""k-means over whole-number vectors, with distances looked up by dictionary code.

Vectors are encoded once: a chunk of them becomes, for every two dimensions, a
dictionary of the distinct pairs found there and one code per vector. Each round
computes the distance of every dictionary entry to every centroid once, and a
vector's distance is the sum of its codes' entries. That is exact, and far less
work than a distance per vector wherever pairs repeat.

Chunks are rows of a table: rounds read them in parallel and exchange only sums
per cluster. All numbers are 64-bit integers, so results do not depend on how
rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.corpus import stage

# Vectors encoded together at most; codes have 16 bits.
CHUNK = 65_536
# With components up to this size, squared distances over 64 dimensions fit in a 64-bit integer.
LARGEST = 2**27

ENCODED = "keys array<bigint>, sizes array<int>, pairs binary, codes binary"


def whole_numbers(
    vectors: DataFrame, dimensions: int = 64, scale: int = 64, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Key and components, as ``floor(scale * x)``, of the vectors that can be clustered.

    Left out are vectors that are null or of another length, and those with a null
    or NaN component or one beyond ``LARGEST``, infinity included, whose squared
    distances would not fit in a long.
    """

    def scaled(x):
        return x.cast("double") * scale

    fits = F.forall(vector, lambda x: F.coalesce(F.abs(scaled(x)) <= LARGEST, F.lit(False)))
    numbers = F.transform(vector, lambda x: F.floor(scaled(x)).cast("bigint"))
    kept = vectors.filter((F.size(vector) == dimensions) & fits)
    return kept.select(F.col(key).cast("bigint").alias("key"), numbers.alias("components"))


def first_centroids(numbers: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the least SHA-256 together with ``seed``; fewer if there are fewer vectors."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    rows = numbers.orderBy(F.sha2(text.cast("binary"), 256), "components").limit(clusters).collect()
    return np.array([row["components"] for row in rows], np.int64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk of vectors, with a dictionary of pairs for every two dimensions."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            keys, components = batch.slice(start, CHUNK).columns
            numbers = components.flatten().to_numpy(zero_copy_only=False).reshape(len(keys), -1)
            numbers = np.pad(numbers, ((0, 0), (0, numbers.shape[1] % 2)))
            packed = (numbers[:, ::2] << 32) + numbers[:, 1::2] + LARGEST
            found = [np.unique(column, return_inverse=True) for column in packed.T]
            yield pa.RecordBatch.from_pydict(
                {
                    "keys": pa.array([keys.to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                    "pairs": pa.array([np.concatenate([values for values, _ in found]).tobytes()]),
                    "codes": pa.array([np.stack([codes for _, codes in found]).astype(np.uint16).tobytes()]),
                }
            )


def _blocks(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every two dimensions, the distinct pairs and each vector's code among them."""
    packed = np.frombuffer(row["pairs"], np.int64)
    pairs = np.stack([packed >> 32, (packed & 0xFFFFFFFF) - LARGEST], axis=1)
    codes = np.frombuffer(row["codes"], np.uint16).reshape(len(row["sizes"]), -1)
    return zip(np.split(pairs, np.cumsum(row["sizes"])[:-1]), codes)


def nearest(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    centroids = np.pad(centroids, ((0, 0), (0, centroids.shape[1] % 2)))
    total = np.zeros((len(row["keys"]), len(centroids)), np.int64)
    for block, (pairs, codes) in enumerate(_blocks(row)):
        apart = pairs[:, None, :] - centroids[None, :, 2 * block : 2 * block + 2]
        total += (apart * apart).sum(axis=2)[codes]
    clusters = total.argmin(axis=1)
    return clusters, total[np.arange(len(total)), clusters]


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of each cluster's vectors, from how often each code occurs in it."""
    counts = np.zeros(len(centroids), np.int64)
    sums = np.zeros((len(centroids), centroids.shape[1] + centroids.shape[1] % 2), np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            clusters, _ = nearest(row, centroids)
            counts += np.bincount(clusters, minlength=len(centroids))
            for block, (pairs, codes) in enumerate(_blocks(row)):
                occurs = np.bincount(clusters * len(pairs) + codes, minlength=len(centroids) * len(pairs))
                sums[:, 2 * block : 2 * block + 2] += occurs.reshape(len(centroids), -1) @ pairs
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict(
        {
            "cluster": pa.array(held.astype(np.int32)),
            "number": pa.array(counts[held]),
            "sums": pa.array(sums[held, : centroids.shape[1]].tolist(), pa.list_(pa.int64())),
        }
    )


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            clusters, distances = nearest(row, centroids)
            keys = pa.array(row["keys"], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, pa.array(clusters.astype(np.int32)), pa.array(distances)], ["key", "cluster", "distance"])


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of their vectors, or as before where they have none."""
    sums = encoded.mapInArrow(partial(_sums, centroids=centroids), "cluster int, number bigint, sums array<bigint>")
    of_dimension = [F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    # One row per cluster, whatever the number of vectors.
    for row in sums.groupBy("cluster").agg(F.sum("number").alias("number"), F.array(*of_dimension).alias("sums")).collect():
        moved[row["cluster"]] = np.array(row["sums"], np.int64) // row["number"]
    return moved


def cluster(numbers: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, key: str = "vec_id") -> DataFrame:
    """k-means over the rows of :func:`whole_numbers`.

    Returns one row per vector: key, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all) and
    centroid_sha256 (of the final centroid's components, in decimal, joined by
    commas). Rows that repeat a key count each; a null key is kept. With fewer
    vectors than ``clusters`` there are as many clusters as vectors; an empty
    table gives an empty result.
    """
    spark = numbers.sparkSession
    centroids = first_centroids(numbers, clusters, seed)
    if not len(centroids):
        found = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], f"{key} bigint, {found}")
    encoded = stage(numbers.mapInArrow(_encode, ENCODED), "encoded-vectors")
    for _ in range(rounds):
        centroids = _moved(encoded, centroids)
    assign = partial(_assign, centroids=centroids)
    assigned = stage(encoded.mapInArrow(assign, "key bigint, cluster int, distance bigint"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = spark.createDataFrame([(c, total, digests[c]) for c, total in inertia.items()], "cluster int, cluster_inertia bigint, centroid_sha256 string")
    # One row per cluster.
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("key").alias(key),
        "cluster",
        "distance",
        "cluster_inertia",
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        "centroid_sha256",
    )
