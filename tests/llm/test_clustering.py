import math
import random
from hashlib import sha256

from marketframe.llm import clustering, jobs

FIELDS = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def plain_clusters(vectors, clusters=16, rounds=3, seed=1):
    """k-means over (key, components) in plain Python."""
    order = sorted(vectors, key=lambda v: (sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [list(v[1]) for v in order[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in vectors:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(column) // len(held) for column in zip(*held)] if held else old for held, old in zip(members, centroids)]
    assigned = [(key, *nearest(vector)) for key, vector in vectors]
    inertia = [sum(d for _, d, c in assigned if c == i) for i in range(len(centroids))]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((key, c, d, inertia[c], sum(inertia), digests[c]) for key, d, c in assigned)


def rows_of(result):
    return sorted((r["vec_id"], *(r[f] for f in FIELDS)) for r in result.collect())


def test_clusters_equal_a_plain_computation(spark):
    random.seed(2)
    vectors = [(i, [random.gauss(i % 5, 1) for _ in range(5)]) for i in range(300)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(200)]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").repartition(3)
    numbers = clustering.whole_numbers(table, dimensions=5, scale=8)
    expected = plain_clusters([(k, [math.floor(8 * x) for x in v]) for k, v in vectors], clusters=12, rounds=4, seed=9)
    assert rows_of(clustering.cluster(numbers, clusters=12, rounds=4, seed=9)) == expected


def test_vectors_that_cannot_be_clustered_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0], [1.0, None], [nan, 1.0], [-inf, 1.0], [1.0, 1e300], [1.0, 2.0, 3.0]]
    good = [(50, [0.5, -0.5]), (51, [0.5, -0.5]), (51, [0.5, -0.5]), (52, [-2.0**20, 3.0])]
    table = spark.createDataFrame([*enumerate(odd), *good], "vec_id bigint, embedding array<double>")
    numbers = clustering.whole_numbers(table.selectExpr("*", "1 as cluster", "2 as key", "3 as distance"), dimensions=2)
    assert sorted(r["key"] for r in numbers.collect()) == [50, 51, 51, 52]
    expected = plain_clusters([(k, [math.floor(64 * x) for x in v]) for k, v in good])
    assert rows_of(clustering.cluster(numbers)) == expected
    assert clustering.cluster(numbers.limit(0)).count() == 0


def test_clusters_of_a_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    fit = [r for r in rows if r["embedding"] and len(r["embedding"]) == 64 and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    expected = plain_clusters([(r["vec_id"], [math.floor(64 * x) for x in r["embedding"]]) for r in fit])
    assert rows_of(jobs.clustered_embeddings(spark, sf001)) == expected
