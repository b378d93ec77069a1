import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import jobs, lines, perfect_hash


def key_of(line):
    return re.sub(r"[A-Z]+", lambda m: m[0].lower(), line.strip("\t\n\x0b\x0c\r "))


def without_repeated(texts, least_chars=10, least_documents=2):
    """Plain computation for {key: text}: lines, dropped lines and what is left."""
    holders = defaultdict(set)
    for key, text in texts.items():
        for line in text.split("\n"):
            holders[key_of(line)].add(key)
    result = {}
    for key, text in texts.items():
        split = text.split("\n")
        kept = [
            line
            for line in split
            if len(key_of(line)) < least_chars or len(holders[key_of(line)]) < least_documents or key == min(holders[key_of(line)])
        ]
        result[key] = (len(split), len(split) - len(kept), "\n".join(kept))
    return result


def found(cut):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"]) for r in cut.collect()}


def test_a_perfect_hash_numbers_its_keys_and_rejects_or_misplaces_others():
    random.seed(5)
    for n in (0, 1, 2, 9, 5_000):
        keys = np.array([random.getrandbits(64) for _ in range(n)], np.uint64)
        built = perfect_hash.build(keys)
        assert sorted(perfect_hash.numbers(keys, *built)) == list(range(n))
        others = perfect_hash.numbers(np.arange(1000, dtype=np.uint64), *built)
        assert ((others >= -1) & (others < max(n, 1))).all()
    assert len(built[1]) * 8 < 5 * n


@pytest.mark.parametrize("least_documents", [2, 3])
@pytest.mark.parametrize("shard_lines", [7, 100_000])
def test_repeated_lines_equal_a_plain_computation(make_docs, monkeypatch, least_documents, shard_lines):
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    random.seed(least_documents)
    pool = ["Share this page now", " share THIS page now\t", "short", "äöü äöü äö", "äöü äöü ä", "Ärger im Haus!", "ärger im Haus!", "", " ", "\x0bprivacy notice\r"]
    pool += [f"an ordinary line {i}" for i in range(60)]
    texts = {i: "\n".join(random.choices(pool, k=random.randint(1, 9))) for i in range(120)}
    docs = make_docs(random.sample(sorted(texts.items()), len(texts)))
    for parts in (1, 5):
        cut = lines.remove_repeated_lines(docs.repartition(parts), least_documents=least_documents)
        assert found(cut) == without_repeated(texts, least_documents=least_documents)


def test_repeated_lines_of_odd_rows(make_docs):
    long = "\n".join(f"line number {i} of a very long text" for i in range(50_000))
    rows = [(3, None), (4, ""), (7, long), (5, "x\n" + long), (8, "the same line\nthe same line"), (None, "the same line"), (9, "The same line")]
    cut = lines.remove_repeated_lines(make_docs(rows))
    assert found(cut) == {
        3: (1, 0, ""),
        4: (1, 0, ""),
        7: (50_000, 50_000, ""),
        5: (50_001, 0, "x\n" + long),
        8: (2, 0, "the same line\nthe same line"),
        None: (1, 0, "the same line"),
        9: (1, 1, ""),
    }
    repeated = lines.remove_repeated_lines(make_docs([(1, "a repeated row"), (1, "a repeated row")]))
    assert [r["n_dropped"] for r in repeated.collect()] == [0, 0]
    assert lines.remove_repeated_lines(make_docs([]).limit(0)).count() == 0


def test_line_digests_of_a_whole_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    expected = spark.createDataFrame([(k, *row) for k, row in without_repeated(texts).items()], "doc_id bigint, n_lines bigint, n_dropped bigint, text string")
    expected = expected.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
    assert sorted(jobs.documents_without_repeated_lines(spark, sf001).collect()) == sorted(expected.collect())
