import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from marketframe.llm import jobs, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest=1):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [gram.encode() for gram in grams]


def plain_draw(docs, target, percent=10, longest=1, buckets=10_000, least_words=20, seed=2024):
    """The same draw in plain Python, for lists of (key, text) and of texts."""
    corpus = Counter(crc32(g) % buckets for _, text in docs for g in features(text, longest)[1])
    wanted = Counter(crc32(g) % buckets for text in target for g in features(text, longest)[1])
    s_all, t_all = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(buckets)}
    rows = []
    for key, text in docs:
        n_words, grams = features(text, longest)
        weight = sum(gain[crc32(g) % buckets] for g in grams) // len(grams) if grams else 0
        h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((key, len(grams), weight, score, n_words))
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def rows_of(drawn):
    return sorted((r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in drawn.collect())


def test_n_grams_with_equal_hashes_keep_their_own_slots(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"aa", b"bb", b"aa", b"c", b"bb", b"dd", b"aa"]
    slots, owner = resampling.intern(grams)
    assert [grams[owner[slot]] for slot in slots] == grams
    assert len(set(slots.tolist())) == 4 == (owner >= 0).sum()


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 55), (2, 100), (1, 0)])
def test_the_draw_equals_a_plain_computation(spark, make_docs, longest, percent):
    docs = [(i, f"Alpha beta{i % 7} GAMMA, délta-{i % 3} " * (i % 9)) for i in range(150)] + [(900, None), (901, ""), (902, "- ; -")]
    target = ["gamma gamma beta3 délta", None, ""]
    options = {"longest": longest, "percent": percent, "buckets": 50, "least_words": 5}
    drawn = resampling.resample(make_docs(docs).repartition(4), make_docs(target), **options)
    assert rows_of(drawn) == plain_draw(docs, target, **options)


def test_repeated_rows_null_keys_and_no_rows(make_docs):
    text = "one two three four five"
    docs = make_docs([(1, text), (1, text), (None, text), (None, None)])
    rows = resampling.resample(docs, make_docs([]).limit(0), percent=100, least_words=5).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0, r["n_features"]) for r in rows)[0] == (0, 0, 0)
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert resampling.resample(make_docs([]).limit(0), docs).count() == 0


def test_the_draw_from_a_whole_table(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert rows_of(jobs.drawn_documents(spark, sf001)) == plain_draw(docs, target)
