import random
import re
import uuid
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marketframe.llm import exact, jobs, passages, simhash
from marketframe.llm.components import connected_components


def components(nodes, links):
    """Smallest node reachable, by repeated search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    least = {}
    for node in sorted(nodes):
        queue = [node]
        while queue:
            at = queue.pop()
            if at not in least:
                least[at] = node
                queue += near[at]
    return least


def test_connected_components_of_chains_and_stars(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(random.randrange(200, 300), random.randrange(200, 300)) for _ in range(60)]
    random.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r["node"]: r["component"] for r in found.collect()} == components({n for link in links for n in link}, links)


def test_exact_duplicates_keep_the_largest_id_and_remember_it(spark, make_docs, tmp_path):
    index = f"digests_{uuid.uuid4().hex}"
    exact.create_index(spark, index, str(tmp_path / "index"), buckets=3)
    texts = ["a", "a", None, "", "A", "b " * 50_000, "b " * 50_000, "a"]
    rows = {r["doc_id"]: r for r in exact.deduplicate(make_docs(texts), index).collect()}
    assert {i: r["keep_id"] for i, r in rows.items()} == {0: 7, 1: 7, 2: 3, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7}
    assert [i for i, r in sorted(rows.items()) if r["kept"]] == [3, 4, 6, 7]
    assert rows[0]["group_size"] == 3 and rows[2]["text_sha256"] == sha256(b"").hexdigest()

    later = {r["doc_id"]: r["keep_id"] for r in exact.deduplicate(make_docs(["a", "new"], first_id=90), index).collect()}
    assert later == {90: 7, 91: 91}
    again = {r["doc_id"]: r["keep_id"] for r in exact.deduplicate(make_docs(texts), index).collect()}
    assert again == {i: r["keep_id"] for i, r in rows.items()} and spark.table(index).count() == 5


def test_exact_duplicates_with_null_ids_repeated_rows_and_no_rows(make_docs):
    rows = jobs.deduplicate_documents(make_docs([(None, "x"), (1, "x"), (2, "y"), (2, "y"), (None, "z")])).collect()
    assert sorted((r["text_sha256"][:4], r["kept"]) for r in rows) == sorted(
        (sha256(t.encode()).hexdigest()[:4], kept) for t, kept in [("x", False), ("x", True), ("y", True), ("y", True), ("z", True)]
    )
    assert jobs.deduplicate_documents(make_docs([]).limit(0)).count() == 0


@pytest.mark.parametrize("together", [1, 5, 256])
def test_links_connect_all_near_fingerprints(spark, together):
    """Also where an index entry holds more fingerprints than are compared pair by pair."""
    random.seed(together)
    centres = [0, *[random.getrandbits(64) for _ in range(6)]]
    prints = {centre ^ sum({1 << random.randrange(64) for _ in range(random.randint(0, 6))}) for centre in centres for _ in range(25)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.link(spark.createDataFrame([(p,) for p in signed], "print bigint"), 4, together).collect()
    mask = (1 << 64) - 1
    assert all(((r["a"] ^ r["b"]) & mask).bit_count() <= 4 for r in links)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 4]
    assert components(signed, [(r["a"], r["b"]) for r in links]) == components(signed, near)


def test_near_duplicates_of_odd_texts(make_docs):
    text = " ".join(f"word{i}" for i in range(400))
    texts = [None, "", " \n", text, text.upper(), text + " end", "one two", "ONE\ttwo", "other words stand here now"]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == [0, 0, 0, 3, 3, 3, 6, 6, 8]
    assert rows[0]["fingerprint"] == "0" * 16
    repeated = simhash.near_duplicates(make_docs([(5, "a b"), (5, "a b"), (None, "a b"), (None, "c")])).collect()
    assert sorted(str(r["component_id"]) for r in repeated) == ["5", "5", "5", "None"]
    assert simhash.near_duplicates(make_docs([]).limit(0)).count() == 0


def without_repeats(texts, length):
    """Brute force: every window of every text against all earlier ones."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][at : at + length]), i)
    left = {}
    for i, own in words.items():
        gone = {at + n for at in range(len(own) - length + 1) if first[tuple(own[at : at + length])] < i for n in range(length)}
        left[i] = [word for at, word in enumerate(own) if at not in gone]
    return words, left


@pytest.mark.parametrize("length", [2, 5, 13, 24])
def test_repeated_passages_equal_brute_force(make_docs, length):
    random.seed(length)
    passages_of = [[str(random.randrange(6)) for _ in range(random.randint(1, 30))] for _ in range(12)]
    texts = {i: random.choice([" ", "\n"]).join(w for _ in range(4) for w in random.choice(passages_of)) for i in range(60)}
    texts |= {60: None, 61: "", 62: "short", 63: texts[0], 64: "x " * 20_000, 65: "x " * 30_000}
    words, left = without_repeats(texts, length)
    rows = {r["doc_id"]: r for r in passages.remove_repeated(make_docs(list(texts.items())), length).collect()}
    assert {i: r["kept_text"].split() for i, r in rows.items()} == left
    assert all(r["n_words"] == len(words[i]) and r["n_removed"] == len(words[i]) - len(left[i]) for i, r in rows.items())


def test_repeated_passages_with_null_and_repeated_ids(make_docs):
    text = " ".join(map(str, range(20)))
    rows = passages.remove_repeated(make_docs([(None, text), (4, text), (4, text), (9, text)])).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in rows) == [("4", 0), ("4", 0), ("9", 20), ("None", 0)]
    assert passages.remove_repeated(make_docs([]).limit(0)).count() == 0


def test_window_lengths_double_up_to_the_one_asked_for():
    assert passages.levels(13) == [7, 13] and passages.levels(50) == [7, 13, 25, 50] and passages.levels(1) == [1]
    assert all(b <= 2 * a for n in range(1, 200) for a, b in zip(passages.levels(n, 2), passages.levels(n, 2)[1:]))


def test_texts_without_repeats_stay_whole(make_docs):
    texts = [" ".join(f"{i}-{n}" for n in range(80)) for i in range(5)]
    assert [r["kept_text"] for r in passages.remove_repeated(make_docs(texts), 50).orderBy("doc_id").collect()] == texts


def test_window_hashes_depend_on_all_words_and_their_order():
    hashes = passages.word_hashes([b"a", b"b", b"a", b"b", b"b", b"a"])
    assert len({*passages.window_hashes(hashes, 2).tolist()}) == 3
    assert len(passages.window_hashes(hashes, 7)) == 0 and np.array_equal(passages.window_hashes(hashes, 1), hashes)
