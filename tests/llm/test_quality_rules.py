import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from marketframe.llm import jobs, quality_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + n for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for n in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count(make_docs):
    texts = [
        None, "", " \n\t ", "one", "a b c a b c", "a a a a", "x y z\nx y z\n\nx y z \n", "é\xa0é #$|<>*%& \x0b\x0c end", "a b c d e f a b c",
        "l\n l\nl\r\nl", "word " * 30_000, " ".join(map(str, range(9_000))) + " 1 2 3",
    ]
    rows = {r["doc_id"]: r for r in quality_rules.measure(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i][name] for name in quality_rules.COUNTS) == counts(text), repr(text)[:60]


@pytest.mark.parametrize("successes, trials, rate", [(0, 10, 0.1), (3, 50, 0.05), (10, 10, 0.3), (2, 3000, 0.002)])
def test_binomial_tail_is_exact(spark, successes, trials, rate):
    tail = quality_rules.binomial_tail(F.lit(successes).cast("bigint"), F.lit(trials).cast("bigint"), rate)
    exact = sum(comb(trials, i) * rate**i * (1 - rate) ** (trials - i) for i in range(successes + 1))
    assert spark.range(1).select(tail).first()[0] == pytest.approx(exact, rel=1e-9)


def distinct_words(start, number=60):
    return " ".join(f"w{start * 1000 + i}" for i in range(number))


def test_cutoffs_reject_junk_but_hardly_any_good_document(spark, make_docs):
    good = [distinct_words(i) + (" ###" if i % 100 == 0 else "") for i in range(1500)]
    junk = [" ".join(f"w{i * 1000 + n}$$$" for n in range(60)) for i in range(50)]
    docs = make_docs(good + junk)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1500)] + [(1500, None, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    rows = jobs.judge_quality(docs, labels).collect()
    assert not any(r["kept"] for r in rows if r["doc_id"] >= 1500)
    rejected = sum(not r["kept"] for r in rows if r["doc_id"] < 1500)
    assert rejected <= 0.02 * 1500
    assert not any(r["base_failed"] for r in rows)


def test_too_few_labels_prove_nothing(spark, make_docs):
    docs = make_docs([distinct_words(i) + " $$$$$$" for i in range(20)] + ["short", None])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id bigint, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        rows = jobs.judge_quality(docs, known).collect()
        assert len(rows) == 22 and all(r["kept"] != r["base_failed"] for r in rows)
    assert jobs.judge_quality(docs.limit(0), labels).count() == 0
