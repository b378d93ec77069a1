import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import ngram_classifier, toxicity

COLUMNS = "text string, label int"


def prose(seed, extra=()):
    own = random.Random(seed)
    words = [own.choice(["river", "stone", "green", "walks", "under", "seven", "lamps", "quiet"]) + own.choice(["", "s", "ing"]) for _ in range(60)]
    for word in extra:
        words.insert(own.randrange(len(words)), word)
    return " ".join(words)


def test_quality_classifier_separates_held_out_texts(spark):
    rows = [(prose(i), 1) for i in range(300)] + [(prose(i).replace(" ", "### "), 0) for i in range(300, 380)]
    model = ngram_classifier.train(spark.createDataFrame(rows + [(None, None), (None, 1), ("", 0)], COLUMNS))
    score = ngram_classifier.scorer(spark, model)("text")
    texts = [(prose(i), 1) for i in range(500, 550)] + [(prose(i).replace(" ", "### "), 0) for i in range(550, 600)]
    scored = spark.createDataFrame(texts + [(None, None), ("", None), ("x" * 3_000_000, None)], COLUMNS).select("label", score.alias("score")).collect()
    assert all((r["score"] > 0.5) == bool(r["label"]) for r in scored if r["label"] is not None)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    rows = [(prose(i), 1) for i in range(60)] + [(prose(i).replace(" ", "### "), 0) for i in range(60, 120)]
    labelled = spark.createDataFrame(rows, COLUMNS)
    copies = labelled.orderBy(F.xxhash64("text")).limit(1).crossJoin(spark.range(200)).drop("id")
    model = ngram_classifier.train(labelled.union(copies), sample_rows=100)
    assert all(model.score(prose(i)) > 0.5 > model.score(prose(i).replace(" ", "### ")) for i in range(500, 520))
    assert ngram_classifier.sample_texts(labelled.union(copies), 100).count() == 100


def test_features_do_not_depend_on_how_a_text_is_read(monkeypatch):
    text = prose(1) * 5
    whole = ngram_classifier.features(text)
    monkeypatch.setattr(ngram_classifier, "_READ_TOGETHER", 7)
    assert np.array_equal(whole, ngram_classifier.features(text))


def test_dual_coordinate_descent_finds_the_separating_side():
    rows = [np.array([0, 2]), np.array([0, 3]), np.array([1, 2]), np.array([1, 3])]
    weights, bias = ngram_classifier.fit_hinge(rows, np.array([1, 1, 0, 0]), np.ones(4), passes=50)
    assert [weights[row].sum() / 2**0.5 + bias > 0 for row in rows] == [True, True, False, False]


@pytest.mark.parametrize("rows", [[], [("only good", 1)] * 5])
def test_classifiers_without_two_classes_still_score(spark, rows):
    labelled = spark.createDataFrame(rows, COLUMNS)
    assert 0 <= ngram_classifier.train(labelled).score("anything") <= 1
    model = toxicity.train(labelled, labelled)
    assert model.significant("anything") == [] and 0 <= model.probability(np.zeros(1))[0] <= 1


def segments(scores):
    """Brute force: the best segment (shortest, then first), then the same left and right of it."""
    best = max(
        ((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,)
    )
    if best[0] <= 0:
        return []
    _, _, _, i, j = best
    return segments(scores[:i]) + [(i, j)] + [(a + j, b + j) for a, b in segments(scores[j:])]


def test_scan_finds_all_maximal_segments():
    own = random.Random(5)
    for _ in range(300):
        # Distinct powers make sums differ, so the best segment is unique.
        scores = [own.choice([-0.5, -0.5, own.uniform(0.1, 2)]) for _ in range(own.randint(0, 25))]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_segments(places, [scores[i] for i in places], 0.5)
        assert [(a, b) for a, b, _ in found] == segments(scores)
        assert all(total == pytest.approx(sum(scores[a:b])) for a, b, total in found)


def test_tokens_are_word_beginnings_and_whole_words():
    found = toxicity.tokens("Disgusting, IDIOT!")
    assert [int(t).to_bytes(8, "little").rstrip(b"\0") for t in found[:-1, 0]] == [b"disgusti", b"disgust", b"disgus"]
    assert found[-1, 0] > 0 == found[-1, 1]
    own = random.Random(2)
    words = ["".join(own.choices("abcxyz\u0434\u0436\u00e9", k=own.randint(8, 40))) for _ in range(3_000)]
    words += [word[:-1] + "q" for word in words]
    whole = toxicity.tokens(" ".join(words))[-1]
    assert len(set(whole.tolist())) == len(set(words)) and whole[7] == toxicity.tokens("So, " + words[7] + "!")[-1, 1]
    assert int(found[0, 1]).to_bytes(8, "little").rstrip(b"\0") == b"idiot "
    assert toxicity.tokens(None).shape[1] == 0


def test_toxic_passages_are_found_and_clean_texts_left_alone(spark):
    insults = ["zonkhead", "blorpface"]  # made up for this test
    rows = [(prose(i, own := [insults[i % 2]] * (i % 3 + 2)), 1) for i in range(150)] + [(prose(i), 0) for i in range(150, 900)]
    labelled = spark.createDataFrame(rows + [(None, 0), ("", 1)], COLUMNS)
    model = toxicity.train(labelled, labelled)
    texts = [(prose(i, ["Zonkheads!", "blorpface"]), 1) for i in range(950, 990)] + [(prose(i), 0) for i in range(990, 1050)]
    texts += [(None, 0), ("", 0), (prose(1) * 2000, 0)]
    scored = spark.createDataFrame(texts, COLUMNS).select("label", "text", toxicity.scored_texts(model)("text").alias("found")).collect()
    assert all((r["found"]["score"] >= 0.5) == bool(r["label"]) for r in scored)
    for row in scored[:40]:
        words = row["text"].lower().split()
        assert all(any(word[:5] in ("zonkh", "blorp") for word in words[p["start"] : p["end"]]) for p in row["found"]["passages"])


def test_rare_toxic_words_count_among_many_frequent_ones(spark):
    """66,000 tokens are more frequent in the toxic text than the insult, which is made up for this test."""
    ordinary = " ".join(f"{i:06d}th" for i in range(22_000)) + " "
    texts = spark.createDataFrame([(ordinary, "zonkhead ", 1), (ordinary, "", 0)], "ordinary string, insult string, label int")
    labelled = texts.selectExpr("repeat(ordinary, 61) || repeat(insult, 60) AS text", "label")
    corpus = spark.createDataFrame([("zonkhead " + "river " * 999,)], "text string")
    assert set(toxicity.train(corpus, labelled).lexicon) == set(toxicity.tokens("zonkhead").ravel())


def test_absence_from_clean_texts_is_evidence():
    """Met 5,000 times in toxic texts, and never, once or as often as elsewhere in clean ones."""
    toxic, clean = np.array([5e3, 5e3, 5e3, 250e6]), np.array([0, 1, 95e3, 4.75e9])
    never, once, as_often = toxicity.log_odds(toxic, clean, toxic + clean)
    assert never == pytest.approx(once, abs=0.1) and never > 5 and as_often < 0


def test_words_end_at_any_separator_and_start_anywhere_without_spaces():
    """The insults are made up for this test."""
    known = set(toxicity.tokens("zonkhead").ravel().tolist())
    for text in ("a\u00a0zonkhead", "so\u2014zonkhead", "\u201czonkhead\u201d", "l\u2019zonkhead", "\u3000zonkhead\u3002"):
        assert known <= set(toxicity.tokens(text).ravel().tolist()), text
    insult, sentence = "\u86cb\u5934", "\u4f60\u662f\u4e2a\u5927\u86cb\u5934\u5427\u6211\u8bf4"
    assert set(toxicity.tokens(insult + sentence[-3:])[:, 0].tolist()) & set(toxicity.tokens(sentence).ravel().tolist())
    assert toxicity.tokens(sentence).shape[1] == len(sentence)


def test_an_insult_is_found_in_scripts_without_spaces(spark):
    """Sentences of random characters, some with an insult that is made up for this test."""
    own = random.Random(3)

    def sentence(toxic):
        text = "".join(chr(own.randrange(0x4E00, 0x4E40)) for _ in range(80))
        return text[:30] + "\u86cb\u5934\u5927" * toxic + text[30:]

    labelled = spark.createDataFrame([(sentence(i % 4 == 0), int(i % 4 == 0)) for i in range(800)], COLUMNS)
    scored = spark.createDataFrame([(sentence(i % 2), i % 2) for i in range(60)], COLUMNS)
    scored = scored.select("label", toxicity.scored_texts(toxicity.train(labelled, labelled))("text")["score"].alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in scored)


def test_long_words_with_one_beginning_are_told_apart(spark):
    """The words are made up for this test; they differ after the first eight bytes only."""
    insult, polite = "\u0431\u0440\u043e\u043c\u043e\u0433\u043b\u0443\u043f", "\u0431\u0440\u043e\u043c\u043e\u0432\u0438\u0442"
    labelled = spark.createDataFrame([(prose(i, [polite if i % 4 else insult] * 3), int(i % 4 == 0)) for i in range(800)], COLUMNS)
    model = toxicity.train(labelled, labelled)
    assert model.significant(prose(900, [insult] * 3)) and not model.significant(prose(901, [polite] * 3))
