"""Jobs over whole tables against plain computations."""

import os
import re
import struct
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketframe.llm import jobs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def test_encoded_documents_equal_the_tokenizer(spark, small, texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in jobs.encoded_documents(spark, small).collect()}
    for key, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert found[key] == (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha256(decoded.encode()).hexdigest())


def test_documents_without_repeats_equal_a_plain_search(spark, small, texts):
    words = {key: re.findall(r"[^\x20\x09-\x0D]+", text) for key, text in sorted(texts.items())}
    first, expected = {}, {}
    for key, own in words.items():
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i : i + 13]), key)
    for key, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < key for j in range(i, i + 13)}
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        expected[key] = (len(own), len(gone), sha256(kept.encode()).hexdigest())
    found = jobs.documents_without_repeats(spark, small).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == expected


def test_distinct_documents_equal_plain_groups(spark, small, texts):
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[text].append(key)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in jobs.distinct_documents(spark, small).collect()}
    assert found == {
        key: (max(same), len(same), key == max(same), sha256(text.encode()).hexdigest()) for text, same in groups.items() for key in same
    }


@pytest.mark.parametrize("scores, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_labels_of_held_out_documents_change_no_score(spark, small, tmp_path, scores, label):
    def held_out(key):
        return zlib.crc32(str(key).encode()) % 5 == 0

    spark.read.parquet(f"{small}/documents.parquet").write.parquet(str(tmp_path / "documents.parquet"))
    flipped = F.when(jobs.held_out(), 1 - F.col(label)).otherwise(F.col(label))
    spark.read.parquet(f"{small}/labels.parquet").withColumn(label, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    before, after = ({r["doc_id"]: (r["held_out"], r["score"]) for r in scores(spark, root).collect()} for root in (small, str(tmp_path)))
    assert {key: flag for key, (flag, _) in before.items()} == {key: held_out(key) for key in before}
    assert before.keys() == after.keys() and all(before[key] == pytest.approx(after[key], abs=1e-9) for key in before)
