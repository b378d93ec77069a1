"""Small tables with odd rows: nulls, empty texts, repeated rows, columns with names the library uses itself."""

import os

import pytest

CLASHING = ("key", "kept", "window", "length", "label", "print", "ids", "n_words", "component_id", "starts", "count")


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first_id=0):
        rows = texts if texts and isinstance(texts[0], tuple) else [(i, t) for i, t in enumerate(texts, first_id)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        from pyspark.sql import functions as F

        return docs.withColumns({name: F.lit("taken") for name in CLASHING})

    return make


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
