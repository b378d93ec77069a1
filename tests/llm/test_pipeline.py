import corpus_pipeline
from pyspark.sql import functions as F

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(start, words=80):
    return " ".join(f"w{start * 1000 + i}" for i in range(words))


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    shared = text(90, 60)
    texts = [text(0), text(1), text(1), text(2, 300), text(2, 300) + " more", "too short", None, text(3) + " " + shared, text(4) + "\n" + shared]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    docs.withColumn("kept", F.lit("taken")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0), (1, None, 1)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(function(spark, docs, str(tmp_path)), "test")
        assert docs.columns == [*COLUMNS.replace("bigint", "").replace("string", "").replace(" ", "").split(","), "kept"]
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[0, 1, 2, 3, 4, 7, 8], [0, 2, 3, 4, 7, 8], [0, 2, 3, 7, 8], [0, 2, 3, 7, 8]]
    last = {r["doc_id"]: r for r in docs.collect()}
    assert last[8]["text"] == text(4) and last[8]["n_chars"] == len(text(4)) and last[7]["text"] == texts[7]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {0, 2, 3, 7, 8}


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_row_that_landed_several_times_is_packed_once(spark, tmp_path):
    rows = [(1, text(1)), (1, text(1)), (1, text(1)), (None, text(2)), (None, text(2)), (3, text(3))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], COLUMNS).repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r["doc_id"] or 0 for r in packed.collect()) == [0, 1, 3]
