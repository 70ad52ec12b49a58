"""All stages one after another, over stored tables and over odd rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_rows(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs.count(), stage(spark, docs, root).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = docs.count()
        assert 0.7 * before < left[name] <= before
    assert left["secret scan"] == left["benchmark decontamination"]
    assert docs.where("n_chars <> length(text)").count() == 0
    assert docs.where(F.col("text").rlike('token = "[0-9a-f]{40}')).count() == 0
    junk = labels.where("quality = 0")
    assert docs.join(junk, "doc_id").count() < 0.15 * junk.count()


def test_odd_and_empty_rows(spark, scratch):
    kind = "doc_id bigint, text string, lang string, source string, n_chars bigint, _item string"
    rows = [(None, None, None, None, None, None)] * 2 + [(1, "", "en", "a", 0, "x"), (1, "A short text.", None, "a", 13, "x"), (2, "A short text.", None, "a", 13, "x")]
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((str(r.doc_id), r.length) for r in packed) == [("1", 1), ("1", 5)]
    assert len({r.sequence_id for r in packed}) == 1
    spark.createDataFrame([], kind).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
