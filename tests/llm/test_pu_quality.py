"""Learning from positives and unlabelled rows, and held-out accuracy."""

import os

import numpy as np
from pyspark.sql import functions as F

from mentionflow.llm import pu_quality


def test_fit_finds_the_bad_without_seeing_any_marked():
    rng = np.random.default_rng(1)
    good, bad = (lambda n: rng.normal(0, 1, (n, 3))), (lambda n: rng.normal([6, 0, 0], 1, (n, 3)))
    model = pu_quality.fit(good(3000), np.concatenate([good(2400), bad(600)]), 0.8)
    assert (model.score(good(1000)) > 0.3).mean() > 0.97
    assert (model.score(bad(1000)) < 0.3).mean() > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b"), (1, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, quality int")
    model = pu_quality.learn(docs, labels)
    got = docs.select(pu_quality.scores(F.col("text"), model)).collect()
    assert len(got) == 3 and all(0 <= r[0] <= 1 for r in got)
    assert docs.limit(0).select(pu_quality.scores(F.col("text"), pu_quality.learn(docs.limit(0), labels.limit(0)))).collect() == []


def test_a_repeated_id_counts_once(spark):
    # Made-up documents; id 1 is labelled good, 2 and 4 have no label.
    rows = [(1, "Plain words, in a line."), (2, "## $$ buy !!"), (4, "More plain words.")]
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id bigint, quality int")
    model = lambda rows: pu_quality.learn(spark.createDataFrame(rows, "doc_id bigint, text string"), labels)
    once, often = model(rows), model(rows + rows[1:2] * 500)
    assert abs(once.weights).max() > 0 and abs(once.weights - often.weights).max() < 1e-3


def test_held_out_accuracy(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = pu_quality.quality_scores(spark, root).where("held_out")
    rows = found.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(bad) > 80
    ranks = rows.score.rank()
    auc = (ranks[rows.quality == 1].sum() - len(good) * (len(good) + 1) / 2) / (len(good) * len(bad))
    print(auc, (good.predicted == 1).mean(), (bad.predicted == 0).mean())
    assert auc > 0.97
    assert (good.predicted == 1).mean() > 0.98
    assert (bad.predicted == 0).mean() > 0.85
