"""Quality scores learnt from good documents and unlabelled ones.

Reviewers mark good pages reliably, but nobody collects a fair sample of bad
ones. So the model learns from trusted positives and unlabelled text: with the
share of good text known, the risk on bad text follows from the two. That
estimate must not fall below zero, which is where a flexible model would start
to learn the positives by heart.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.storage import read

# Rows of each kind that a model learns from.
SAMPLE = 20_000
# Steps into which each feature's range is cut.
STEPS = 24
THRESHOLD = 0.3


def features(text: str | None) -> list[float]:
    """What prose and junk differ in, from the whole text."""
    text = text or ""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    lines = [x for x in text.split("\n") if x]
    seen = Counter(words)
    count = text.count
    return [
        float(np.log1p(len(words))),
        sum(map(count, "#*$%&<>")) / n,
        count("|") / n,
        (count("!") + count("?")) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(count, "0123456789")) / chars,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        len(seen) / n,
        max(seen.values(), default=0) / n,
        len(set(lines)) / max(1, len(lines)),
        sum(map(len, words)) / n,
        count(".") / n,
        count(",") / n,
        float(np.log1p(n / max(1, len(lines)))),
    ]


@dataclass
class Model:
    """An additive model: each feature adds the weights of the steps it has passed."""

    edges: np.ndarray  # features x STEPS
    weights: np.ndarray
    bias: float

    def spread(self, x: np.ndarray) -> np.ndarray:
        return (x[:, :, None] > self.edges[None]).reshape(len(x), self.weights.size).astype(np.float32)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.spread(x) @ self.weights + self.bias, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600, decay: float = 1e-4) -> Model:
    """Minimise the non-negative unbiased risk of the logistic loss.

    ``prior`` is the share of positives among the unlabelled. Without either
    kind of row there is nothing to learn: every score is then the prior.
    """
    width = positive.shape[1]
    start = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros((width, STEPS)), np.zeros(width * STEPS, np.float32), start)
    both = np.concatenate([positive, unlabelled])
    # Steps lie closer together at the ends, where junk is.
    at = (1 - np.cos(np.linspace(0, np.pi, STEPS + 2)[1:-1])) / 2
    model = Model(np.quantile(both, at, axis=0).T, np.zeros(width * STEPS, np.float32), start)
    p, u = model.spread(positive), model.spread(unlabelled)
    mean, square = np.zeros(width * STEPS + 1), np.zeros(width * STEPS + 1)

    def pull(x: np.ndarray, target: float) -> tuple[np.ndarray, float]:
        """Gradient and value of the mean loss if all of ``x`` had ``target``."""
        z = x @ model.weights + model.bias
        off = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        loss = np.logaddexp(0, z if target == 0 else -z).mean()
        return np.append(off @ x, off.sum()) / len(x), float(loss)

    for turn in range(1, rounds + 1):
        (good, _), (as_bad, bad_p), (all_bad, bad_u) = pull(p, 1), pull(p, 0), pull(u, 0)
        negative = all_bad - prior * as_bad
        # Below zero the negative part has been overfitted and is undone.
        step = prior * good + negative if bad_u - prior * bad_p >= 0 else -negative
        step[:-1] += decay * model.weights
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step**2
        move = 0.05 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
        model.weights = (model.weights - move[:-1]).astype(np.float32)
        model.bias -= float(move[-1])
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from learning: one id in five, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``docs`` and their ``labels`` (``doc_id``, ``quality``).

    Learns from at most ``sample`` documents with label 1 and as many without
    a label, picked by a hash of their id; of a repeated id one row counts. The prior is the share of label 1
    among the labels; without any, all text passes for good. Rows held out are never looked at. Texts are features
    alone: no id, language or source goes into a score.
    """
    labels = labels.select("doc_id", "quality").where(~held_out()).where("quality is not null")
    good, total = labels.agg(F.sum("quality"), F.count(F.lit(1))).first()
    prior = min(0.98, max(0.02, good / total if total else 1))
    first = lambda ids, kind: ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).withColumn("positive", F.lit(kind))
    positives = first(labels.where("quality = 1").select("doc_id"), True)
    unlabelled = first(docs.select("doc_id").where("doc_id is not null").where(~held_out()).join(labels, "doc_id", "left_anti"), False)
    chosen = F.broadcast(positives.union(unlabelled))  # two samples of bounded size
    described = F.pandas_udf(lambda texts: texts.map(features), "array<double>")
    each = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "positive", described("text").alias("x"))
    # However often an id repeats, it gives one row.
    rows = each.groupBy("doc_id", "positive").agg(F.min("x").alias("x")).collect()
    width = len(features(""))
    table = lambda kind: np.array([r.x for r in rows if r.positive == kind], np.float64).reshape(-1, width)
    return fit(table(True), table(False), prior)


def scores(text: Column, model: Model) -> Column:
    """The model's score from 0 to 1 of each whole text; null counts as empty."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts], np.float64).reshape(len(texts), -1)))

    return F.pandas_udf(run, "double")(text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and its verdict at 0.3."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = learn(docs, read(spark, root, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
