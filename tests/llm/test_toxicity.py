"""Toxicity is checked on documents whose labels the classifier never saw."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm.toxicity import held_out, learn_toxicity, score_toxicity, train

# Invented words; those of the second row stand for insults in the documents made up below.
PLAIN = [a + b for a in ("lor", "mip", "sun", "tar", "vel") for b in ("a", "em", "ip", "ok", "us", "ine", "oth")]
INSULTS = ["grotzik", "blarfen", "snurb"]


def made_up(spark, n: int = 3000):
    dice = np.random.default_rng(3)
    rows = []
    for i in range(n):
        toxic = int(dice.random() < 0.15)
        words = list(dice.choice(PLAIN, dice.integers(20, 200)))
        if toxic:
            words[int(dice.integers(0, len(words)))] = str(dice.choice(INSULTS)).upper() if i % 2 else str(dice.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, truth int")


def test_unseen_labels_are_told(spark):
    docs = made_up(spark)
    # Two fifths of the documents are judged.
    labels = docs.filter("doc_id % 5 < 2").select("doc_id", F.col("truth").alias("toxic"))
    model = learn_toxicity(docs, labels)
    got = score_toxicity(docs, model).filter(held_out(F.col("doc_id"))).collect()
    told = [(r.truth, r.toxicity >= 0.3) for r in got]
    assert sum(t == bool(s) for t, s in told) / len(told) > 0.99 and all(0 <= r.toxicity <= 1 for r in got)
    # Held-out labels change nothing.
    turned = labels.withColumn("toxic", F.when(held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    again = learn_toxicity(docs, turned)
    assert np.array_equal(again.weights, model.weights) and again.constant == model.constant


def test_odd_rows(spark):
    docs = made_up(spark, 800)
    model = learn_toxicity(docs, docs.select("doc_id", F.col("truth").alias("toxic")))
    long = "velus tarem " * 100_000
    odd = [(1, None, "a"), (1, None, "a"), (None, "", "b"), (2, "?! ...", "c"), (3, long + INSULTS[0], "d"), (4, long, "e")]
    rows = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string, toxicity string"), model).collect()
    scores = [r.toxicity for r in rows]
    assert len(set(scores[:4])) == 1 and scores[0] < 0.3 and scores[4] > 0.3 > scores[5]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_nothing_confirmed(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, None)], [(7, 1)]):
        model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert model is None and {r.toxicity for r in score_toxicity(docs, model).collect()} == {0.0}


def test_unjudged_documents_are_not_taken_for_clean():
    """Half of the unjudged documents are like the confirmed ones, and are told so."""
    sure, other = np.array([0]), np.array([1])
    weights, constant = train([sure] * 50, [sure] * 50 + [other] * 50, 2, prior=0.5)
    chance = lambda x: 1 / (1 + np.exp(-constant - weights[x].sum()))
    assert chance(sure) > 0.9 and chance(other) < 0.1
