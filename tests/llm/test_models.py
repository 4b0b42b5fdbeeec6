"""Held-out accuracy of the trained models on invented texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import quality, toxicity
from tests.llm.conftest import rows

pick = random.Random(11)
VOCABULARY = ["".join(pick.choices("abcdefghij", k=pick.randrange(3, 8))) for _ in range(300)]


def sentence(n=40):
    return " ".join(pick.choices(VOCABULARY, k=n))


def examples(bad):
    return [(i, f"{sentence()} {bad()} {sentence()}" if i % 3 == 0 else sentence(80), int(i % 3 == 0)) for i in range(600)]


def accuracy(spark, module, column, made):
    table = spark.createDataFrame([(i, t, y) for i, t, y in made], "doc_id long, text string, y int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", F.col("y").alias("label"))
    labels = labels.union(labels.limit(5)).union(spark.createDataFrame([(None, 1), (1, None)], "doc_id long, label int"))
    model = module.fit(docs, labels, "label", F.col("doc_id") % 2 == 0)
    odd = docs.union(spark.createDataFrame([(None, None), (-1, ""), (-2, "word " * 50_000)], docs.schema))
    got = {r["doc_id"]: r["score"] for r in rows(odd.select("doc_id", column(odd, model).alias("score")))}
    assert len(got) == len(made) + 3 and all(0 <= s <= 1 for s in got.values()) and got[None] == got[-1]
    empty = module.fit(docs.limit(0), labels, "label", F.lit(True))
    assert 0 <= docs.limit(1).select(column(docs, empty)).first()[0] <= 1
    held = [(got[i] >= 0.5) == bool(y) for i, _, y in made if i % 2]
    return sum(held) / len(held)


def test_toxicity_on_held_out_texts(spark):
    # "zzbad" with an ending stands in for an insult; it is made up for the test
    assert accuracy(spark, toxicity, toxicity.toxicity_scores, examples(lambda: "zzbad" + pick.choice(VOCABULARY))) > 0.95


def test_quality_on_held_out_texts(spark):
    assert accuracy(spark, quality, quality.quality_scores, examples(lambda: "### | $$$ " * 8)) > 0.95


def test_toxicity_learns_terms_that_are_harmless_alone():
    some, hashes = np.random.default_rng(5), np.arange(100, 2000, dtype=np.uint64) * np.uint64(7919)
    insult, one, other = 5, 11, 13  # made-up terms: the first is always toxic, the others only together

    def row():
        terms = [t for t, share in ((insult, 0.1), (one, 0.04), (other, 0.04)) if some.random() < share] + [one, other] * (some.random() < 0.005)
        return np.unique(np.append(some.choice(hashes, 60), np.array(terms, np.uint64))), int(insult in terms or {one, other} <= set(terms))

    model = toxicity.train([row() for _ in range(6000)])
    score = lambda *terms: model._scores(np.array(terms, np.uint64), np.array([len(terms)]))[0]
    assert max(score(one), score(other)) < 0.1 < 0.9 < min(score(insult), score(one, other))


def test_toxicity_trains_where_no_term_tells_anything():
    rows_ = [(np.array([i], np.uint64), i % 2) for i in range(40)]
    assert 0 < toxicity.train(rows_)._scores(np.array([1], np.uint64), np.array([1]))[0] < 1
