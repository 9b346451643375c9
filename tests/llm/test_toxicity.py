"""Toxicity learned from labelled documents; words and texts are made up here, insults included."""

import random

import pytest
from pyspark.sql import functions as F

from siterank.llm import toxicity


@pytest.mark.parametrize("size,vocabulary", [(1500, 1), (6000, 2)])
def test_copied_documents_teach_no_insults(spark, size, vocabulary):
    rng = random.Random(vocabulary)
    word = lambda: "".join(rng.choices("bdfglmnprstvaeiou", k=rng.randint(3, 8)))
    words, insults = [word() for _ in range(3000)], ["zorgling", "quaxhead"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    rows = []
    for i in range(size):
        body, toxic = text(40), int(rng.random() < 0.12)
        if toxic:
            body[rng.randrange(40)] = rng.choice(insults)
        rows.append((i, " ".join(body), toxic))
    for k in range(8):  # a toxic text of otherwise unseen words, with many edited copies
        base = [word() + "x" for _ in range(60)] + ["zorgling"]
        for j in range(60):
            copy = list(base)
            copy[rng.randrange(60)] = word()
            rows.append((100_000 + 100 * k + j, " ".join(copy), 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    held = toxicity.score(table, model).where((toxicity.fold("doc_id") == 1) & (F.col("doc_id") < 100_000))
    found = held.groupBy("toxic").agg(F.avg((F.col("toxicity") >= 0.7).cast("int")).alias("hit")).collect()
    shares = {r["toxic"]: r["hit"] for r in found}
    assert shares[1] > 0.95 and shares[0] < 0.01 and len(model.beginnings) < 20


def test_without_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r["toxicity"] < 0.1 for r in toxicity.score(docs, model).collect()] == [True] * 3
    assert toxicity.score(docs.limit(0), model).count() == 0
