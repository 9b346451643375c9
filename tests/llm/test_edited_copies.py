"""Groups of edited copies in which only some pairs are similar, against a comparison of all pairs."""

import random

from siterank.llm.ngram_join import similar_documents


def brute_force(texts):
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_edited_copies_of_one_text(spark):
    # Made-up texts: copies of one text with up to five words replaced, some of them close to the limit.
    draw = random.Random(3)
    base = [f"word{k}" for k in range(90)]
    texts = []
    for _ in range(120):
        words = list(base)
        for place in draw.sample(range(90), draw.randint(1, 5)):
            words[place] = f"new{draw.randrange(10_000)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(docs).collect()}
    expected = brute_force(texts)
    assert 1 < len(set(expected)) < len(texts)
    assert [found[k] for k in range(len(texts))] == expected
