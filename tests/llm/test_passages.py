"""Repeated passages against brute force; all texts are made up here."""

import random

from siterank.llm import passages


def words(seed, count, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(count)]


def expected(rows, window):
    """Per row: kept words and the longest repeated length, by comparing all windows."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    out = []
    for i, own in split:
        gone, longest, length = set(), None, window
        while i is not None and length <= len(own):
            earlier = {tuple(w[k:k + length]) for j, w in split if j is not None and j < i for k in range(len(w) - length + 1)}
            hits = [k for k in range(len(own) - length + 1) if tuple(own[k:k + length]) in earlier]
            if not hits:
                break
            longest = length
            if length == window:
                gone = {p for k in hits for p in range(k, k + length)}
            length *= 2
        out.append((i, len(own), b" ".join(w for p, w in enumerate(own) if p not in gone).decode(), longest))
    return out


def test_equals_brute_force(spark):
    passage, other = words(1, 45), words(2, 12)
    texts = [(5, None), (6, ""), (7, "a b"), (None, " ".join(passage)),
             (10, " ".join(words(3, 20) + passage + words(4, 9))), (11, "\n".join(passage + passage)),
             (12, "  ".join(passage)), (13, " ".join(passage)), (14, " ".join(passage)), (9, " ".join(passage).upper()),
             (15, " ".join(other[:9] + ["é x"] + other)), (16, " ".join(words(5, 30) + other + other[:9] + ["é x"] + other)),
             (17, "a " * 3000), (18, "a " * 11), (19, " ".join(words(6, 3000, "ab"))), (19, " ".join(passage[:20]))]
    texts.append(texts[4])
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, start string")
    for window in (10, 11):
        got = passages.remove_repeated_passages(docs, window).collect()
        brute = expected(texts, window)
        assert sorted(((r["doc_id"], r["n_words"], r["kept"]) for r in got), key=str) == sorted((r[:3] for r in brute), key=str)
        lengths = {r["doc_id"]: r["longest"] for r in passages.passage_lengths(docs, window).collect()}
        assert lengths == {i: max(r[3] or 0 for r in brute if r[0] == i) for i, *_, longest in brute if longest}
        assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_words"] - len(r["kept"].split(" ")) * bool(r["kept"]) for r in got)


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
