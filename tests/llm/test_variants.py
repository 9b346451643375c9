"""Spelling variants against comparing all words; the words are made up here."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siterank.llm import variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, least_letters, least_count):
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    form, near_count = {}, {}
    for w, n in words.items():
        others = sorted((-m, o) for o, m in words.items() if near(w, o))
        near_count[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, near_count[w], words[form[w]] if form[w] else None))
    return rows


@pytest.mark.parametrize("block_words", [20_000, 30])
def test_near_words_equal_all_comparisons(spark, block_words):
    rng = random.Random(4)
    words = {"".join(rng.choices("abÿÀ", k=rng.randint(3, 7))) for _ in range(700)} | {"x" * 3000, "x" * 2999, "x" * 2999 + "y"}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = Counter((r["word"], r["other"]) for r in variants.near_words(table, block_words).collect())
    assert set(found) == {(a, b) for a in words for b in words if near(a, b)} and set(found.values()) == {1}


def test_variants_of_documents(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abcde", k=rng.randint(4, 6))) for _ in range(60)] + ["naïve", "ÉCOLE", "École", "étéaa"]
    texts = [(i, " ".join(rng.choices(base, weights=range(1, 65), k=400)) + " İx1y") for i in range(40)] + [(90, None), (91, ""), (None, "abcde")]
    texts.append(texts[0])
    counts = Counter()
    for i, t in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            counts[run if h % 7 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, word int")
    table = variants.word_counts(docs, 7)
    assert {r["word"]: r["n"] for r in table.collect()} == counts
    got = variants.spelling_variants(table).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert {tuple(r) for r in got} == expected(counts, 5, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert variants.spelling_variants(variants.word_counts(none)).count() == 0
    assert variants.followed(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", None)], "word string, form string")).where(
        F.col("root") == "c").count() == 3
