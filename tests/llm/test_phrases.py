"""Phrases against counting every run of words; the texts are made up here."""

import random
import re
from collections import Counter

import pytest

from siterank.llm import phrases


def expected(rows, least, longest, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    common = {k: v for k, v in f.items() if v >= least and len(k[1]) > 1}
    out = []
    for (lang, words), a in common.items():
        if any(g == lang and len(w) > len(words) and b >= a and any(w[i:i + len(words)] == words for i in range(len(w)))
               for (g, w), b in common.items()):
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]], n[lang]))
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right, total in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, total, -score))
    return result


@pytest.mark.parametrize("budget", [200_000, 40])
def test_equals_counting_all_runs(spark, budget):
    rng = random.Random(8)
    words = ["the", "of", "new", "york", "é", "\x85x", "A\x1cb", "日本"]
    fixed = ["New york of the é", "of the\tnew", "日本 \x85x", "a new york minute is long"]
    text = lambda: "".join(rng.choice(words + fixed) + rng.choice([" ", " ", " ", "  ", "\n", ". ", ",", "\v"]) for _ in range(120))
    rows = [(text(), rng.choice(["en", "en", "fr", None])) for _ in range(60)] + [(None, "en"), ("", None), ("once", "de")]
    docs = spark.createDataFrame([(t, g, "x") for t, g in rows], "text string, lang string, phrase string")
    got = phrases.collocations(docs, 12, 5, 40, budget).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 12, 5, 40)) and len(got) > 60


def test_large_counts_are_exact(spark):
    value = spark.sql("select (cast(1000 * 900000000000000 as decimal(19,0)) * cast(9000000000000000000 as decimal(19,0))) div "
                      "(cast(3000000000 as decimal(19,0)) * cast(9000000000000000007 as decimal(19,0))) as s").first()["s"]
    assert value == 1000 * 900000000000000 * 9000000000000000000 // (3000000000 * 9000000000000000007)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
