"""Fixed phrases of each language: words that follow each other far more often than chance.

Counting every run of words would ship most of the corpus several times.
Instead, counts grow from short to long.  Words are counted first, then pairs
of frequent words.  Only where frequent pairs follow each other can a longer
phrase be frequent; there the text's suffixes are taken, cut to the longest
phrase.

The suffixes are partitioned by the words that they begin with.  A beginning
shared by more suffixes than fit the memory budget is made longer until its
parts fit, and beginnings are put together to groups within the budget.  Each
group then builds the part of the suffix tree below its beginnings on its own:
suffixes in sorted order are the leaves, and the count of a phrase is the
total of the leaves below it.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .rows import small_side, whole_text
from .tokens import text_blocks

FILTER_BITS = 1 << 26
BLOCK_BYTES = 16_000_000
BREAK = b"."  # stands between pieces; it ends a piece itself, so no word holds it
TO_BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", b".........")


def tokens_of(texts: list[bytes]) -> list[bytes]:
    """Lower-cased words (A-Z only) of all texts in order, with BREAK after each piece."""
    joined = b".".join(texts).lower().translate(TO_BREAKS)
    return joined.replace(BREAK, b" . ").split() + [BREAK]  # only spaces and tabs are left to split at


def _by_language(batches):
    """The texts of each language in a block, as (language, tokens)."""
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(block.column(0).to_pylist(), block.column(1).to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, found in texts.items():
            yield lang, tokens_of(found)


def _table(lang: str, phrases: list[bytes], counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
        names=["lang", "phrase", "f"])


class Filter:
    """A set of phrases in a fixed number of bits: it may contain others too, but lacks none of its own."""

    def __init__(self, phrases: DataFrame):
        """``phrases`` has lang and phrase.  What is collected is bounded by the number of bits."""
        rows = phrases.select((F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % FILTER_BITS).alias("place")).select(
            F.floor(F.col("place") / 64).cast("int").alias("at"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
        found = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        bits = np.zeros(FILTER_BITS // 64, np.int64)
        bits[found["at"].to_numpy()] = found["bits"].to_numpy()
        self.shared = phrases.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def has(self, lang: str, phrases: list[bytes]) -> np.ndarray:
        start = zlib.crc32(f"{lang} ".encode())
        place = np.array([zlib.crc32(p, start) for p in phrases], np.int64) % FILTER_BITS
        return (self.shared.value[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


class Coded:
    """Tokens as numbers: ``codes`` into ``words``, with -1 for words that are not in the filter and for breaks."""

    def __init__(self, lang: str, tokens: list[bytes], known: Filter):
        number = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
        self.words = list(number)
        keep = known.has(lang, self.words)
        keep[number[BREAK]] = False
        codes = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
        self.codes = np.where(keep[codes], codes, -1)

    def pairs(self) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Places of pairs of known words, the distinct pairs, the pair at each place, and their counts."""
        at = np.flatnonzero((self.codes[:-1] >= 0) & (self.codes[1:] >= 0))
        distinct, which, count = np.unique(self.codes[at] * len(self.words) + self.codes[at + 1], return_inverse=True, return_counts=True)
        first, second = np.divmod(distinct, len(self.words))
        return at, [self.words[a] + b" " + self.words[b] for a, b in zip(first.tolist(), second.tolist(), strict=True)], which, count


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches):
        for lang, tokens in _by_language(batches):
            seen = Counter(tokens)
            del seen[BREAK]
            yield _table(lang, list(seen), list(seen.values()))

    return texts.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _pair_counts(texts: DataFrame, frequent: Filter) -> DataFrame:
    def count(batches):
        for lang, tokens in _by_language(batches):
            _, pairs, _, counts = Coded(lang, tokens, frequent).pairs()
            yield _table(lang, pairs, counts)

    return texts.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _suffixes(texts: DataFrame, words: Filter, pairs: Filter, longest: int) -> DataFrame:
    """Suffixes (lang, phrase, f) of three to ``longest`` words in which all neighbours are frequent pairs."""
    def cut(batches):
        for lang, tokens in _by_language(batches):
            text = Coded(lang, tokens, words)
            at, names, which, _ = text.pairs()
            linked = np.zeros(len(tokens) + longest, bool)
            linked[at] = pairs.has(lang, names)[which] if names else False
            size = np.ones(len(tokens), np.int64)
            going = np.ones(len(tokens), bool)
            for k in range(longest - 1):
                going &= linked[k:k + len(tokens)]
                size += going
            start = np.flatnonzero(size > 2)
            seen = Counter(b" ".join(tokens[a:a + n]) for a, n in zip(start.tolist(), size[start].tolist(), strict=True))
            yield _table(lang, list(seen), list(seen.values()))

    return texts.mapInArrow(cut, "lang string, phrase string, f long")


def prefix_groups(suffixes: DataFrame, budget: int, longest: int) -> DataFrame:
    """``suffixes`` with the length ``cut`` of the beginning that deals it out, and its ``group``.

    Beginnings have two words, or more where more than ``budget`` suffixes
    share them.  There are at most one such beginning per ``budget`` rows.
    """
    dealt = suffixes.withColumn("cut", F.lit(2))
    beginning = F.expr("substring_index(phrase, ' ', cut)")
    for size in range(2, longest):
        heavy = materialize(dealt.where(F.col("cut") == size).groupBy("lang", beginning.alias("beginning")).count().where(
            F.col("count") > budget).select("lang", "beginning", F.lit(True).alias("heavy")))
        if heavy.isEmpty():
            break
        dealt = dealt.withColumn("beginning", beginning).join(small_side(heavy, 100), ["lang", "beginning"], "left").withColumn(
            "cut", F.col("cut") + F.coalesce(F.col("heavy"), F.lit(False)).cast("int")).drop("beginning", "heavy")
    groups = max(1, -(-2 * suffixes.count() // budget))
    return dealt.withColumn("group", F.pmod(F.xxhash64("lang", beginning), F.lit(groups)))


def subtree(leaves: pa.Table, least: int) -> pa.Table:
    """Phrases of three words and more below a group's beginnings, with the totals of their leaves.

    A phrase shorter than the beginning that dealt it out has more leaves in
    other groups; all others must occur ``least`` times.
    """
    leaves = leaves.sort_by([("lang", "ascending"), ("phrase", "ascending")])
    langs = leaves["lang"].to_pylist()
    paths = [(lang, *p.split(" ")) for lang, p in zip(langs, leaves["phrase"].to_pylist(), strict=True)]
    total = np.concatenate([[0], np.cumsum(leaves["f"].to_numpy())])
    cut = leaves["cut"].to_pylist()
    found: tuple[list, list, list] = ([], [], [])
    for size in range(3, max(map(len, paths), default=0)):
        # Sorted leaves that share their first words stand together; shorter leaves end elsewhere.
        nodes = [p[:size + 1] if len(p) > size else None for p in paths]
        first = [i for i, node in enumerate(nodes) if node and (i == 0 or nodes[i - 1] != node)]
        last = [i for i, node in enumerate(nodes) if node and (i + 1 == len(nodes) or nodes[i + 1] != node)]
        for i, j in zip(first, last, strict=True):
            count = int(total[j + 1] - total[i])
            if count >= least or cut[i] > size:
                found[0].append(nodes[i][0])
                found[1].append(" ".join(nodes[i][1:]))
                found[2].append(count)
    return pa.table([pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.int64())],
                    names=["lang", "phrase", "f"])


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, budget: int = 200_000, text: str = "text",
                  lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases (lang, phrase, f) of one to ``longest`` words that occur ``least`` times, and each language's words (lang, n)."""
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), whole_text(text).cast("binary").alias("text"))
    every = materialize(_word_counts(texts))
    words = every.where(F.col("f") >= least)
    common = Filter(words)
    pairs = materialize(_pair_counts(texts, common).where(F.col("f") >= least))
    suffixes = materialize(_suffixes(texts, common, Filter(pairs), longest))
    longer = prefix_groups(suffixes, budget, longest).select("group", "lang", "phrase", "f", "cut").groupBy("group").applyInArrow(
        lambda leaves: subtree(leaves, least), "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return materialize(words.unionByName(pairs).unionByName(longer)), every.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, budget: int = 200_000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Words are separated by spaces and tabs and never joined across
    punctuation or line ends; A-Z count as lower case.  A phrase of two to
    ``longest`` words that occurs ``a`` times, at least ``least``, is cut in
    two where that explains it best: its parts occur ``l`` and ``r`` times
    among the language's ``n`` words, and ``score`` is 1000 * a * n / (l * r),
    rounded down.  Phrases that always stand inside one longer phrase are
    left out.  Equal scores are ordered by a, then by phrase.

    Null texts are empty; a null language is ``und``.  Repeated rows count
    each time.
    """
    counted, sizes = phrase_counts(docs, least, longest, budget, text, lang)
    split = counted.withColumn("words", F.split("phrase", " "))
    several = split.where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = several.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    count_of = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    # Exact: products of up to 38 digits, divided without a remainder.
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).join(
        sizes, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut"))
    # If a phrase never stands outside a longer one, neither does it outside one with a single word more.
    longer = several.where(F.size("words") > 2).select("lang", "f", F.explode(F.array(
        part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase"))
    free = best.join(longer.groupBy("lang", "phrase").agg(F.max("f").alias("inside")), ["lang", "phrase"], "left").where(
        F.coalesce("inside", F.lit(0)) < F.col("cut.a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return free.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
