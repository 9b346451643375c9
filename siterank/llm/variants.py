"""Spelling variants: words of a vocabulary that differ by one letter, found with a bit-sliced index.

Two words that differ by one inserted, deleted or replaced letter agree in the
first or in the second half of the shorter one.  Words that share a half form
a group, and up to 64 words of a group share a lane: for every position and
letter, one 64-bit number says which of the lane's words have that letter
there.  A word is then compared with a whole lane at once.  Reading it letter
by letter, three sets are kept up to date by bit operations: words that agree
so far, words with one letter replaced, and words with one letter more, whose
positions are shifted by one from there on.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import whole_text
from .tokens import text_blocks

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LANE = 64
MOST_COUNTED = 500_000  # words that a task counts before it passes the counts on


def word_counts(docs: DataFrame, slip: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs, A-Z in lower case.

    With ``slip``, a word loses one letter in about one of ``slip`` documents,
    chosen by a checksum of the key and the word: typing errors whose right
    spelling is known, to measure how well variants are found.  A null text
    has no words, and a null key counts as an empty one.
    """
    def count(batches):
        seen: Counter = Counter()
        for block in text_blocks(batches, "text"):
            for name, content in zip(block.column(0).to_pylist(), block.column(1).to_pylist(), strict=True):
                words = LETTERS.findall(content.lower().decode())  # bytes: A-Z only
                seen.update(words)
                if slip:
                    start = zlib.crc32(f"{name or ''}:".encode())
                    for word in set(words):
                        sign = zlib.crc32(word.encode(), start)
                        if sign % slip == 0:
                            times, at = words.count(word), sign % len(word)
                            seen[word] -= times
                            seen[word[:at] + word[at + 1:]] += times
            if len(seen) > MOST_COUNTED:
                yield _counted(seen)
                seen.clear()
        yield _counted(seen)

    return docs.select(F.col(key).cast("string").alias("key"), whole_text(text).cast("binary").alias("text")).mapInArrow(
        count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def _counted(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])


def _groups(words: DataFrame, block_words: int) -> DataFrame:
    """``words`` once for every group that they belong to, with the blocks of the group that they are compared in.

    A group holds the words of ``size`` letters, which are compared, and those
    with one letter more that share the half.  Groups of more than
    ``block_words`` words are compared block by block.
    """
    length = F.length("word")
    size = F.explode(F.array(length, length - 1)).alias("size")
    half = lambda size: F.floor(size / 2).cast("int")
    first = F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half(F.col("size"))).alias("half"))
    last = F.struct(F.lit(1).alias("side"), F.substring("word", length - (F.col("size") - half(F.col("size"))) + 1, length).alias("half"))
    members = words.select("word", "n", size).select(
        "word", "n", "size", F.explode(F.array(first, last)).alias("part")).select("word", "n", "size", "part.*")
    group = ["size", "side", "half"]
    large = materialize(members.groupBy(*group).count().where(F.col("count") > block_words).select(
        *group, F.ceil(F.col("count") / block_words).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    pairs = lambda make: F.transform(every, make)
    placed = members.join(large, group, "left").withColumn("own", own)
    return placed.select(*group, "word", "n", F.explode(F.concat(
        pairs(lambda b: F.struct(F.lit(True).alias("indexed"), b.alias("asking"), F.col("own").alias("held"))),
        F.when(length == F.col("size"), pairs(lambda b: F.struct(
            F.lit(False).alias("indexed"), F.col("own").alias("asking"), b.alias("held")))).otherwise(F.array()))).alias("place")).select(
        *group, "word", "n", "place.*")


class LaneIndex:
    """For every lane, position and letter, which of the lane's words have that letter there, as 64 bits."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, lanes: np.ndarray, slots: np.ndarray):
        """``letters`` holds the words' letters one after the other."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.width = int(lengths.max(initial=0)) + 2
        keys = self.key(lanes[word], position, letters)
        order = np.argsort(keys, kind="stable")
        self.keys, start = np.unique(keys[order], return_index=True)
        bits = np.uint64(1) << slots[word][order].astype(np.uint64)
        self.bits = np.bitwise_or.reduceat(bits, start) if len(start) else bits

    def key(self, lanes, position, letters) -> np.ndarray:
        return (lanes * self.width + position) * 256 + letters

    def having(self, lanes: np.ndarray, position: int, letters: np.ndarray) -> np.ndarray:
        """Words of each lane that have the letter at ``position``."""
        wanted = self.key(lanes, position, letters)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.bits[at], np.uint64(0))


def near_in_lanes(index: LaneIndex, queries: np.ndarray, lanes: np.ndarray, longer: np.ndarray, second_half: bool) -> np.ndarray:
    """The words of each lane, as bits, that differ by one letter from the query of the same row.

    ``queries`` has a row of letters per query, all of one length.  ``longer``
    marks each lane's words with one letter more.  In groups by the second
    half, words that share the first half too are left to the other group.
    """
    size = queries.shape[1]
    same = np.full(len(lanes), np.uint64(2 ** 64 - 1))
    replaced = np.zeros(len(lanes), np.uint64)
    inserted = np.zeros(len(lanes), np.uint64)
    elsewhere = np.zeros(len(lanes), np.uint64)
    for position in range(size):
        if second_half and position == size // 2:
            elsewhere = same.copy()
        here = index.having(lanes, position, queries[:, position])
        shifted = index.having(lanes, position + 1, queries[:, position])
        inserted = (inserted | same) & shifted
        replaced = (replaced & here) | (same & ~here)
        same &= here
    return ((replaced & ~longer) | ((inserted | same) & longer)) & ~elsewhere


def _pairs(words: list[str], groups: np.ndarray, indexed: np.ndarray, size: int, second_half: bool):
    """Near pairs (row of the query, row of the other word) among rows sorted by group."""
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    held, asking = np.flatnonzero(indexed), np.flatnonzero(~indexed)
    if not len(held) or not len(asking):
        return np.zeros((2, 0), np.int64)
    # Lanes: a group's words fill one lane after the other.
    number = groups[held]
    new = np.flatnonzero(np.diff(number, prepend=-1))
    rank = np.arange(len(held)) - np.repeat(new, np.diff(new, append=len(held)))
    starts_lane = rank % LANE == 0
    lane = np.cumsum(starts_lane) - 1
    slot = rank % LANE
    begin = np.cumsum(lengths) - lengths
    own = np.concatenate([letters[begin[i]:begin[i] + lengths[i]] for i in held.tolist()])
    index = LaneIndex(own, lengths[held], lane, slot)
    full, longer = np.zeros((2, lane[-1] + 1), np.uint64)
    np.bitwise_or.at(full, lane, np.uint64(1) << slot.astype(np.uint64))
    np.bitwise_or.at(longer, lane, (lengths[held] > size).astype(np.uint64) << slot.astype(np.uint64))
    # Each query meets all lanes of its group.
    lane_group = number[starts_lane]
    low, high = np.searchsorted(lane_group, groups[asking]), np.searchsorted(lane_group, groups[asking], "right")
    query = np.repeat(np.arange(len(asking)), high - low)
    lanes = np.arange(len(query)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[query]
    table = letters[begin[asking][:, None] + np.arange(size)]
    lane_start = np.flatnonzero(starts_lane)
    found = []
    for k in range(0, len(query), 1 << 18):
        q, l = query[k:k + (1 << 18)], lanes[k:k + (1 << 18)]
        near = near_in_lanes(index, table[q], l, longer[l], second_half) & full[l]
        some = np.flatnonzero(near)
        row, bit = np.nonzero(np.unpackbits(near[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found.append(np.stack([asking[q[some[row]]], held[lane_start[l[some[row]]] + bit]]))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def near_words(words: DataFrame, block_words: int = 20_000) -> DataFrame:
    """All pairs (word, other, other_n) of ``words`` (word, n) that differ by one letter, in both directions."""
    group = ["size", "side", "half", "asking", "held"]

    def compare(batches):
        """Rows arrive sorted by group; a piece of the table ends where a group does."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            number = _numbers(table.select(group))
            # All of the last group's rows, at most two blocks of words, wait for the next batch.
            last = int(np.searchsorted(number, number[-1])) if table.num_rows else 0
            rest = table.slice(last)
            yield from compared(table.slice(0, last), number[:last])
        if rest is not None and rest.num_rows:
            yield from compared(rest, np.zeros(rest.num_rows, np.int64))

    def compared(table, number):
        sizes, sides = table["size"].to_numpy(), table["side"].to_numpy()
        kind = sizes.astype(np.int64) * 2 + sides
        cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)] if len(kind) else []
        for a, b in zip(cuts, cuts[1:]):
            part = table.slice(a, b - a)
            texts, counts = part["word"].to_pylist(), part["n"].to_numpy()
            query, other = _pairs(texts, number[a:b], part["indexed"].to_numpy(zero_copy_only=False), int(sizes[a]), bool(sides[a]))
            # Longer words do not ask themselves, so their pairs are turned round.
            sized = np.array([len(t) for t in texts])
            turn = sized[other] > sizes[a]
            column, n = part["word"].combine_chunks(), pa.array(counts)
            one, two = np.concatenate([query, other[turn]]), np.concatenate([other, query[turn]])
            for k in range(0, len(one), 100_000):
                x, y = pa.array(one[k:k + 100_000]), pa.array(two[k:k + 100_000])
                yield pa.RecordBatch.from_arrays([column.take(x), column.take(y), n.take(y)], names=["word", "other", "other_n"])

    rows = _groups(words, block_words)
    return rows.repartition(*[F.col(c) for c in group]).sortWithinPartitions("size", "side", "half", "asking", "held").mapInArrow(
        compare, "word string, other string, other_n long")


def _numbers(keys: pa.Table) -> np.ndarray:
    """Number of the run of equal rows that each row of a sorted table belongs to."""
    new = np.zeros(keys.num_rows, bool)
    for column in keys.columns:
        codes = column.combine_chunks().dictionary_encode().indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(new)


def followed(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, the last word that the forms lead to.

    Every word follows its root's root until nothing changes, so chains are
    halved each time.
    """
    roots = materialize(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        nexts = roots.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = materialize(roots.join(nexts, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word's usual form: word, form, root, n, n_near, form_n.

    ``counts`` has word, of Latin letters up to U+00FF, and n.  Words of
    fewer than ``least_letters`` letters or ``least_count`` occurrences are
    left out.  Of the words that differ by one letter (``n_near`` of them),
    the most frequent one, and of equally frequent ones the first in code-point
    order, is the form if it occurs ``ratio`` times as often; else the form is
    null.  ``root`` is where following forms ends.
    """
    words = materialize(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    usual: Column = -F.col("best.less") >= ratio * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    return forms.join(followed(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
