"""Removal of passages that an earlier document already contains, by doubling window lengths.

A window is a run of consecutive words.  Windows of half the wanted length are
counted first, and only those that occur in several documents are extended to
the wanted length, which shows what to remove.  To learn how long the repeated
passages are, windows that repeat are extended again to twice their length,
and so on until none is left.

Two things keep the first count small.  Of the half-length windows inside a
window, the one with the smallest hash stands for it: equal windows choose
equal ones, so nothing is missed.  And of equal texts only the earliest is
looked into, as the others repeat it from end to end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .hashing import FACTORS, mix, text_bytes, word_hashes
from .repeats import sliding_minimum
from .rows import stored, whole_text
from .tokens import text_blocks

TEXT = ["id", "version"]  # a row's key and the hash of its text
PAIR = ["left", "right"]  # a window is known by the hashes of its two halves, of 64 and 32 bits


def half_of(window: int) -> int:
    """Length of a half window; the halves of an odd window share a word."""
    return (window + 1) // 2


def half_windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    total = np.full(len(words) - size + 1, size, np.uint64)
    for j in range(size):
        total += words[j:len(words) - size + 1 + j] * FACTORS[j % len(FACTORS)] * np.uint64(2 * (j // len(FACTORS)) + 1)
    return mix(total)


def _representatives(texts: DataFrame, window: int) -> DataFrame:
    """``texts`` of a window or more, with the hashes of the half windows that stand for their windows."""
    half = half_of(window)

    def choose(batches):
        for block in text_blocks(batches, "text"):
            words, at = word_hashes(*text_bytes(block.column(2)), fold=False)
            long = np.flatnonzero(np.diff(at) >= window)
            chosen = [np.unique(sliding_minimum(half_windows(words[at[i]:at[i + 1]], half), window - half + 1))
                      for i in long.tolist()]
            ends = np.cumsum([0, *map(len, chosen)])
            anchors = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                np.concatenate([np.zeros(0, np.uint64), *chosen]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c).take(pa.array(long)) for c in (0, 1, 3)), pa.array(np.diff(at)[long]), anchors],
                names=["id", "version", "digest", "n_words", "anchors"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "version", "text", F.sha2("text", 256).alias("digest")).mapInArrow(
        choose, f"id {kind}, version long, digest string, n_words long, anchors array<long>")


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """All windows of ``texts`` (id, version, text, anchors) for which one of the row's anchors stands."""
    half = half_of(window)

    def extend(batches):
        for block in text_blocks(batches, "text"):
            words, at = word_hashes(*text_bytes(block.column(2)), fold=False)
            for i, anchors in enumerate(block.column(3).to_pylist()):
                parts = half_windows(words[at[i]:at[i + 1]], half)
                least = sliding_minimum(parts, window - half + 1)
                start = np.flatnonzero(np.isin(least, np.array(anchors, np.int64).view(np.uint64)))
                row = pa.array(np.full(len(start), i))
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(row), block.column(1).take(row), pa.array(start, pa.int32()),
                     pa.array(parts[start].view(np.int64)), pa.array((parts[start + window - half] >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    names=["id", "version", "start", "left", "right"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(extend, f"id {kind}, version long, start int, left long, right int")


def _in_several(rows: DataFrame, by: list[str]) -> DataFrame:
    """``by`` and the first id, for values that occur under more than one id.

    Written out, so that joins with it read plain shuffles, which AQE can
    split where one value is very common.
    """
    return materialize(rows.groupBy(*by).agg(F.min("id").alias("first"), F.max("id").alias("last"))
                       .where("first < last").drop("last"))


def candidate_windows(texts: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Windows that may repeat an earlier text in part, and the texts (id, version, n_words) that repeat one as a whole.

    ``texts`` has id, version and text, without nulls.
    """
    sketches = stored(_representatives(texts, window), "sketches")
    earliest = stored(sketches.groupBy("digest").agg(F.min(F.struct("id", "version", "anchors")).alias("row")), "texts")
    copies = sketches.select(*TEXT, "digest", "n_words").join(
        earliest.select("digest", F.col("row.id").alias("first")), "digest").where("id > first").select(*TEXT, "n_words").distinct()
    occurrences = earliest.select("row.id", "row.version", F.explode("row.anchors").alias("anchor"))
    shared = occurrences.join(_in_several(occurrences, ["anchor"]), "anchor").groupBy(*TEXT).agg(
        F.collect_list("anchor").alias("anchors"))
    return stored(_windows(texts.join(shared, TEXT).select(*TEXT, "text", "anchors"), window), "windows"), copies


def passage_lengths(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``longest`` of every row that repeats ``window`` words or more of a row with a smaller key.

    ``longest`` is the greatest of ``window``, twice that, and so on, at which
    a run of words repeats an earlier row.  Nulls are treated as by
    ``remove_repeated_passages``; rows that share a key give one row.
    """
    texts = _texts(docs, key, text).where("id is not null")
    windows, copies = candidate_windows(texts, window)
    doublings = F.floor(F.log2(F.col("n_words") / window) + 1e-9)
    found, length = copies.select("id", (F.pow(F.lit(2), doublings) * window).cast("long").alias("longest")), window
    while True:
        alive = stored(windows.join(_in_several(windows, PAIR), PAIR), "repeated")
        if alive.isEmpty():
            return found.groupBy("id").agg(F.max("longest").alias("longest")).withColumnRenamed("id", key)
        found = found.unionByName(alive.where("id > first").select("id", F.lit(length).cast("long").alias("longest")).distinct())
        after = alive.select(*TEXT, (F.col("start") - length).alias("start"), F.hash(*PAIR).alias("next"))
        windows = stored(alive.join(after, [*TEXT, "start"]).select(
            *TEXT, "start", F.xxhash64(*PAIR).alias("left"), F.col("next").alias("right")), "windows")
        length *= 2


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("version"), whole_text(text).alias("text"))


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, n_words, spans and kept.

    Words are separated by ASCII white space.  Every word in a run of
    ``window`` words that also starts in a row with a smaller key is removed;
    ``spans`` are the maximal removed stretches (start, end) in words and
    ``kept`` the other words, joined by single spaces.

    A null text has no words.  Rows with a null key are kept whole and match
    nothing.  Rows that share a key do not repeat each other.
    """
    texts = _texts(docs, key, text)
    windows, copies = candidate_windows(texts.where("id is not null"), window)
    part = windows.join(_in_several(windows, PAIR), PAIR).where("id > first").groupBy(*TEXT).agg(F.collect_set("start").alias("starts"))
    decided = part.withColumn("whole", F.lit(False)).unionByName(
        copies.select(*TEXT, F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("whole")))

    def cut(batches):
        for block in text_blocks(batches, "text"):
            counts, spans, kept = [], [], []
            for content, starts, whole in zip(*(block.column(c).to_pylist() for c in (1, 2, 3)), strict=True):
                words = content.split()  # bytes split at ASCII white space only
                edges = np.zeros(len(words) + 1, np.int64)
                if whole:
                    edges[0], edges[-1] = 1, -1
                elif starts:
                    edges[starts] += 1
                    edges[np.array(starts) + window] -= 1
                gone = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                bounds = [0, *turns, len(words)]
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)])
                kept.append(b" ".join(w for a, b in zip(bounds[::2], bounds[1::2], strict=True) for w in words[a:b]))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return texts.join(decided, TEXT, "left").select("id", F.col("text").cast("binary"), "starts", "whole").mapInArrow(
        cut, f"id {kind}, n_words long, spans array<struct<start:bigint,end:bigint>>, kept string").withColumnRenamed("id", key)
