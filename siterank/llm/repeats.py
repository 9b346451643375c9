"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is compared only with strings around the same
anchor: of all its substrings of ``gram`` bytes, the one with the smallest
hash.  Equal strings have equal anchors at equal places, so nothing is missed.
Around a repeated anchor the text is kept as a context.  Equal contexts are
repeats as a whole and are counted, not compared.

Different contexts of one anchor are compared with an enhanced suffix array:
the suffixes that start at the anchors in sorted order, with the lengths of
common prefixes of neighbours.  A stack scan turns those into the tree of
common-prefix intervals.  In every interval, the contexts' common extensions
to the left show how far each occurrence reaches; where they differ, the
repeat is maximal.  Anchors with very many different contexts are resolved by
counting window hashes instead, which needs no group in one place.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .hashing import mix, text_bytes
from .rows import row_key, small_side, whole_text
from .tokens import text_blocks

CHUNK = 1 << 20  # bytes of a text that are hashed at once
PLACE = np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base % (1 << 64), np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


POWERS, INVERSES = powers(BASE, CHUNK + 4096), powers(pow(BASE, -1, 1 << 64), CHUNK + 4096)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * INVERSES[start])


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` values."""
    count = len(values) - size + 1
    rows = np.concatenate([values, np.full(-len(values) % size, 2 ** 64 - 1, np.uint64)]).reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[size - 1:size - 1 + count])


def anchors_of(data: np.ndarray, length: int, gram: int) -> list[np.ndarray]:
    """Per anchor: hash, place, first and last window that it stands for, and a hash of all their bytes."""
    found = []
    for base in range(0, len(data) - length + 1, CHUNK):
        part = data[base:base + CHUNK + length - 1]
        sums, grams = prefix_sums(part), np.arange(len(part) - gram + 1)
        hashes = substring_hashes(sums, grams, grams + gram)
        least = sliding_minimum((hashes & ~PLACE) | grams.astype(np.uint64), length - gram + 1)
        low = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        high = np.append(low[1:], len(least)) - 1
        at = (least[low] & PLACE).astype(np.int64)
        whole = mix(substring_hashes(sums, low, high + length) + (at - low).astype(np.uint64) * np.uint64(4096)
                    + (high - low).astype(np.uint64))
        found.append([hashes[at].view(np.int64), at + base, low + base, high + base, whole.view(np.int64)])
    return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5


def common_prefixes(sorted_texts: list[bytes]) -> np.ndarray:
    """Length of the common prefix of each text with the one before it; 0 for the first."""
    out = [0]
    for a, b in zip(sorted_texts, sorted_texts[1:]):
        size = min(len(a), len(b))
        if a[:size] == b[:size]:
            out.append(size)
        else:
            out.append(int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax()))
    return np.array(out)


def intervals(prefixes: list[int]) -> list[tuple[int, int, int]]:
    """The common-prefix intervals (length, first, last) of a suffix array, by one scan with a stack."""
    found, stack = [], []
    for k, length in enumerate([*prefixes[1:], 0], 1):
        first = k - 1
        while stack and stack[-1][0] > length:
            size, first = stack.pop()
            found.append((size, first, k - 1))
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


def repeated_around(contexts: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For contexts of one anchor (bytes, anchor's place), the repeated stretches relative to the anchor."""
    right = sorted(range(len(contexts)), key=lambda i: contexts[i][0][contexts[i][1]:])
    lefts = [text[:at][::-1] for text, at in contexts]
    left = sorted(range(len(contexts)), key=lefts.__getitem__)
    left_common = common_prefixes([lefts[i] for i in left])
    place = np.empty(len(left), np.int64)
    place[left] = np.arange(len(left))
    found: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for reach, first, last in intervals(common_prefixes([contexts[i][0][contexts[i][1]:] for i in right]).tolist()):
        members = np.array(right[first:last + 1])
        members = members[np.argsort(place[members])]
        spots = place[members]
        # Between two places in sorted order, the common extension is the least of the neighbours' ones.
        between = np.minimum.reduceat(left_common[:spots[-1] + 1], spots[:-1] + 1)
        extension = np.maximum(np.append(between, 0), np.insert(between, 0, 0))
        for i, back in zip(members.tolist(), extension.tolist(), strict=True):
            if back + reach >= length:
                found[i].append((-back, reach))
    return found


def _stretches(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated stretches of contexts (hash, whole, ahead, context), by the suffix arrays of their anchors."""
    def compare(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for anchor, group in groupby(rows, key=lambda r: r[0]):
            members = list(group)
            found = repeated_around([(r[3], r[2]) for r in members], length)
            made = [(anchor, r[1], a, b) for r, spans in zip(members, found, strict=True) for a, b in spans]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*made, strict=True)],
                                                 names=["hash", "whole", "from", "to"])

    return contexts.select("hash", "whole", "ahead", "context").repartition("hash").sortWithinPartitions("hash").mapInArrow(
        compare, "hash long, whole long, from long, to long")


def _counted_stretches(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many contexts for one task: windows whose hash occurs twice."""
    def windows(batches):
        for batch in batches:
            for anchor, whole, ahead, context in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                start = np.arange(len(context) - length + 1)
                hashes = substring_hashes(prefix_sums(np.frombuffer(context, np.uint8)), start, start + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), anchor)), pa.array(np.full(len(start), whole)), pa.array(start - ahead),
                     pa.array(hashes.view(np.int64))], names=["hash", "whole", "from", "window"])

    rows = contexts.select("hash", "whole", "ahead", "context").mapInArrow(
        windows, "hash long, whole long, from long, window long")
    twice = rows.groupBy("hash", "from", "window").count().where("count > 1").drop("count")
    # Successive windows of a context, a few hundred at most, become one stretch.
    order = Window.partitionBy("hash", "whole").orderBy("from")
    found = rows.join(twice, ["hash", "from", "window"], "left_semi").withColumn("run", F.col("from") - F.row_number().over(order))
    return found.groupBy("hash", "whole", "run").agg(F.min("from").alias("from"), (F.max("from") + length).alias("to")).drop("run")


def repeated_spans(texts: DataFrame, length: int, gram: int, max_contexts: int) -> DataFrame:
    """Stretches (key, start, end) of ``texts`` (key, text) that consist of repeated strings; they may overlap."""
    def anchor_rows(batches):
        for block in text_blocks(batches, "text"):
            data, offsets = text_bytes(block.column(1))
            found = [anchors_of(data[a:b], length, gram) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            keys = block.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))],
                                             names=["key", "hash", "at", "low", "high", "whole"])

    kind = texts.schema["key"].dataType.simpleString()
    anchors = texts.mapInArrow(anchor_rows, f"key {kind}, hash long, at long, low long, high long, whole long")
    repeated = materialize(anchors.groupBy("hash").count().where("count > 1").select("hash"))
    shared = materialize(anchors.join(small_side(repeated), "hash", "left_semi"))

    wholes = shared.groupBy("hash", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(
        F.struct("key", "at", "low", "high")).alias("sample"))
    several = wholes.groupBy("hash").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    open_ = materialize(wholes.join(several, "hash"))
    # One context of each kind is read from its text.
    wanted = materialize(open_.select(F.col("sample.key").alias("key"), "hash", "whole", "sample", "contexts"))
    context = F.substring(F.col("text").cast("binary"), (F.col("sample.low") + 1).cast("int"),
                          (F.col("sample.high") - F.col("sample.low") + length).cast("int"))
    read = materialize(texts.join(wanted, "key").select(
        "hash", "whole", (F.col("sample.at") - F.col("sample.low")).alias("ahead"), "contexts", context.alias("context"))
        .dropDuplicates(["hash", "whole"]))
    few = F.col("contexts") <= max_contexts
    stretches = _stretches(read.where(few), length).unionByName(_counted_stretches(read.where(~few), length))

    copied = wholes.where("copies > 1").select("hash", "whole")
    return shared.join(copied, ["hash", "whole"]).select(
        "key", F.col("low").alias("start"), (F.col("high") + length).alias("end")).unionByName(
        shared.join(stretches.distinct(), ["hash", "whole"]).select(
            "key", (F.col("at") + F.col("from")).alias("start"), (F.col("at") + F.col("to")).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 400, gram: int = 100, max_contexts: int = 4096,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, n_bytes, spans and kept, the remaining UTF-8 bytes.

    Every byte that lies in a string of ``length`` bytes which also starts
    elsewhere, in the same or another row, is removed.  ``spans`` are the
    maximal removed runs (start, end) in bytes.  Repeated rows repeat each
    other.  A null text counts as empty; texts below ``length`` bytes stay
    whole.
    """
    texts = docs.select(row_key(text, key).alias("key"),
                        whole_text(text).alias("text"))
    spans = repeated_spans(texts, length, gram, max_contexts).distinct()
    found = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))

    def cut(batches):
        for batch in batches:
            merged, kept = [], []
            for content, stretches in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                runs: list[list[int]] = []
                for s in stretches or ():
                    if runs and s["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], s["end"])
                    else:
                        runs.append([s["start"], s["end"]])
                edges = [0, *(x for run in runs for x in run), len(content)]
                merged.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in batch.column(1).to_pylist()], pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return texts.join(found, "key", "left").select(F.col("key.id"), F.col("text").cast("binary"), "found").mapInArrow(
        cut, f"id {kind}, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary").withColumnRenamed("id", key)
