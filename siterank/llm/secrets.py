"""Secret scan: known credential patterns, and a randomness test battery for the rest.

Long strings without spaces are tested for randomness.  Their encoding is
inferred from the characters used; a chi-squared statistic measures how even
the alphabet is used, a runs statistic how often the kind of character
changes, and the lag-one serial correlation whether neighbours depend on each
other.  The first two give p-values under the hypothesis of ordinary text;
strings with a strong serial correlation (counters, alphabets) are ruled out.
Longer strings carry more evidence, so false discoveries are controlled
separately for each length class over all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import release_memory, row_key, small_side, whole_text
from .tokens import text_blocks

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
DENSE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
MIN_RANDOM = 20

# Encodings by the characters they use: alphabet, and excess of the squared letter frequencies of
# ordinary strings over a uniform alphabet, per character.
ENCODINGS = (
    ("0123456789abcdef", 0.6),
    ("0123456789ABCDEF", 0.6),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 1.4),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-", 3.2),
)
LENGTH_CLASS = 8
LENGTH_CLASSES = 16
BINS_PER_DECADE = 10
MAX_DECADES = 30


def character_kinds(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("ascii"), np.uint8)
    return np.select([codes < 48, codes < 58, codes < 91, codes == 95], [3, 0, 1, 3], 2)


def randomness(text: str) -> float:
    """-log10 of the p-value of ``text`` being ordinary; 0 for strings that cannot be told apart."""
    kinds = character_kinds(text)
    changes = int(np.count_nonzero(np.diff(kinds)))
    if changes < 3:
        return 0.0
    n, used = len(text), set(text)
    alphabet, excess = next(e for e in ENCODINGS if used <= set(e[0]))
    place = np.array([alphabet.index(c) for c in text])
    counts, size = np.bincount(place, minlength=len(alphabet)), len(alphabet)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    even = (chi - (size - 1) - n * excess) / math.sqrt(2 * (size - 1) + 4 * n * excess)
    spread = place - place.mean()
    power = float(spread @ spread)
    if not power or abs(float(spread[1:] @ spread[:-1]) / power) * math.sqrt(n) > 3.3:
        return 0.0
    # Ordinary strings change between letters, digits and signs once in about ten characters.
    mean = 1 + n / 10
    runs = (changes - mean) / math.sqrt(mean)
    tail = lambda z: max(0.5 * math.erfc(z / math.sqrt(2)), 1e-300)
    joint = -math.log(tail(-even)) - math.log(tail(runs))  # Fisher's method for two tests
    return max(0.0, (joint - math.log1p(joint)) / math.log(10))


def spans_of(text: str) -> tuple[list[dict], list[dict]]:
    """Known spans, and candidates for random strings with their score."""
    known, dense = [], [m.span() for m in DENSE.finditer(text)]
    add = lambda kind, at: known.append({"start": at[0], "kind": KINDS.index(kind), "end": at[1]})
    folded = text.lower()
    if any(hint in folded for hint in ASSIGN_HINTS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                add("assign", m.span())
    candidates = []
    for start, end in dense:
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            for m in pattern.finditer(text, start, end):
                add(kind, m.span())
        if end - start >= MIN_RANDOM:
            candidates.append({"start": start, "end": end, "score": randomness(text[start:end])})
    return known, candidates


SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
CANDIDATE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for block in text_blocks(batches, "text"):
        found = [spans_of(t) for t in block.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.array([k for k, _ in found], pa.list_(SPAN)),
             pa.array([c for _, c in found], pa.list_(CANDIDATE))], names=["key", "known", "candidates"])


def length_class(span: Column) -> Column:
    return F.least(F.floor((span["end"] - span["start"]) / LENGTH_CLASS), F.lit(LENGTH_CLASSES - 1)).cast("int")


def discovery_thresholds(found: DataFrame, rate: float) -> list[float]:
    """Per length class, the least score at which the expected share of false discoveries is ``rate``.

    Benjamini-Hochberg over a histogram of all scores, whose size is fixed.
    """
    span = F.col("span")
    last = BINS_PER_DECADE * MAX_DECADES
    bins = found.select(F.explode("candidates").alias("span")).groupBy(
        length_class(span).alias("class"),
        F.least(F.floor(span["score"] * BINS_PER_DECADE), F.lit(last)).cast("int").alias("bin")).count().collect()
    counts = np.zeros((LENGTH_CLASSES, last + 1))
    for row in bins:
        counts[row["class"], row["bin"]] = row["count"]
    reached = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    scores = np.arange(last + 1) / BINS_PER_DECADE
    passed = (reached > 0) & (reached[:, :1] * 10.0 ** -scores <= rate * reached)
    return [float(scores[p.argmax()]) if p.any() else math.inf for p in passed]


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.001, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per input row: ``key`` and ``spans``, an array of (start, kind, end).

    Positions count characters, ends are exclusive, and ``kind`` is an index
    into KINDS.  Spans are sorted by start, then kind.  A null text counts as
    empty and has none.  Random strings that overlap a known span are left
    out.  The thresholds depend on all rows given.
    """
    kind = docs.schema[key].dataType.simpleString()
    found = materialize(docs.select(F.col(key).alias("key"), whole_text(text).alias("text")).mapInArrow(
        scan, f"key {kind}, known array<struct<start:bigint,kind:int,end:bigint>>, "
              "candidates array<struct<start:bigint,end:bigint,score:double>>"))
    limits = F.array(*[F.lit(x) for x in discovery_thresholds(found, false_discovery_rate)])
    apart = lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    random = F.filter("candidates", lambda c: (c["score"] >= F.get(limits, length_class(c))) & apart(c))
    random = F.transform(random, lambda c: F.struct(
        c["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), c["end"].alias("end")))
    return found.select(F.col("key").alias(key), F.array_sort(F.concat("known", random)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]", false_discovery_rate: float = 0.001) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and ``n_chars`` set to match.

    All rows and columns stay; texts without a secret, null ones included, are
    unchanged.  Overlapping spans become one mark.
    """
    keyed = docs.withColumn("_key", row_key())
    found = materialize(find_secrets(keyed, false_discovery_rate, key="_key").where(F.size("spans") > 0)
                        .dropDuplicates(["_key"]).select("_key", F.col("spans").alias("_spans")))

    def cut(done, span):
        begins = span["start"] >= done["at"]
        plain = F.substring("text", (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.when(begins, F.concat(done["text"], plain, F.lit(mark))).otherwise(done["text"]).alias("text"),
                        F.greatest(span["end"], done["at"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    joined = keyed.join(small_side(found, 200), "_key", "left").withColumn("_cut", F.aggregate("_spans", start, cut))
    rest = F.substring("text", (F.col("_cut.at") + 1).cast("int"), F.char_length("text"))
    out = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
        F.concat("_cut.text", rest)))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(length))
    return out.select(*docs.columns)
