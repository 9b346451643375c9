"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report, or other.
One small machine per kind of cue reads these symbols; their composition is a
single machine that reads a clause once and ends in a state such as "insult
at a target, negated".  A document's score is a logistic function of the
weights of its matched clauses, so an insult that is denied or only reported
counts as labelled examples say it should.

Which words insult is learned from labelled documents as word beginnings, so
inflected forms are found in languages for which no word list is given.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import shingle_hashes, text_bytes, word_hashes
from .rows import stored, whole_text
from .tokens import text_blocks

# Cue words in English, French, Spanish and German.
CUES = {
    "threat": "kill hurt destroy tuer frapper matar golpear töten schlagen",
    "target": "you your he she they him her them tu vous toi il elle ils usted tú ellos du dich ihr sie er",
    "negation": "not never no isn't aren't wasn't don't ne pas jamais nunca jamás nicht kein keine nie",
    "report": "said says wrote called quote quoted dit disait appelle dijo llamó sagte nannte",
}
SYMBOL = {word: cue for cue, words in CUES.items() for word in words.split()}
CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
PREFIX_LENGTHS = range(4, 10)
MOST_STRENGTH = 12.0


@dataclass(frozen=True)
class Machine:
    """A deterministic finite-state machine; a symbol without an arc leaves the state as it is."""

    arcs: dict[tuple, tuple]
    start: tuple = (0,)

    def step(self, state: tuple, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), state)

    def __matmul__(self, other: Machine) -> Machine:
        """The composition: both machines read the same symbols, and the states are pairs."""
        symbols = {s for _, s in self.arcs} | {s for _, s in other.arcs}
        start = self.start + other.start
        arcs, todo = {}, [start]
        seen = {start}
        while todo:
            state = todo.pop()
            one, two = state[:len(self.start)], state[len(self.start):]
            for symbol in symbols:
                to = self.step(one, symbol) + other.step(two, symbol)
                if to != state:
                    arcs[state, symbol] = to
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return Machine(arcs, start)


def once(symbol: str) -> Machine:
    """Whether ``symbol`` has occurred."""
    return Machine({((0,), symbol): (1,)})


def before_abuse(symbol: str) -> Machine:
    """Whether ``symbol`` stands before the first insult or threat: 1 while waiting, 2 once it applies."""
    return Machine({((0,), symbol): (1,), ((1,), "insult"): (2,), ((1,), "threat"): (2,),
                    ((0,), "insult"): (3,), ((0,), "threat"): (3,)})


GRAMMAR = once("insult") @ once("threat") @ once("target") @ before_abuse("negation") @ before_abuse("report")


def alternatives(words: list[str]) -> str:
    """A regular expression for any of ``words``, longest first, that shares their common beginnings."""
    branches: dict[str, list[str]] = {}
    for word in words:
        if word:
            branches.setdefault(word[0], []).append(word[1:])
    body = "|".join(re.escape(c) + alternatives(rest) for c, rest in sorted(branches.items()))
    return f"(?:{body})" + "?" * ("" in words) if body else ""


class Lexicon:
    """Learned beginnings of insulting words, with the weight of evidence of each."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        stems = alternatives(sorted(weights))
        exact = alternatives(CUES["threat"].split())
        self.hit = re.compile(rf"\b(?:{exact}\b" + (f"|{stems}" if stems else "") + ")")
        self.insult = re.compile(stems or r"(?!)")

    def weight(self, word: str) -> float:
        found = self.insult.match(word)
        return self.weights[found[0]] if found else 0.0

    def matched_clauses(self, text: str) -> Counter:
        """Strength of the matches by kind, in lower-cased text.

        Only clauses that hold an insult or a threat are read.  An insult
        counts by its weight, a threat as one.
        """
        found: Counter = Counter()
        end = 0
        for hit in self.hit.finditer(text):
            if hit.start() < end:
                continue
            begin = max(end, max(text.rfind(mark, end, hit.start()) for mark in ".!?;:\n") + 1)
            stop = CLAUSE_END.search(text, hit.end())
            end = stop.start() if stop else len(text)
            state, strength = GRAMMAR.start, 0.0
            for word in WORD.findall(text, begin, end):
                weight = 0.0 if word in SYMBOL else self.weight(word)
                symbol = SYMBOL.get(word) or ("insult" if weight else None)
                strength += weight
                if symbol:
                    state = GRAMMAR.step(state, symbol)
            insulting, threat, target, negated, reported = state
            act = "insult" if insulting else "threat"
            manner = " negated" if negated == 2 else " reported" if reported == 2 else ""
            found[act + manner] += strength if insulting else 1
            found["insult at a target"] += insulting and target
            found["insult with threat"] += insulting and threat
        return found

    def features(self, text: str) -> list[float]:
        found = self.matched_clauses(text.lower())
        return [round(min(float(found[f]), MOST_STRENGTH), 1) for f in FEATURES]


FEATURES = ("insult", "insult negated", "insult reported", "threat", "threat negated", "threat reported",
            "insult at a target", "insult with threat")


def fold(key: str) -> Column:
    """A number that depends only on the id: crc32 of its decimal digits, modulo 3."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3


@dataclass(frozen=True)
class ToxicityModel:
    beginnings: dict[str, float]
    weights: tuple[float, ...]  # the last is the bias


def beginning_counts(examples: DataFrame, least: int, odds: float) -> list:
    """Toxic and clean documents per word beginning and half of ``examples`` (text, toxic, half).

    Only beginnings that stand in ``least`` toxic documents, and ``odds`` times
    as many toxic as clean ones, are returned; others could not be chosen.
    """
    kinds = ("toxic_0", "clean_0", "toxic_1", "clean_1")

    def count(batches):
        for block in text_blocks(batches, "text", 4_000_000):
            seen = {k: Counter() for k in kinds}
            for text, toxic, half in zip(*(c.to_pylist() for c in block.columns), strict=True):
                words = set(WORD.findall(text.lower()))
                seen[f"{'toxic' if toxic else 'clean'}_{half}"].update(
                    {w[:n] for w in words for n in PREFIX_LENGTHS if len(w) >= n})
            every = list(set().union(*seen.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *(pa.array([seen[k][x] for x in every], pa.int64()) for k in kinds)],
                names=["start", *kinds])

    counts = examples.select("text", "toxic", "half").mapInArrow(
        count, "start string, " + ", ".join(f"{k} long" for k in kinds)).groupBy("start").agg(
        *[F.sum(k).alias(k) for k in kinds])
    toxic, clean = F.col("toxic_0") + F.col("toxic_1"), F.col("clean_0") + F.col("clean_1")
    return counts.where((toxic >= least) & (toxic >= clean * odds)).collect()


def evidence_needed(documents: int) -> float:
    """The likelihood ratio that the best of all beginnings would reach by chance.

    There are some hundreds times the square root of the documents.
    """
    return 2 * math.log(200 * math.sqrt(documents))


def without_copies(examples: DataFrame) -> DataFrame:
    """One of the ``examples`` (doc_id, text, toxic) for each group of copies.

    Every word of a toxic document that was copied often would look like an
    insult.  Copies, edited ones too, mostly share the run of five words with
    the smallest hash, and those that do not mostly share the one with the
    largest.  One document is kept for each such run.
    """
    @F.arrow_udf("array<bigint>")
    def sign(texts: pa.Array) -> pa.Array:
        words, at = word_hashes(*text_bytes(texts))
        runs = (shingle_hashes(words[a:b], 5) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
        return pa.array([r[[0, -1]].view(np.int64) if len(r) else [0, 0] for r in runs], pa.list_(pa.int64()))

    signed = examples.withColumn("runs", sign("text"))
    for end in (0, 1):
        signed = signed.groupBy(F.get("runs", F.lit(end)).alias("run")).agg(
            F.min_by(F.struct(*signed.columns), "doc_id").alias("e")).select("e.*")
    return signed.drop("runs")


def chosen_beginnings(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Beginnings whose occurrence tells toxic from clean documents beyond chance, with their log odds.

    ``counts`` has (beginning, toxic documents, clean documents).  A longer
    beginning is listed only if its odds differ from the shorter's.
    """
    if not toxic or not clean:
        return {}
    share = toxic / (toxic + clean)
    chance = evidence_needed(toxic + clean)
    kept: dict[str, float] = {}
    for start, t, c in sorted(counts, key=lambda r: (len(r[0]), r[0])):
        gain = 2 * sum(k * math.log(k / ((t + c) * s)) for k, s in ((t, share), (c, 1 - share)) if k)
        odds = round(math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1)), 2)
        shorter = next((kept[start[:n]] for n in range(len(start) - 1, 0, -1) if start[:n] in kept), 0.0)
        if odds > 1.2 and gain > chance and odds > shorter + 0.5:
            kept[start] = odds
    return kept


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Newton's method for a logistic regression with an L2 penalty on all but the bias.

    Steps are halved until they lower the loss, so it also converges where
    the features separate the classes almost perfectly.
    """
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3

    def loss(w):
        z = x @ w
        return weight @ (np.logaddexp(0, z) - y * z) + ridge @ (w * w) / 2

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        size, now = 1.0, loss(w)
        while size > 1e-9 and loss(w + size * step) > now - 1e-4 * size * (slope @ step):
            size /= 2
        w += size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> ToxicityModel:
    """Fit the grammar's word beginnings and clause weights.

    Uses labelled rows of folds 0 and 2 only, at most about ``max_examples`` of
    them, chosen by a hash of the id.  Null labels are left out; a document with
    contradictory labels counts as toxic.  Without any example the model finds
    nothing toxic.
    """
    marks = labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id") != 1)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_examples / max(marks.count(), 1))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    half = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("half")), F.lit(2)).cast("int").alias("half")
    # The examples are bounded, so they may go to every executor, and what is learned from them to the driver.
    examples = stored(without_copies(docs.select("doc_id", whole_text("text").alias("text")).join(F.broadcast(chosen), "doc_id")).select(
        "text", "toxic", half), "examples")
    sizes = {(r["toxic"], r["half"]): r["count"] for r in examples.groupBy("toxic", "half").count().collect()}
    toxic, clean = (max(1, sizes.get((k, 0), 0) + sizes.get((k, 1), 0)) for k in (1, 0))
    # A beginning that stands in toxic documents only needs so many of them to be chosen from a half.
    least = max(3, math.floor(evidence_needed((toxic + clean) // 2 or 1) / (2 * math.log(1 + clean / toxic)) * 0.8))
    counts = beginning_counts(examples, least, 2 * toxic / clean)

    def beginnings(halves):
        size = lambda toxic: sum(sizes.get((toxic, h), 0) for h in halves)
        rows = [(r["start"], sum(r[f"toxic_{h}"] for h in halves), sum(r[f"clean_{h}"] for h in halves)) for r in counts]
        return chosen_beginnings([r for r in rows if r[1]], size(1), size(0))

    # Clause weights are fitted on documents whose words did not choose the beginnings.
    unseen = {0: Lexicon(beginnings([1])), 1: Lexicon(beginnings([0]))}

    def measure(batches):
        for block in text_blocks(batches, "text"):
            rows = [unseen[h].features(t) for t, h in zip(block.column(0).to_pylist(), block.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), block.column(1)], names=["x", "toxic"])

    rows = examples.mapInArrow(measure, "x array<double>, toxic int").groupBy("x", "toxic").count().collect()
    if not rows:
        return ToxicityModel({}, (0.0,) * len(FEATURES) + (-4.0,))
    weights = fit_logistic(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows]),
                           np.array([r["count"] for r in rows], float))
    return ToxicityModel(beginnings([0, 1]), tuple(weights.tolist()))


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, a number from 0 to 1, for every row.  Null texts count as empty."""
    lexicon, weights = Lexicon(model.beginnings), np.array(model.weights)

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        x = np.array([lexicon.features(t) for t in texts.to_pylist()]).reshape(-1, len(FEATURES))
        return pa.array(1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))))

    return docs.withColumn(column, rate(whole_text("text")))
