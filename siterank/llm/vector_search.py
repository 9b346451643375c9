"""Approximate nearest neighbours with an adaptive scan over dimensions.

Vectors are grouped into lists around centres.  A query looks into the lists
with the nearest centres.  There its distances are accumulated over blocks of
randomly rotated dimensions; after each block a hypothesis test compares the
partial distance with the best distances so far, and candidates that are
almost surely too far are abandoned without reading their other dimensions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .rows import small_side

MAX_SAMPLE = 20_000  # vectors from which the centres are fitted
MAX_LISTS = 4_096
LIST_ROWS = 20_000  # longer lists are scanned in parts


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``vector`` (as double) of vectors that have a direction: no null or non-finite part, not all zero."""
    v = F.col(vector)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col(key).isNotNull() & v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0)).select(
        F.col(key).alias("key"), v.cast("array<double>").alias("vector"))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Lloyd's algorithm; a centre that loses all its vectors stays where it is."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].copy()
    for _ in range(rounds):
        nearest = nearest_lists(sample, centres, 1)[:, 0]
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_lists(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest centres of each vector, nearest first."""
    found = []
    for k in range(0, len(vectors), 1024):
        far = (centres ** 2).sum(axis=1)[None] - 2 * vectors[k:k + 1024] @ centres.T
        part = np.argpartition(far, min(count, far.shape[1]) - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(part, np.argsort(np.take_along_axis(far, part, 1), axis=1, kind="stable"), 1))
    return np.concatenate(found) if found else np.zeros((0, count), np.int64)


def adaptive_scan(query: np.ndarray, rows: np.ndarray, neighbours: int, block: int, caution: float) -> np.ndarray:
    """Numbers of the rows that may be among the nearest; both sides are rotated.

    The first rows give a threshold.  After d of D dimensions a row is
    abandoned if its partial distance, scaled to D, exceeds the threshold by
    the factor (1 + caution / sqrt(d)) squared.
    """
    size = rows.shape[1]
    if len(rows) <= neighbours:
        return np.arange(len(rows))
    probe = ((rows[:4 * neighbours] - query) ** 2).sum(axis=1)
    limit = np.partition(probe, neighbours - 1)[neighbours - 1] if len(probe) >= neighbours else np.inf
    alive, partial = np.arange(len(rows)), np.zeros(len(rows))
    for start in range(0, size, block):
        end = min(start + block, size)
        partial = partial + ((rows[alive, start:end] - query[start:end]) ** 2).sum(axis=1)
        slack = (1 + caution / np.sqrt(end)) ** 2 if end < size else 1 + 1e-9
        near = partial * size / end <= limit * slack
        alive, partial = alive[near], partial[near]
    return alive


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, key: str = "vec_id",
                       vector: str = "embedding", probe_share: float = 0.8, block: int = 16, caution: float = 2.1) -> DataFrame:
    """Per query its nearest rows: query_id, rank from 1, ``key`` and score, the Euclidean distance.

    ``queries`` has the same columns as ``vectors``; a row is no neighbour of
    a query with its own key.  Ties go to the smaller key.  Unusable vectors
    (null, zero, or with null or non-finite parts) take no part.  A query that
    finds fewer than ``neighbours`` rows in its lists is compared with all
    rows.  All usable vectors must have the same length.  ``probe_share`` is
    the share of the lists that a query looks into; near vectors without
    clusters are spread over most lists, so it is high.
    """
    rows, asked = materialize(usable(vectors, key, vector)), materialize(usable(queries, key, vector))
    total = rows.count()
    if not total:
        return rows.select(F.col("key").alias("query_id"), F.lit(1).alias("rank"), F.col("key").alias(key),
                           F.lit(0.0).alias("score"))  # no rows
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("key")).select("vector").limit(MAX_SAMPLE).collect()])
    lists = int(min(MAX_LISTS, max(1, np.sqrt(total) / 4)))
    centres = fit_centres(sample, lists)
    lists = len(centres)
    probes = math.ceil(lists * probe_share)
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(sample.shape[1],) * 2))[0]

    def assign(count):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    near = nearest_lists(np.array(batch.column(1).to_pylist()), centres, count)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), batch.column(1), pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                        names=["key", "vector", "lists"])
        return run

    schema = f"key {rows.schema['key'].dataType.simpleString()}, vector array<double>, lists array<int>"
    stored = materialize(rows.mapInArrow(assign(1), schema).select("key", "vector", F.get("lists", F.lit(0)).alias("list")))
    sizes = stored.groupBy("list").count().select(
        "list", F.ceil(F.col("count") / LIST_ROWS).cast("int").alias("parts"))  # one row per list, at most MAX_LISTS
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("part")
    members = stored.join(F.broadcast(sizes), "list").select("key", "vector", "list", part)
    visits = asked.mapInArrow(assign(probes), schema).select("key", "vector", F.explode("lists").alias("list")).join(
        F.broadcast(sizes), "list").select("key", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def search(members_: pa.Table, visits_: pa.Table) -> pa.Table:
        out = {"query_id": [], "key": [], "score": []}
        if members_.num_rows and visits_.num_rows:
            base, keys = np.array(members_.column("vector").to_pylist()), members_.column("key").to_numpy()
            turned = base @ rotation
            for name, q in zip(visits_.column("key").to_pylist(), visits_.column("vector").to_pylist(), strict=True):
                query = np.array(q)
                near = adaptive_scan(query @ rotation, turned, neighbours + 1, block, caution)
                near = near[keys[near] != name]
                exact = np.sqrt(((base[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((keys[near], exact))[:neighbours]
                out["query_id"] += [name] * len(best)
                out["key"] += keys[near][best].tolist()
                out["score"] += exact[best].tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("key", pa.int64()), ("score", pa.float64())]))

    found = materialize(visits.groupBy("list", "part").cogroup(members.groupBy("list", "part")).applyInArrow(
        lambda v, m: search(m, v), "query_id long, key long, score double"))

    # Queries whose lists held too few rows are compared with every row.
    counts = found.groupBy("query_id").count()
    short = materialize(asked.join(counts, asked["key"] == counts["query_id"], "left").where(
        F.coalesce("count", F.lit(0)) < min(neighbours, total - 1)).select("key", "vector"))
    if short.count():
        distance = F.sqrt(F.aggregate(F.zip_with("vector", "other", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
        every = small_side(short.select(F.col("key").alias("query_id"), F.col("vector").alias("other")))
        found = found.join(short, found["query_id"] == short["key"], "left_anti").unionByName(
            rows.join(every, F.col("key") != F.col("query_id")).select("query_id", "key", distance.alias("score")))
    order = Window.partitionBy("query_id").orderBy("score", "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", F.col("key").alias(key), "score")
