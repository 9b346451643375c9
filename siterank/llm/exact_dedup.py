"""Exact duplicates by a tree merge of digest runs.

Each partition's rows form a run of (digest, id to keep, count).  Runs are
merged eight at a time, round after round, until one is left.  A digest has
at most one row per run in every round, so a group that holds a third of all
rows shrinks to one row per partition before its first shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import keep_chosen, row_key, whole_text

FAN_IN_BITS = 3


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased.  The built-in lower() does that for pure ASCII, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def merge_round(runs: DataFrame) -> DataFrame:
    """One row per run and digest: the best keeper, the count, and proof that the texts are equal."""
    return runs.groupBy("run", "digest").agg(
        F.max("keeper").alias("keeper"), F.sum("copies").alias("copies"),
        F.min("proof").alias("low"), F.max("proof").alias("high")).select(
        "run", "digest", "keeper", "copies",
        F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
            F.raise_error(F.lit("equal SHA-256 digests of different texts")).cast("struct<size:bigint,hash:bigint>")).alias("proof"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The largest ``key`` of a group stays (null is smallest); of
    repeated rows with that key exactly one is marked as kept.  Equal digests
    are verified by length and a second hash.  An empty table gives no rows.
    """
    norm = docs.select(F.col(key).alias("id"), ascii_lower(whole_text(text)).alias("text"))
    rows = materialize(norm.select(
        "id", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        F.struct(F.octet_length("text").cast("long").alias("size"), F.xxhash64("text").alias("hash")).alias("proof")))
    last_run = rows.agg(F.max("run")).first()[0] or 0
    runs = merge_round(rows.select("run", "digest", "proof", F.struct("id", "row").alias("keeper"),
                                   F.lit(1).cast("long").alias("copies")))
    while last_run:
        last_run >>= FAN_IN_BITS
        runs = merge_round(runs.withColumn("run", F.shiftright("run", FAN_IN_BITS)))
    groups = runs.select("digest", "keeper", "copies")
    return rows.join(groups, "digest").select(
        F.col("id").alias(key), F.col("keeper.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keeper.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest doc_id."""
    groups = exact_duplicates(docs.select(row_key().alias("key"), "text"), key="key")
    return keep_chosen(docs, groups.select("key", "kept"))
