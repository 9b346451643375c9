"""Helpers shared by the operators: text projection and joins against id lists."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, new_run_dir

# Largest table, in bytes, that is sent to every executor.
BROADCAST_BYTES = 16 << 20


def release_memory() -> None:
    """Give back the memory that a worker has kept from earlier tasks but no longer uses."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def whole_text(column: str | Column) -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def small_side(table: DataFrame, row_bytes: int = 16) -> DataFrame:
    """``table``, marked for broadcast if a count shows that it is small enough.

    Beyond the bound the join shuffles both sides; the result is the same.
    ``table`` must be cheap to read again (a materialized table).
    """
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table``, written to a new folder beside the checkpoints and read back.

    Cuts lineage as a checkpoint does, in a compressed form: for tables with
    many narrow rows.
    """
    path = new_run_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def row_key(text: str = "text", key: str = "doc_id") -> Column:
    """A key that two rows share only if they repeat the same document."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash"))


def keep_chosen(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` for which ``decisions`` (key, kept) has a kept row, once each.

    ``decisions`` has one row per row of ``docs``, with its ``row_key``.  Only
    the keys that are dropped or repeated are joined with the texts.
    """
    keys = decisions.groupBy("key").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
    special = materialize(keys.where(~F.col("kept") | (F.col("copies") > 1)).select("key", "kept"))
    joined = docs.withColumn("_key", row_key()).join(
        small_side(special.withColumnsRenamed({"key": "_key", "kept": "_kept"}), 32), "_key", "left")
    chosen = joined.where(F.col("_kept").isNull())
    if not special.where("kept").isEmpty():
        chosen = chosen.unionByName(joined.where(F.col("_kept")).dropDuplicates(["_key"]))
    return chosen.select(*docs.columns)
