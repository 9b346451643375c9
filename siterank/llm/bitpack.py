"""Token-id files with fixed-width bit packing.

Every id takes the fewest bits that hold the vocabulary.  A file row is one
block: the packed ids of consecutive documents, with the offset of each
document in the block, so any document can be unpacked without the others.
Blocks are binary values in Parquet files, so they can be written to and read
from any store that Spark reaches, and a lost task rewrites only its own file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .rows import release_memory, small_side, whole_text
from .tokens import ID_TYPE, text_blocks, word_encoder

BLOCK_SCHEMA = ("shard int, block long, n_ids long, bits int, doc_ids array<bigint>, "
                "offsets array<bigint>, packed binary")


def bits_needed(vocabulary: int) -> int:
    return max(1, int(vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids back to back, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8), bitorder="little").tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from number ``start`` on, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        kind = np.dtype(f"<u{bits // 8}")
        return np.frombuffer(packed, kind, count, start * kind.itemsize).astype(ID_TYPE)
    first = start * bits // 8
    raw = np.frombuffer(packed, np.uint8)[first:-(-(start + count) * bits // 8)]
    skip = start * bits - 8 * first
    planes = np.unpackbits(raw, bitorder="little")[skip:skip + count * bits].reshape(count, bits)
    return planes.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def forget_words() -> None:
    """Free what a worker that has encoded before still holds."""
    word_encoder.cache_clear()
    release_memory()


def shard_bounds(docs: DataFrame, shards: int, key: str) -> np.ndarray:
    """First ids of all shards but the first: approximate quantiles of the ids."""
    cuts = [k / shards for k in range(1, shards)]
    found = docs.agg(F.percentile_approx(key, cuts, 10_000)).first()[0] if cuts else None
    return np.array(found or [], dtype=np.int64)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, vocabulary: int,
                      shards: int, key: str = "doc_id", text: str = "text", block_ids: int = 1 << 18) -> None:
    """Write every document's ids, then ``end_id``, in ascending order of ``key``.

    Shards hold consecutive ranges of ids and are numbered in that order; a
    key that fills several ranges is spread over their shards.  A null text is
    empty; rows with a null key are refused.  Blocks close at ``block_ids``
    ids, after a whole document.
    """
    bounds, bits = shard_bounds(docs, shards, key), bits_needed(vocabulary)
    end = np.array([end_id], dtype=ID_TYPE)

    def encode(batches):
        encoder = word_encoder(tokenizer_path)
        for block in text_blocks(batches, "text"):
            keys = block.column(0).to_numpy(zero_copy_only=False)
            low, high = np.searchsorted(bounds, keys, "left"), np.searchsorted(bounds, keys, "right")
            # Only an id that equals several bounds has a choice of shards in between.
            shard = np.where(high - low > 1, low + 1 + np.arange(len(keys)) % np.maximum(high - low, 1), high)
            ids = [np.frombuffer(x, ID_TYPE) for x in encoder.encode(block.column(1).to_pylist())]
            packed = [pack_bits(np.concatenate([x, end]), bits) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), block.column(0), pa.array([len(x) + 1 for x in ids], pa.int64()),
                 pa.array(packed, pa.binary())], names=["shard", "key", "n_ids", "packed"])

    def blocks(batches):
        forget_words()
        shard, number, held, size = None, 0, [], 0

        def closed():
            counts = [n for _, n, _ in held]
            ids = np.concatenate([unpack_bits(p, bits, 0, n) for _, n, p in held])
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": number, "n_ids": size, "bits": bits, "doc_ids": [k for k, _, _ in held],
                "offsets": np.cumsum([0, *counts[:-1]]).tolist(), "packed": pack_bits(ids, bits)}], BLOCK_ARROW)

        for batch in batches:
            for at, key_, n, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (at != shard or size >= block_ids):
                    yield closed()
                    number, held, size = (number + 1 if at == shard else 0), [], 0
                shard = at
                held.append((key_, n, packed))
                size += n
        if held:
            yield closed()

    rows = docs.select(F.coalesce(F.col(key), F.raise_error(F.lit("a document without id has no place in the order"))
                                  .cast("long")).cast("long").alias("key"), whole_text(text).alias("text"))
    coded = rows.mapInArrow(encode, "shard int, key long, n_ids long, packed binary")
    coded.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "key").mapInArrow(
        blocks, BLOCK_SCHEMA).write.parquet(path)


BLOCK_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                         ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())])


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, start (ids of all documents before it), n_tokens, ids.

    The starts come from the blocks' id counts: one small row per block.
    ``ids`` is binary, little-endian unsigned 32-bit.
    """
    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    # One row per shard goes through the single-partition window.
    before = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block")
    starts = materialize(files.select("shard", "block", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("start")).join(
        F.broadcast(before), "shard").select("shard", "block", (F.col("start") + F.col("shard_start")).alias("block_start")))

    def unpack(batches):
        forget_words()
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ends = [*row["offsets"][1:], row["n_ids"]]
                ids = [unpack_bits(row["packed"], row["bits"], a, b - a).tobytes()
                       for a, b in zip(row["offsets"], ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array([row["block_start"] + x for x in row["offsets"]], pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["key", "start", "n_tokens", "ids"])

    docs = files.join(small_side(starts, 24), ["shard", "block"]).select(
        "block_start", "n_ids", "bits", "doc_ids", "offsets", "packed").mapInArrow(
        unpack, "key long, start long, n_tokens long, ids binary")
    return docs.withColumnRenamed("key", key)
