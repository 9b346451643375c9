"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut at multiples of the sequence length; the pieces are spread
over random groups of bounded size, and each group is packed on its own by
first-fit decreasing.  The first bin with room is found by descending a
tournament tree whose inner nodes hold the largest free capacity below them,
so a piece costs the logarithm of the number of bins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import whole_text
from .tokens import encode_documents


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece.  Equal lengths keep their order; no piece may exceed ``capacity``."""
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def cut_pieces(tokens: DataFrame, sequence_length: int = 4096, key: str = "doc_id") -> DataFrame:
    """Pieces of ``encode_documents`` rows: ``key``, start, length, doc_tokens, ids.

    Every id lies in exactly one piece.  A document without ids has no piece.
    """
    total = (F.octet_length("ids") / 4).cast("long")
    starts = F.when(total > 0, F.sequence(F.lit(0).cast("long"), total - 1, F.lit(sequence_length).cast("long")))
    rows = tokens.select(F.col(key), "ids", total.alias("doc_tokens"), F.explode(starts).alias("start"))
    length = F.least(F.lit(sequence_length).cast("long"), F.col("doc_tokens") - F.col("start"))
    return rows.select(
        key, "start", length.alias("length"), "doc_tokens",
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))


def group_count(docs: DataFrame, sequence_length: int = 4096, text: str = "text", pieces_per_group: int = 8192) -> int:
    """Groups needed for at most about ``pieces_per_group`` pieces each: a text has no more ids than bytes."""
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(whole_text(text)))).first()
    return max(1, -(-(rows + (size or 0) // sequence_length) // pieces_per_group))


def pack_pieces(pieces: DataFrame, groups: int, sequence_length: int = 4096, seed: int = 17) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; all its columns are kept.

    Needs a column ``length`` between 1 and ``sequence_length``.  Offsets in a
    sequence run from 0 without gaps.  Repeated rows are packed as separate
    pieces.  Without pieces the result is empty.
    """
    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), sequence_length)
        group = table.column("_group")[0].as_py()
        return (table.drop_columns(["_group"])
                .append_column("sequence_id", pa.array((group << 32) + bins))
                .append_column("offset", pa.array(offsets)))

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    spread = pieces.withColumn("_group", F.floor(F.rand(seed) * groups).cast("long"))
    return spread.groupBy("_group").applyInArrow(pack, schema)


def packed_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of all documents with their token ids, sequence and offset."""
    pieces = cut_pieces(encode_documents(docs, tokenizer_path, end_id), sequence_length)
    return pack_pieces(pieces, group_count(docs, sequence_length), sequence_length)
