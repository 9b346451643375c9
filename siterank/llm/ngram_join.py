"""Similarity join of documents on their word n-grams, by a blocked sparse matrix product.

The documents' n-gram sets are the rows of a sparse incidence matrix, and the
overlaps of all pairs are its product with its own transpose.  Only blocks of
that product that can hold a similar pair are formed: rows meet in a block if
they agree on one of many min-hash bands.  The product runs over blocks of
columns; a pair is dropped as soon as its count so far plus what is left
stays below the bound that follows from the two sizes.

Equal sets are one row of the matrix.  Within a block, rows are first compared
with the block's smallest row only; pairs that are linked by then, directly or
not, need no comparison, so a large group of near copies costs about one
comparison per copy and block.  For the rows that stay apart, the shingles
that other such rows have too are counted per block of columns; these counts
bound the overlap of every pair, and only pairs that can reach the limit are
formed.  Of those, the pairs with the row that shares most of its shingles come
first: it is the most central copy, and connects most of what its block holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .hashing import mix, shingle_hashes, text_bytes, word_hashes
from .rows import keep_chosen, row_key, small_side, whole_text
from .tokens import text_blocks

# 40 bands of 4 min-hashes: a pair with similarity 0.8 shares no band with a probability of 7e-10.
BANDS, BAND_ROWS = 40, 4
COLUMN_BLOCKS = 8
TILE_ROWS = 1000
SUPPORT_BITS = 5  # overlaps are bounded over 32 blocks of columns
SLOPES = np.random.default_rng(11).integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
BAND_FACTORS = np.random.default_rng(12).integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_id(shingles: np.ndarray) -> bytes:
    """16 bytes that identify a set of shingles."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).tobytes()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band, from the smallest of the shingles in each of the band's orders."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(SLOPES), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 4096):
        block = SLOPES[:, None] * low[None, k:k + 4096]
        block += high[None, k:k + 4096]
        np.minimum(least, block.min(axis=1), out=least)
    keys = (least.reshape(BANDS, BAND_ROWS).astype(np.uint64) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sorted sets' similarity reaches ``percent``, counting overlap by blocks of columns."""
    # 100 * overlap >= percent * (|a| + |b| - overlap)
    needed = -(-percent * (len(a) + len(b)) // (100 + percent))
    if min(len(a), len(b)) < needed:
        return False
    edges = np.arange(1, COLUMN_BLOCKS, dtype=np.uint64) << np.uint64(61)
    cut_a, cut_b = [[0, *np.searchsorted(x, edges).tolist(), len(x)] for x in (a, b)]
    overlap = 0
    for k in range(COLUMN_BLOCKS):
        both = np.concatenate([a[cut_a[k]:cut_a[k + 1]], b[cut_b[k]:cut_b[k + 1]]])
        both.sort(kind="stable")
        overlap += int(np.count_nonzero(both[1:] == both[:-1]))
        if overlap + min(len(a) - cut_a[k + 1], len(b) - cut_b[k + 1]) < needed:
            return False
    return overlap >= needed


def _incidence(docs: DataFrame, schema: str, row, words: int) -> DataFrame:
    """Apply ``row`` to the shingles of every text; ``docs`` has key and text."""
    names = [c.split()[0] for c in schema.split(", ")]

    def rows(batches):
        for block in text_blocks(batches, "text", 2_000_000):
            hashes, starts = word_hashes(*text_bytes(block.column(1)))
            made = [row(shingle_hashes(hashes[a:b], words)) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
            columns = [pa.array(c) for c in zip(*made, strict=True)]
            yield pa.RecordBatch.from_arrays([block.column(0), *columns], names=["key", *names])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(rows, f"key {kind}, {schema}")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) of set ids whose sets are similar; ``pairs`` also has a band that both share.

    A band's pairs form tiles of at most about ``TILE_ROWS`` sets on each
    side.  Every set is sent once to each tile that needs it, however many
    pairs it has there, and stands before the tile's pairs.
    """
    parts = materialize(pairs.groupBy("band").agg(F.ceil(F.greatest(
        F.approx_count_distinct("u"), F.approx_count_distinct("v")) / TILE_ROWS).cast("int").alias("parts")).where("parts > 1"))
    part = lambda name: F.pmod(F.xxhash64(name), F.coalesce("parts", F.lit(1))).cast("int")
    tile = ["band", "row", "column"]
    asked = pairs.join(parts, "band", "left").select("band", part("u").alias("row"), part("v").alias("column"), "u", "v")
    needed = asked.select(*tile, "u").union(asked.select(*tile, "v")).distinct().join(sets.withColumnRenamed("node", "u"), "u")
    entries = needed.select(*tile, "u", F.lit(None).cast("binary").alias("v"), "shingles").unionByName(
        asked.withColumn("shingles", F.lit(None).cast("binary")))

    def compare(batches):
        now, known = None, {}
        for batch in batches:
            found: tuple[list, list] = ([], [])
            for *at, u, v, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != now:
                    now, known = at, {}
                if v is None:
                    known[u] = np.frombuffer(shingles, np.uint64)
                elif similar(known[u], known[v], percent):
                    found[0].append(u)
                    found[1].append(v)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in found], names=["u", "v"])

    return materialize(entries.repartition(*[F.col(c) for c in tile]).sortWithinPartitions(*tile, F.col("v").isNotNull()).mapInArrow(
        compare, "u binary, v binary"))


def _support(matrix: DataFrame, percent: int) -> DataFrame:
    """Per row (node) the number of shingles in each block of columns that another row has too.

    The overlap of two rows is at most the sum of the smaller counts.  Rows
    with too few such shingles for any partner are left out.
    """
    def entries(batches):
        for batch in batches:
            for node, shingles in zip(batch.column("node"), batch.column("shingles").to_pylist(), strict=True):
                columns = np.frombuffer(shingles, np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(node, len(columns)), pa.array(columns)], names=["node", "shingle"])

    def count(batches):
        for batch in batches:
            nodes, found = [], []
            for node, shingles, lone in zip(*(batch.column(c).to_pylist() for c in ("node", "shingles", "lone")), strict=True):
                columns = np.frombuffer(shingles, np.uint64)
                common = columns[~np.isin(columns, np.array(lone or [], np.int64).view(np.uint64))]
                if len(common) * 100 >= len(columns) * percent:
                    nodes.append(node)
                    found.append(np.bincount((common >> np.uint64(64 - SUPPORT_BITS)).astype(np.int64), minlength=1 << SUPPORT_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(found, pa.list_(pa.int32()))],
                                             names=["node", "support"])

    # A row has a shingle once, so a shingle that is counted once stands in one row only.
    lone = matrix.mapInArrow(entries, "node binary, shingle long").groupBy("shingle").agg(
        F.min("node").alias("node"), F.count(F.lit(1)).alias("rows")).where("rows = 1").groupBy("node").agg(
        F.collect_list("shingle").alias("lone"))
    return matrix.join(lone, "node", "left").select("node", "shingles", "lone").mapInArrow(
        count, "node binary, support array<int>")


def _unconnected(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` (band, node) with their ``root`` by ``links``, for the blocks whose rows are not all connected."""
    placed = materialize(rows.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node")))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return materialize(placed.join(mixed.select("band"), "band", "left_semi"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, n_shingles, and component_id.

    A set holds a text's distinct runs of ``words`` words, A-Z folded; a text
    with fewer words is one run.  Two texts link if their overlap is at least
    ``percent`` of their union.  ``component_id`` is the smallest ``key`` that
    links reach.  Texts without words, null ones included, have no shingles
    and are alone.  An empty table gives no rows.
    """
    texts = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    rows = materialize(_incidence(texts, "node binary, size long, bands array<bigint>", lambda s: (
        set_id(s), len(s), band_keys(s) if len(s) else np.zeros(0, np.int64)), words))
    sets = materialize(rows.where("size > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.first("size").alias("size"), F.first("bands").alias("bands")))

    postings = sets.select("node", "size", F.explode("bands").alias("band"))
    blocks = postings.groupBy("band").agg(F.min("node").alias("u"), F.min(F.struct("node", "size")).alias("least"),
                                          F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = materialize(postings.join(blocks.select("band", "u", F.col("least.size").alias("u_size")), "band").select(
        "band", "node", "size", "u", "u_size"))
    fits = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    once = lambda table: table.groupBy("u", "v").agg(F.min("band").alias("band"))
    pairs = materialize(once(shared.where((F.col("u") != F.col("node")) & fits(F.col("size"), F.col("u_size"))).select(
        "u", F.col("node").alias("v"), "band")))

    wanted = materialize(shared.select("node").distinct().join(sets.select("node", "key"), "node"))
    again = texts.join(small_side(wanted.select("key").distinct()), "key", "left_semi")
    matrix = materialize(_incidence(again, "node binary, shingles binary", lambda s: (set_id(s), s.tobytes()), words)
                         .join(wanted.select("node"), "node", "left_semi").select("node", "shingles").dropDuplicates(["node"]))
    links = _linked(pairs, matrix, percent)

    # What is left to compare: rows that share a block but are not connected yet.
    open_rows = _unconnected(shared.select("band", "node", "size"), links)
    support = _support(matrix.join(open_rows.select("node").distinct(), "node", "left_semi"), percent)
    open_rows = materialize(open_rows.join(support, "node"))
    columns = ("node", "size", "root", "support")

    def can_link(v: Callable[[str], Column]) -> Column:
        most = sum((F.least(F.get("support", F.lit(k)), F.get(v("support"), F.lit(k))) for k in range(1 << SUPPORT_BITS)), F.lit(0))
        return ((F.col("root") != v("root")) & fits(F.col("size"), v("size"))
                & (most * (100 + percent) >= (F.col("size") + v("size")) * percent))

    share = F.aggregate("support", F.lit(0), lambda total, x: total + x) / F.col("size")
    hubs = open_rows.groupBy("band").agg(F.max(F.struct(share.alias("share"), *columns)).alias("hub"))
    hub = lambda name: F.col("hub")[name]
    central = materialize(once(open_rows.join(hubs, "band").where(can_link(hub)).select(
        F.least("node", hub("node")).alias("u"), F.greatest("node", hub("node")).alias("v"), "band")).join(
        pairs, ["u", "v"], "left_anti"))
    links = links.unionByName(_linked(central, matrix, percent))

    open_rows = _unconnected(open_rows.drop("root"), links)
    other = open_rows.select("band", *[F.col(c).alias(f"v_{c}") for c in columns])
    rest = materialize(once(open_rows.join(other, "band").where(
        (F.col("node") < F.col("v_node")) & can_link(lambda name: F.col(f"v_{name}"))).select(
        F.col("node").alias("u"), F.col("v_node").alias("v"), "band")).join(
        pairs.unionByName(central), ["u", "v"], "left_anti"))
    roots = materialize(connected_components(links.unionByName(_linked(rest, matrix, percent))))

    named = roots.join(sets.select("node", "key"), "node")
    smallest = named.groupBy("root").agg(F.min("key").alias("component_id"))
    labels = sets.join(roots, "node", "left").join(smallest, "root", "left").select(
        "node", F.coalesce("component_id", "key").alias("component_id"))
    return rows.join(labels, "node", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts, that with the smallest doc_id."""
    groups = similar_documents(docs.select(row_key().alias("key"), "text"), key="key")
    return keep_chosen(docs, groups.select("key", (F.col("key") == F.col("component_id")).alias("kept")))
