"""What stands around every place, by blocks of places and points.

The points of a grid cell are kept in blocks of bounded size, and a place's
block meets those of the cells around it.  Blocks are dealt out by Spark's
join, so a crowded cell is the work of many tasks.  A block of points meets
the places of all cells around it together, in a few array operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, Grid

try:  # ship this module's code with the task, so executors need not have the package installed
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

BLOCK = 256
# Places that meet a block of points at once: bounds the array of their distances.
TOGETHER = 4096


def blocks(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """``table`` by ``_cell`` (one cell, or those to search) and ``_part``, with the columns ``names`` as arrays of about ``BLOCK`` rows."""
    parts = table.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_parts"))
    part = F.pmod(F.xxhash64(*names), F.col("_parts"))
    rows = F.collect_list(F.struct(*names)).alias("_rows")
    return table.join(parts, "_cell").groupBy("_cell", part.alias("_part")).agg(rows).select(
        "_cell", "_part", *[F.col("_rows")[name].alias(name) for name in names])


def meetings(cell: np.ndarray, part: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every block of points (``cell``, ``part``) in some pairs of blocks: a pair with it, and the places of all of them.

    ``offsets`` says where the places of each pair begin.  Places come at most ``TOGETHER`` at a time.
    """
    order = np.lexsort((part, cell))
    new = (np.diff(cell[order]) != 0) | (np.diff(part[order]) != 0)
    for pairs in np.split(order, np.flatnonzero(new) + 1) if len(order) else []:
        places = np.concatenate([np.arange(offsets[p], offsets[p + 1]) for p in pairs])
        for start in range(0, len(places), TOGETHER):
            yield pairs[0], places[start:start + TOGETHER]


def metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle distances of points given in radians."""
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    a = np.clip(a, 0.0, 1.0)
    return 2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def directions(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Unit vectors towards points given in radians."""
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


# Rounding error of a product of two directions, with room to spare.
COARSE = 1e-14


def nearness(places: np.ndarray, points: np.ndarray, radius_m: float) -> tuple[np.ndarray, float]:
    """The cosine of the angle between every place and point, and that at the limit; both are exact up to ``COARSE``."""
    return directions(*places) @ directions(*points).T, float(np.cos(min(radius_m / EARTH_RADIUS_M, np.pi)))


def counts_within(places: np.ndarray, points: np.ndarray, cats: np.ndarray, copies: np.ndarray, radius_m: float) -> np.ndarray:
    """Per place, the points in reach: a column per category, and all."""
    near, limit = nearness(places, points, radius_m)
    each = np.column_stack([cats, np.ones(len(cats))]) * copies[:, None]
    found = (near > limit + COARSE).astype(float) @ each
    place, point = np.nonzero(np.abs(near - limit) <= COARSE)
    reached = metres(*places[:, place], *points[:, point]) <= radius_m
    np.add.at(found, place[reached], each[point[reached]])
    return found


def least_within(places: np.ndarray, points: np.ndarray, cats: np.ndarray, copies: np.ndarray, radius_m: float) -> np.ndarray:
    """Per place and category, the distance to the nearest point if that is in reach, else infinity."""
    near, limit = nearness(places, points, radius_m)
    found = np.full((places.shape[1], cats.shape[1]), np.inf)
    for c in range(cats.shape[1]):
        of_it = np.flatnonzero(cats[:, c])
        if len(of_it):
            some = near[:, of_it]
            place, point = np.nonzero(some >= np.maximum(some.max(axis=1), limit)[:, None] - 2 * COARSE)
            np.minimum.at(found[:, c], place, metres(*places[:, place], *points[:, of_it[point]]))
    return np.where(found <= radius_m, found, np.inf)


def surroundings(places: DataFrame, pois: DataFrame, radius_m: float, categories: Sequence[str], nearest: bool = False) -> DataFrame:
    """For places with points within ``radius_m``: how many of every category (``at_<i>``) and in all (``at_all``).

    With ``nearest``, only the metres to the nearest point of every category,
    null without one.  ``places`` has place_id, latitude and longitude;
    ``pois`` latitude, longitude and ``cats``.  Rows without coordinates
    never match.
    """
    grid, n_cats = Grid(radius_m), len(categories)
    located = lambda table: table.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    bits: Column = F.lit(0).cast("bigint")
    for i, category in enumerate(categories):
        bits = bits + F.when(F.array_contains("cats", category), F.lit(1 << i)).otherwise(0)
    spots = located(pois).groupBy(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"), bits.alias("bits")).agg(
        F.count(F.lit(1)).alias("copies")).withColumn("_cell", grid.cell(F.col("p_lat"), F.col("p_lon")))
    # Columns differ from row to row, so places of one cell may have other cells around them.
    reach = grid.neighbourhood(F.col("latitude"), F.col("longitude"))
    around = blocks(located(places).select("place_id", "latitude", "longitude", reach.alias("_cell")), ["place_id", "latitude", "longitude"]).drop("_part")
    # A few small blocks are much work, so their number of tasks does not follow their size.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = around.withColumn("_cell", F.explode("_cell")).repartition(tasks, "_cell").join(
        blocks(spots, ["p_lat", "p_lon", "bits", "copies"]), "_cell")
    names = [f"at_{i}" for i in range(n_cats)] + ([] if nearest else ["at_all"])
    measure = least_within if nearest else counts_within

    def explore(batches):
        for batch in batches:
            lists = {name: batch.column(name) for name in batch.schema.names}
            get = lambda name, lists=lists: lists[name].values.to_numpy(zero_copy_only=False)
            spot, point = np.radians([get("latitude"), get("longitude")]), np.radians([get("p_lat"), get("p_lon")])
            cats, copies = (get("bits")[:, None] >> np.arange(n_cats)) & 1, get("copies")
            at, of = (lists[name].offsets.to_numpy() for name in ("latitude", "p_lat"))
            first = lists["place_id"].offsets[0].as_py() - at[0] if len(batch) else 0
            rows, found = [np.zeros(0, np.int64)], [np.zeros((0, len(names)))]
            for row, near in meetings(lists["_cell"].to_numpy(), lists["_part"].to_numpy(), at):
                other = slice(of[row], of[row + 1])
                got = measure(spot[:, near], point[:, other], cats[other], copies[other], radius_m)
                some = np.flatnonzero(np.isfinite(got).any(axis=1) if nearest else got[:, -1])
                rows.append(near[some] + first)
                found.append(got[some])
            ids = lists["place_id"].values.take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, np.concatenate(found).T.copy())], ["place_id", *names])

    found = pairs.mapInArrow(explore, ", ".join(["place_id string", *[f"{n} double" for n in names]])).groupBy("place_id")
    if nearest:
        return found.agg(*[F.min(n).alias(n) for n in names]).withColumns({n: F.nullif(n, F.lit(float("inf"))) for n in names})
    return found.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
