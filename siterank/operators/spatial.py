"""Distributed spatial joins on an equal-angle grid.

Catalyst plans a distance predicate as a nested loop, so radius queries are
written as an equi-join on grid cells: the centre side is exploded to the
3 x 3 block of cells around it, every point sits in exactly one cell, and the
exact great-circle distance filters the candidate pairs.  No pair is produced
twice and no cartesian product is planned.  Exact nearest neighbours repeat
the search at a growing radius for the points still unresolved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, Grid, haversine_m
from ..session import materialize
from .nearby import surroundings

HALF_CIRCUMFERENCE_M = 3.141592653589793 * EARTH_RADIUS_M
BROADCAST_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def radius_join(centres: DataFrame, points: DataFrame, radius_m: float | str, *, max_radius_m: float | None = None,
                centre_lat: str = "c_lat", centre_lon: str = "c_lon", point_lat: str = "p_lat",
                point_lon: str = "p_lon", extra_keys: Sequence[str] = (),
                broadcast_centres: bool = False) -> DataFrame:
    """All (centre, point) pairs within the radius, with ``distance_m``.

    ``radius_m`` is a number or the name of a centre column (then
    ``max_radius_m`` sizes the grid).  ``extra_keys`` are equi-join keys
    present on both sides (e.g. a category).  Rows without coordinates never
    match.  Column names of the two sides must not overlap except for
    ``extra_keys``.
    """
    grid = Grid(float(max_radius_m if max_radius_m is not None else radius_m))
    c = (centres.where(F.col(centre_lat).isNotNull() & F.col(centre_lon).isNotNull())
         .withColumn("_cell", F.explode(grid.neighbourhood(F.col(centre_lat), F.col(centre_lon)))))
    p = (points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
         .withColumn("_cell", grid.cell(F.col(point_lat), F.col(point_lon))))
    if broadcast_centres:
        c = F.broadcast(c)
    pairs = c.join(p, ["_cell", *extra_keys])
    limit = F.col(radius_m) if isinstance(radius_m, str) else F.lit(float(radius_m))
    # Necessary condition, cheap: the great-circle distance is at least R * |dlat|.
    near_lat = F.abs(F.col(centre_lat) - F.col(point_lat)) <= F.degrees(limit / F.lit(EARTH_RADIUS_M)) * F.lit(1 + 1e-9)
    dist = haversine_m(F.col(centre_lat), F.col(centre_lon), F.col(point_lat), F.col(point_lon))
    return pairs.where(near_lat).withColumn("distance_m", dist).where(F.col("distance_m") <= limit).drop("_cell")


def radius_counts(places: DataFrame, pois: DataFrame, categories: Sequence[tuple[str, str]], radius_m: float = 500.0,
                  total_name: str = "total_pois") -> DataFrame:
    """Per place: POIs within ``radius_m``, in total and per category.

    ``pois`` has one row per distinct POI with ``cats`` (array of its
    categories); ``categories`` pairs a category with its output column.
    Places without a match, or without coordinates, get 0.
    """
    found = surroundings(places, pois, radius_m, [cat for cat, _ in categories])
    counts = found.select("place_id", F.col("at_all").alias(total_name), *[F.col(f"at_{i}").alias(name) for i, (_, name) in enumerate(categories)])
    out_cols = [name for _, name in categories] + [total_name]
    joined = places.select("place_id").join(counts, "place_id", "left")
    return joined.select("place_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in out_cols])


def nearest_distances(places: DataFrame, pois: DataFrame, categories: Sequence[str], *, first_radius_m: float = 500.0,
                      growth: float = 4.0, missing_value: float = 9999.0) -> DataFrame:
    """Per place and category: metres to the nearest POI, with no distance limit.

    Rounds of searches at radius r, 4r, 16r, ...: a minimum found within
    the searched radius is exact, since every POI within r is a candidate.
    The (place, category) pairs still open carry over, so each round only
    touches the unresolved places; the open set is stored between
    rounds.  Once r exceeds half the Earth's circumference the grid is a
    single cell and the rest resolves exactly.  A category without any POI
    gives ``missing_value``; a place without coordinates gives null.

    Returns (place_id, category, distance_m) for every place and category.
    """
    cats = list(categories)
    located = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "place_id", "latitude", "longitude")
    cat_pois = materialize(pois.select("latitude", "longitude", "cats").where(F.arrays_overlap("cats", F.array(*map(F.lit, cats)))), "nearest-pois")
    present = [r[0] for r in cat_pois.select(F.explode("cats").alias("category")).distinct().collect()]
    wanted = [c for c in cats if c in present]
    open_set = located.withColumn("open", F.array(*[F.lit(c) for c in wanted]))
    open_set = materialize(open_set.where(F.size("open") > 0), "nearest-open")
    found: list[DataFrame] = []
    radius = first_radius_m
    while wanted:
        each = F.inline(F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"at_{i}").alias("distance_m")) for i, c in enumerate(wanted)]))
        best = surroundings(open_set, cat_pois, radius, wanted, nearest=True).join(open_set.select("place_id", "open"), "place_id").select(
            "place_id", "open", each).where(F.col("distance_m").isNotNull() & F.array_contains("open", F.col("category"))).drop("open")
        best = materialize(best, "nearest-found")
        found.append(best)
        if radius >= HALF_CIRCUMFERENCE_M:
            break
        done = best.groupBy("place_id").agg(F.collect_set("category").alias("done"))
        open_set = (open_set.join(done, "place_id", "left")
                    .withColumn("open", F.array_except("open", F.coalesce("done", F.array().cast("array<string>"))))
                    .drop("done").where(F.size("open") > 0))
        open_set = materialize(open_set, "nearest-open")
        if open_set.isEmpty():
            break
        radius = min(radius * growth, HALF_CIRCUMFERENCE_M)
    grid = places.select("place_id", "latitude", "longitude").withColumn(
        "category", F.explode(F.array(*[F.lit(c) for c in cats])))
    result = grid
    if found:
        union = found[0]
        for f in found[1:]:
            union = union.unionByName(f)
        result = grid.join(union, ["place_id", "category"], "left")
    else:
        result = grid.withColumn("distance_m", F.lit(None).cast("double"))
    located_col = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    dist = (F.when(~located_col, F.lit(None).cast("double"))
            .when(~F.col("category").isin(*present) if present else F.lit(True), F.lit(missing_value))
            .otherwise(F.col("distance_m")))
    return result.select("place_id", "category", dist.alias("distance_m"))
