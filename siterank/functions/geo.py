"""Great-circle distance and the grid keys used by the spatial joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle metres: 2R * atan2(sqrt(a), sqrt(1 - a)).

    ``a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)``, clamped to
    [0, 1] against rounding.  Null in, null out.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)  # null stays null
    return F.lit(2.0 * radius_m) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def wkt_point(lon: Column, lat: Column) -> Column:
    """WKT ``POINT (lon lat)`` with full double precision; null without a location."""
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")")))


class Grid:
    """Equal-angle grid whose cells are at least ``radius_m`` across.

    Rows are latitude bands at least ``degrees(r / R)`` high.  Each row has
    its own whole number of longitude columns, each at least
    ``degrees(asin(sin(r / R) / cos(phi)))`` wide, where phi is the largest
    |latitude| of that row and its two neighbours.  Two points within ``r``
    of each other therefore lie in adjacent rows, and in the point's row
    the centre's longitude falls within one column of the point's (the
    index wrapping at the antimeridian).  Rows whose band reaches a pole
    (or radii comparable to the Earth) have a single column.  The grid
    depends on the radius only, never on the data.
    """

    ROW_STRIDE = 1 << 32

    def __init__(self, radius_m: float, radius_earth: float = EARTH_RADIUS_M):
        self.radius_m = radius_m
        self.delta = radius_m / radius_earth  # angular radius, radians
        if self.delta >= math.pi / 2:
            self.rows, self.cell_lat = 1, 180.0
        else:
            self.rows = max(1, int(math.floor(180.0 / (math.degrees(self.delta) * (1 + 1e-9) + 1e-12))))
            self.cell_lat = 180.0 / self.rows

    def row(self, lat: Column) -> Column:
        r = F.floor((lat + F.lit(90.0)) / F.lit(self.cell_lat)).cast("int")
        return F.least(F.greatest(r, F.lit(0)), F.lit(self.rows - 1))

    def cols(self, row: Column) -> Column:
        """Number of longitude columns in a row."""
        if self.rows == 1:
            return F.lit(1)
        h = self.cell_lat
        band = F.least(F.greatest(F.abs((row - 1) * F.lit(h) - F.lit(90.0)), F.abs((row + 2) * F.lit(h) - F.lit(90.0))),
                       F.lit(90.0))
        reaches_pole = band + F.lit(math.degrees(self.delta)) >= F.lit(90.0)
        ratio = F.least(F.lit(1.0), F.lit(math.sin(self.delta)) / F.cos(F.radians(band)))
        width = F.degrees(F.asin(ratio)) * F.lit(1 + 1e-9) + F.lit(1e-12)
        n = F.floor(F.lit(360.0) / width).cast("int")
        return F.when(reaches_pole | (n < 3), F.lit(1)).otherwise(n)

    def col(self, lon: Column, row: Column) -> Column:
        return self._col(lon, self.cols(row))

    @staticmethod
    def _col(lon: Column, n: Column) -> Column:
        return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(360.0) * n).cast("int"), n)

    def _key(self, row: Column, col: Column) -> Column:
        return row.cast("long") * F.lit(self.ROW_STRIDE) + col.cast("long")

    def cell(self, lat: Column, lon: Column) -> Column:
        """One cell key for a point."""
        r = self.row(lat)
        return self._key(r, self.col(lon, r))

    def neighbourhood(self, lat: Column, lon: Column) -> Column:
        """Array of the distinct cell keys around a point: three columns in each of three rows.

        Each step binds its result, so no row's number of columns is worked out twice.
        """
        r = self.row(lat)
        rows = F.filter(F.array(r - 1, r, r + 1), lambda rr: (rr >= 0) & (rr < self.rows))
        sized = F.transform(rows, lambda rr: F.struct(rr.alias("row"), self.cols(rr).alias("n")))
        at = F.transform(sized, lambda s: F.struct(s["row"].alias("row"), s["n"].alias("n"), self._col(lon, s["n"]).alias("col")))
        keys = F.transform(at, lambda s: F.array(*[self._key(s["row"], F.pmod(s["col"] + F.lit(dc), s["n"])) for dc in (-1, 0, 1)]))
        return F.array_distinct(F.flatten(keys))
