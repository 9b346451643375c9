"""Links between listed places and map points that are the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .spatial import radius_join

# The map tag and value that stand for each place type.
KIND_TAGS = {"restaurant": ("amenity", "restaurant"), "cafe": ("amenity", "cafe"), "pharmacy": ("amenity", "pharmacy"),
             "bank": ("amenity", "bank"), "supermarket": ("shop", "supermarket"), "shopping_mall": ("shop", "mall")}


def match_places(places: DataFrame, pois: DataFrame, reach_m: float = 50.0) -> DataFrame:
    """One row per place with the POI that it matches, or nulls.

    A place and a POI of the same city and kind match when each is the
    other's nearest within ``reach_m``.  Of equally near ones the smaller
    (element, element_id), and the smaller place_id, counts as nearest.
    """
    kinds = F.array_compact(F.array(*[F.when(F.col(tag) == value, F.lit(kind)) for kind, (tag, value) in KIND_TAGS.items()]))
    listed = places.select("city_id", F.col("place_type").alias("kind"), "place_id", F.col("latitude").alias("c_lat"),
                           F.col("longitude").alias("c_lon"))
    mapped = pois.select("city_id", F.explode(kinds).alias("kind"), "element", "element_id", F.col("latitude").alias("p_lat"),
                         F.col("longitude").alias("p_lon"))
    pairs = materialize(radius_join(listed, mapped, reach_m, extra_keys=["city_id", "kind"]).select(
        "city_id", "place_id", "element", "element_id", "distance_m"))
    poi = ["city_id", "element", "element_id"]
    of_place = pairs.groupBy("place_id").agg(F.min(F.struct("distance_m", "element", "element_id", "city_id")).alias("p")).select("place_id", "p.*")
    of_poi = pairs.groupBy(*poi).agg(F.min(F.struct("distance_m", "place_id")).alias("q")).select(*poi, "q.place_id")
    details = pois.select(*poi, "opening_hours", "addr_street")
    matched = of_place.join(of_poi, [*poi, "place_id"]).join(details, poi).drop("city_id")
    return places.select("place_id", "city_id").join(matched, "place_id", "left").select(
        "place_id", "city_id", "element", "element_id", "distance_m", "opening_hours", "addr_street")
