"""Markets where demand exceeds supply."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .matching import KIND_TAGS
from .peers import KNOWN_TYPES
from .spatial import radius_join


def district_opportunity(districts: DataFrame, places: DataFrame, pois: DataFrame, questions: DataFrame) -> DataFrame:
    """Every district and business type of a city, ranked by how far its share of demand exceeds its share of supply.

    Supply is the number of listed places and the map points per square
    kilometre around the district's centre; demand is the places' reviews and
    the ``questions`` (city_id, resolved_district, resolved_type) about
    exactly that district and type.
    """
    market = ["city_id", "district", "place_type"]
    rows = districts.select("district_id", "city_id", F.col("name").alias("district"), "radius_m", F.explode(
        F.array(*map(F.lit, KNOWN_TYPES))).alias("place_type"))
    listed = places.groupBy(*market).agg(F.count(F.lit(1)).alias("n_places"), F.sum("review_count").alias("n_reviews"))
    asked = questions.groupBy("city_id", F.col("resolved_district").alias("district"), F.col("resolved_type").alias("place_type")).agg(
        F.count(F.lit(1)).alias("n_questions"))
    kinds = F.array_compact(F.array(*[F.when(F.col(tag) == value, F.lit(kind)) for kind, (tag, value) in KIND_TAGS.items()]))
    centres = districts.where("radius_m > 0").select("district_id", "city_id", "radius_m", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    widest = centres.agg(F.max("radius_m")).first()[0] or 1.0
    around = radius_join(centres, pois.select("city_id", F.explode(kinds).alias("place_type"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon")),
                         "radius_m", max_radius_m=widest, extra_keys=["city_id"]).groupBy("district_id", "place_type").agg(F.count(F.lit(1)).alias("n_pois"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    area = F.lit(math.pi) * F.pow(F.col("radius_m") / 1000, 2)
    figures = rows.join(listed, market, "left").join(asked, market, "left").join(around, ["district_id", "place_type"], "left").select(
        "district_id", *market, count("n_places"), F.when(F.col("radius_m") > 0, F.coalesce("n_pois", F.lit(0)) / area).alias("poi_density"),
        count("n_reviews"), count("n_questions"))
    share = lambda name: F.coalesce(F.try_divide(F.col(name), F.sum(name).over(Window.partitionBy("city_id"))), F.lit(0.0))
    excess = (share("n_reviews") + share("n_questions") - share("n_places") - share("poi_density")) / 2
    order = Window.partitionBy("city_id").orderBy(F.desc("opportunity"), "district_id", "place_type")
    return figures.withColumn("opportunity", F.round(excess, 6)).withColumn("rank", F.row_number().over(order).cast("int"))
