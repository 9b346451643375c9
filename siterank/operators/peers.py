"""Per-district and per-(district, type) statistics attached to every place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stats import approx_quantiles

KNOWN_TYPES = ("restaurant", "cafe", "supermarket", "pharmacy", "bank", "shopping_mall")
DISTRICT_KEY = ["city_id", "district"]
PEER_KEY = ["city_id", "district", "place_type"]


def district_aggregates(places: DataFrame) -> DataFrame:
    """Means of rating, reviews and score, and the place count, of every district."""
    return places.groupBy(*DISTRICT_KEY).agg(
        F.avg("rating").alias("district_avg_rating"), F.avg("review_count").alias("district_avg_reviews"),
        F.count(F.lit(1)).alias("district_place_count"), F.avg("success_score").alias("district_avg_score"))


def peer_aggregates(places: DataFrame) -> DataFrame:
    """Number of places and mean score of every business type in every district."""
    return places.groupBy(*PEER_KEY).agg(F.count(F.lit(1)).alias("type_count_in_district"),
                                         F.avg("success_score").alias("type_avg_score"))


def district_stats(places: DataFrame) -> DataFrame:
    """District means of rating, reviews and score, and the place count.

    A grouped aggregate (partial on the map side) joined back on the
    district key; the aggregate has one row per district, so Spark
    broadcasts it when small and splits a skewed district otherwise.
    """
    return places.select("place_id", *DISTRICT_KEY).join(district_aggregates(places), DISTRICT_KEY, "left").select(
        "place_id", "city_id", "district", "district_avg_rating", "district_avg_reviews", "district_place_count",
        "district_avg_score")


def with_peers(places: DataFrame) -> DataFrame:
    """``places`` with the count and mean score of their (city, district, type), and whether they are above it."""
    agg = places.groupBy(*PEER_KEY).agg(F.count(F.lit(1)).alias("type_count_in_district"),
                                        F.avg("success_score").alias("type_avg_score"),
                                        F.min("success_score").alias("_least"), F.max("success_score").alias("_most"))
    # The mean of equal scores may differ from them by rounding.
    above = (F.col("_least") < F.col("_most")) & (F.col("success_score") > F.col("type_avg_score") * (1 + 1e-12))
    flag = F.when(above, 1).otherwise(0).cast("int")
    return places.join(agg, PEER_KEY, "left").select(
        *[places[c] for c in places.columns], "type_count_in_district", "type_avg_score", flag.alias("above_type_avg"))


def competition_stats(places: DataFrame) -> DataFrame:
    """Peer count and mean score per (city, district, type), and the above-peers flag."""
    return with_peers(places.select("place_id", *PEER_KEY, "success_score")).select(
        "place_id", "type_count_in_district", "type_avg_score", "above_type_avg")


def dimension_values(places: DataFrame, known_types=KNOWN_TYPES) -> DataFrame:
    """Per city: its distinct districts and the known types present, with their sort order."""
    d = places.select("city_id", F.lit("district").alias("dimension"), F.col("district").alias("value"))
    t = places.where(F.col("place_type").isin(*known_types)).select(
        "city_id", F.lit("type").alias("dimension"), F.col("place_type").alias("value"))
    vals = d.unionByName(t).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("city_id", "dimension").orderBy("value")
    return vals.select("city_id", "dimension", "value", F.row_number().over(w).cast("int").alias("ord"))


def approx_segment_quantiles(places: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and sketch-based score quartiles per (city, district, type)."""
    return approx_quantiles(places, "success_score", [0.25, 0.5, 0.75], PEER_KEY, ["q25", "q50", "q75"], accuracy)
