"""The per-place feature table: peers, surroundings, climate and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.encode import price_level_encoded
from . import peers
from .places import PLACES_COLUMNS
from .spatial import nearest_distances, radius_counts

NEAREST_CATEGORIES = ["pharmacy", "bank", "supermarket", "fuel"]
RADIUS_CATEGORIES = [("cafe", "cafes_500m"), ("restaurant", "restaurants_500m"), ("pharmacy", "pharmacies_500m"),
                     ("bank", "banks_500m")]

FEATURE_COLUMNS = PLACES_COLUMNS + [
    "district_avg_rating", "district_avg_reviews", "district_place_count", "district_avg_score",
    "type_count_in_district", "type_avg_score", "above_type_avg",
    "dist_nearest_pharmacy", "dist_nearest_bank", "dist_nearest_supermarket", "dist_nearest_fuel",
    "cafes_500m", "restaurants_500m", "pharmacies_500m", "banks_500m", "total_pois_500m",
    "avg_annual_temp", "rainy_days_per_year", "peak_season_months",
    "price_level_encoded", "log_review_count", "log_total_pois_500m",
]


def nearest_poi_features(places: DataFrame, pois: DataFrame, missing_value: float = 9999.0) -> DataFrame:
    """``dist_nearest_<category>`` per place, pivoted from the long result."""
    long = nearest_distances(places, pois, NEAREST_CATEGORIES, missing_value=missing_value)
    return long.groupBy("place_id").agg(
        *[F.max(F.when(F.col("category") == c, F.col("distance_m"))).alias(f"dist_nearest_{c}") for c in NEAREST_CATEGORIES])


def radius_poi_features(places: DataFrame, pois: DataFrame, radius_m: float = 500.0) -> DataFrame:
    return radius_counts(places, pois, RADIUS_CATEGORIES, radius_m, total_name="total_pois_500m")


def indicator_columns(df: DataFrame, column: str, prefix: str) -> list:
    """One boolean per distinct observed value of ``column`` (sorted), true where equal.

    Column names that would differ only in case, which Spark cannot tell
    apart, get a number from the second one on.
    """
    values = sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())
    used: set[str] = set()
    cols = []
    for v in values:
        name, number = f"{prefix}{v}", 1
        while name.lower() in used:
            number += 1
            name = f"{prefix}{v}_{number}"
        used.add(name.lower())
        cols.append(F.coalesce(F.col(column) == F.lit(v), F.lit(False)).alias(name))
    return cols


def feature_table(places: DataFrame, pois: DataFrame, climate: DataFrame, with_indicators: bool = True) -> DataFrame:
    """One row per place with every feature column.

    ``pois``: one row per distinct POI with ``cats``; ``climate``: the
    weather summary per city.  District and peer statistics are grouped
    aggregates joined on their keys; the spatial features come keyed by
    place and are joined on it.
    """
    near = nearest_poi_features(places, pois)
    dens = radius_poi_features(places, pois)
    out = (peers.with_peers(places).join(peers.district_aggregates(places), peers.DISTRICT_KEY, "left")
           .join(near, "place_id", "left").join(dens, "place_id", "left").join(climate, "city_id", "left"))
    out = (out.withColumn("price_level_encoded", price_level_encoded(F.col("price_level")))
           .withColumn("log_review_count", F.log1p(F.col("review_count").cast("double")))
           .withColumn("log_total_pois_500m", F.log1p(F.col("total_pois_500m").cast("double"))))
    cols = [F.col(c) for c in FEATURE_COLUMNS]
    if with_indicators:
        cols += indicator_columns(places, "place_type", "type_") + indicator_columns(places, "district", "district_")
    return out.select(*cols)
