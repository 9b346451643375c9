"""Feature jobs: spatial features, the feature table, validation and refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import haversine_m
from ..operators import features as fe
from ..operators import peers, stats
from ..operators import weather as we
from ..operators.spatial import radius_join, sized_broadcast
from ..session import materialize, warehouse_root
from ..sources import store
from . import places as places_plan
from . import pois as pois_plan
from . import weather as weather_plan
from .common import built_once, daily_weather, distinct_pois_with_categories, log, raw, raw_pois, scored_places


def nearest_poi_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from every place to its nearest pharmacy, bank, supermarket and fuel POI."""
    places = scored_places(spark, data_dir)
    pois = distinct_pois_with_categories(raw_pois(spark, data_dir))
    near = fe.nearest_poi_features(places, pois)
    return places.select("place_id").join(near, "place_id", "left").select(
        "place_id", *[f"dist_nearest_{c}" for c in fe.NEAREST_CATEGORIES])


def radius_poi_count(spark: SparkSession, data_dir: str, radius_m: float = 500.0) -> DataFrame:
    """POIs within 500 m of every place: in total and for four categories."""
    places = scored_places(spark, data_dir)
    pois = distinct_pois_with_categories(raw_pois(spark, data_dir))
    out = fe.radius_poi_features(places, pois, radius_m)
    return out.select("place_id", "cafes_500m", "restaurants_500m", "pharmacies_500m", "banks_500m", "total_pois_500m")


def catchment_search(spark: SparkSession, data_dir: str, top_k: int = 20) -> DataFrame:
    """Up to 20 best-reviewed places of each type within each district centre's radius.

    The district table is small and proven so by a row count before it is
    broadcast; places stream through the grid join without a shuffle, and
    the per-(centre, type) top-k is a window group limit that trims each
    partition before the final ranking.
    """
    from pyspark.sql import Window
    centres = raw(spark, data_dir, "districts").select(
        "district_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"), "radius_m")
    max_r = centres.agg(F.max("radius_m")).first()[0] or 0.0
    catalog = scored_places(spark, data_dir).where(F.col("place_type").isin(*peers.KNOWN_TYPES)).select(
        "place_id", "place_type", "review_count", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    hits = radius_join(sized_broadcast(centres), catalog, "radius_m", max_radius_m=float(max_r))
    w = Window.partitionBy("district_id", "place_type").orderBy(F.col("review_count").desc(), F.col("place_id").asc())
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k)
    return ranked.select("district_id", "place_type", F.col("rank").cast("int").alias("rank"), "place_id", "distance_m")


def _features(spark: SparkSession, data_dir: str, places: DataFrame, pois: DataFrame, obs: DataFrame) -> DataFrame:
    climate = we.weather_summary(obs)
    table = fe.feature_table(places, distinct_pois_with_categories(pois), climate)
    return materialize(table, "features")


def publish_features(spark: SparkSession, table: DataFrame, root: str) -> DataFrame:
    """Publish the feature table and its Parquet copy; log the score summary."""
    path = store.publish_table(table, root, "features")
    store.publish_table(spark.read.parquet(path), root, "features_parquet")
    summary = stats.describe(spark.read.parquet(path), "success_score").first()
    log.info("success_score summary %s", summary.asDict() if summary else None)
    return spark.read.parquet(path)


def build_features(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and publish the per-place feature table from the raw inputs."""
    root = warehouse or warehouse_root(spark, data_dir)
    table = _features(spark, data_dir, scored_places(spark, data_dir), raw_pois(spark, data_dir),
                      daily_weather(spark, data_dir))
    return publish_features(spark, table, root)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, built and materialized (once per session) but not published."""
    return built_once(spark, ("features", data_dir), lambda: _features(
        spark, data_dir, scored_places(spark, data_dir), raw_pois(spark, data_dir), daily_weather(spark, data_dir)))


BASE_TABLES = ("raw_pois", "places_ratings", "weather_observations")


def check_tables(spark: SparkSession, tables: dict[str, DataFrame], fail: bool = True) -> DataFrame:
    """Row count of each base table; raises after reporting when any is empty."""
    rows = [(name, int(tables[name].count())) for name in BASE_TABLES]
    out = spark.createDataFrame([(n, c, c > 0) for n, c in rows], "table_name string, row_count bigint, passed boolean")
    for n, c in rows:
        log.info("table %s has %d rows", n, c)
    empty = [n for n, c in rows if c == 0]
    if fail and empty:
        raise RuntimeError(f"validation failed: empty tables {empty}")
    return out


def validate_tables(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Check that the three base tables built from ``data_dir`` are non-empty."""
    tables = {"raw_pois": raw_pois(spark, data_dir), "places_ratings": scored_places(spark, data_dir),
              "weather_observations": daily_weather(spark, data_dir)}
    return check_tables(spark, tables, fail)


def refresh_weather_daily(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily refresh: replace weather observations from the latest responses."""
    return weather_plan.collect_weather(spark, data_dir, warehouse)


def _existing_or_build(spark, root, name, build):
    snap = store.current_snapshot(spark, root, name)
    if snap is not None:
        return spark.read.parquet(snap)
    return build()


def refresh_places_weekly(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Weekly refresh: replace places, then rebuild features on the current POIs and weather."""
    root = warehouse or warehouse_root(spark, data_dir)
    places = places_plan.collect_places(spark, data_dir, root)
    pois = _existing_or_build(spark, root, "raw_pois", lambda: pois_plan.collect_pois(spark, data_dir, root))
    obs = _existing_or_build(spark, root, "weather_observations",
                             lambda: weather_plan.collect_weather(spark, data_dir, root))
    return publish_features(spark, _features(spark, data_dir, places, pois, obs), root)


def refresh_all_monthly(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                        run_date: dt.datetime | None = None) -> DataFrame:
    """Monthly refresh: replace POIs, weather and places, rebuild features, validate."""
    root = warehouse or warehouse_root(spark, data_dir)
    pois = pois_plan.collect_pois(spark, data_dir, root, run_date)
    obs = weather_plan.collect_weather(spark, data_dir, root)
    places = places_plan.collect_places(spark, data_dir, root)
    publish_features(spark, _features(spark, data_dir, places, pois, obs), root)
    return check_tables(spark, {"raw_pois": pois, "places_ratings": places, "weather_observations": obs})
