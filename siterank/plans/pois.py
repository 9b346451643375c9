"""Map jobs: from map nodes and ways to the POI table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import pois as po
from ..session import warehouse_root
from ..sources import store
from .common import raw, raw_pois


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located nodes inside each city's collection box."""
    return po.bbox_filter(raw(spark, data_dir, "map_nodes"), raw(spark, data_dir, "cities"))


def poi_tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-tagged nodes and ways, with seven tag columns."""
    return po.poi_tag_filter(raw(spark, data_dir, "map_nodes"), raw(spark, data_dir, "map_ways"))


def way_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vertex position of every fully resolved way."""
    return po.way_centroid(raw(spark, data_dir, "map_ways"), raw(spark, data_dir, "map_nodes"))


def collect_pois(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                 collected_at: dt.datetime | None = None) -> DataFrame:
    """Build and publish ``raw_pois``."""
    path = store.publish_table(raw_pois(spark, data_dir, collected_at, fresh=True), warehouse or warehouse_root(spark, data_dir), "raw_pois")
    return spark.read.parquet(path)


def poi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(POI, category) memberships of the extracted POIs."""
    return po.poi_categories(raw_pois(spark, data_dir))
