"""Shared inputs of the jobs: raw tables and the three base tables.

Base tables that several later steps read (scored places, POIs, daily
weather) are materialized once per job in the checkpoint folder, so each
later use reads the result instead of re-parsing the raw payloads.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import places as pl
from ..operators import pois as po
from ..operators import weather as we
from ..session import materialize
from ..sources import store
from ..sources.tables import read_table

log = logging.getLogger("siterank")

# Base tables materialized in this session, by (application, table, input folder, parameters), with
# the state of the input they were built from.  One build serves every later query until the input
# changes; jobs that collect or refresh a table build it anew.
_BUILT: dict[tuple, tuple[list, DataFrame]] = {}


def built_once(spark: SparkSession, key: tuple, build, fresh: bool = False) -> DataFrame:
    """The table of ``key``, built on first use; ``fresh`` builds it anew from the current input."""
    k = (spark.sparkContext.applicationId, *key)
    if fresh:
        _BUILT.pop(k, None)
        _BUILT.pop((k[0], "features", key[1]), None)
    state = store.folder_state(spark, key[1])
    if k not in _BUILT or _BUILT[k][0] != state:
        _BUILT[k] = state, build()
    return _BUILT[k][1]


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def logical_date(run_date: dt.datetime | None = None) -> dt.datetime:
    """The job's logical time: midnight UTC of the run day unless given."""
    if run_date is not None:
        return run_date
    now = dt.datetime.now(dt.timezone.utc)
    return dt.datetime(now.year, now.month, now.day, tzinfo=dt.timezone.utc)


def scored_places(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """The places table: deduplicated sightings, median-filled and scored."""
    def build():
        deduped = pl.dedup_places(pl.places_ingest(raw(spark, data_dir, "place_responses")))
        deduped = materialize(deduped, "places-dedup")
        return materialize(pl.score_places_table(deduped), "places")
    return built_once(spark, ("places", data_dir), build, fresh)


def raw_pois(spark: SparkSession, data_dir: str, collected_at: dt.datetime | None = None,
             fresh: bool = False) -> DataFrame:
    """The POI table from map nodes and ways."""
    when = logical_date(collected_at)

    def build():
        pois = po.collect_pois(raw(spark, data_dir, "map_nodes"), raw(spark, data_dir, "map_ways"),
                               raw(spark, data_dir, "cities"), when)
        return materialize(pois, "pois")
    return built_once(spark, ("pois", data_dir, when.isoformat()), build, fresh)


def daily_weather(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """Daily observations per city, latest fetch winning."""
    def build():
        days = we.weather_ingest(raw(spark, data_dir, "weather_responses"))
        return materialize(we.latest_observations(days), "weather")
    return built_once(spark, ("weather", data_dir), build, fresh)


def distinct_pois_with_categories(pois: DataFrame) -> DataFrame:
    """One row per POI element (whatever the number of boxes it lies in), with its categories."""
    one = pois.groupBy("element", "element_id").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
        F.first("amenity").alias("amenity"), F.first("shop").alias("shop"))
    cats = F.array_compact(F.array(*[F.when(F.col(t) == v, F.lit(c)) for c, t, v in po.POI_CATEGORIES]))
    return one.select("element", "element_id", "latitude", "longitude", cats.alias("cats"))
