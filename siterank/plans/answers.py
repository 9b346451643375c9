"""Question jobs: intents, segment resolution, segment statistics and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import peers
from ..operators import requests as rq
from ..operators import segments as sg
from .common import raw, scored_places


def intent_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed intent of every distinct, non-blank question."""
    return rq.intent_parse(raw(spark, data_dir, "ask_requests"))


def _resolved(spark: SparkSession, data_dir: str, places: DataFrame) -> DataFrame:
    dims = peers.dimension_values(places)
    return rq.resolve_segments(rq.intent_parse(raw(spark, data_dir, "ask_requests")), dims)


def _segment_counts(places: DataFrame) -> DataFrame:
    return sg.segment_rows(places).groupBy(*sg.SEGMENT_KEY).agg(F.count(F.lit(1)).alias("n_places"))


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved district and type per question, with warnings and the matching place count."""
    places = scored_places(spark, data_dir)
    res = _resolved(spark, data_dir, places)
    counts = _segment_counts(places)
    j = res.join(counts, sg.segment_join_condition(counts, res), "left")
    return j.select(res["request_id"], res["city_id"], "resolved_district", "resolved_type", "warnings",
                    F.coalesce(F.col("n_places"), F.lit(0)).cast("bigint").alias("n_places"))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics of every segment, rollups included."""
    places = scored_places(spark, data_dir)
    return sg.segment_summary(places, peers.dimension_values(places))


def segment_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best places of every segment, rollups included."""
    return sg.segment_top_places(scored_places(spark, data_dir))


def asked_segments(spark: SparkSession, data_dir: str, places: DataFrame) -> DataFrame:
    return _resolved(spark, data_dir, places).select("city_id", "resolved_district", "resolved_type").distinct()


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers of every place in the segments that questions asked about."""
    places = scored_places(spark, data_dir)
    return sg.map_markers(places, asked_segments(spark, data_dir, places))


def map_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map centre and zoom of each asked segment."""
    places = scored_places(spark, data_dir)
    return sg.map_viewport(places, asked_segments(spark, data_dir, places), raw(spark, data_dir, "cities"))
