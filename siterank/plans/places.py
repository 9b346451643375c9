"""Place jobs: from raw place-search responses to the scored places table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import peers
from ..operators import places as pl
from ..operators import stats
from ..session import warehouse_root
from ..sources import store
from .common import log, raw, scored_places


def places_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place sighting in the usable responses."""
    return pl.places_ingest(raw(spark, data_dir, "place_responses"))


def response_audit(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Outcome of every response; failed and malformed ones go to a quarantine table."""
    responses = raw(spark, data_dir, "place_responses")
    parsed = pl.parse_place_responses(responses)
    bad = parsed.where(F.col("outcome").isin(pl.FAILED, pl.MALFORMED)).select(
        "response_id", "city_id", "district", "place_type", "tile", "requested_at", "http_status", "outcome", "body")
    store.publish_table(bad, quarantine_root or warehouse_root(spark, data_dir), "place_responses_quarantine")
    return pl.response_audit(responses)


def dedup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sighting per place id in arrival order."""
    return pl.dedup_places(pl.places_ingest(raw(spark, data_dir, "place_responses")))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings filled with the exact median of the known ratings."""
    filled = pl.median_impute(dedup_places(spark, data_dir))
    return filled.select("place_id", "rating", "rating_filled", "was_missing")


def success_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per place from its filled rating and review count."""
    return scored_places(spark, data_dir).select(
        "place_id", "rating", "review_count", "log_reviews", "rating_norm", "reviews_norm", "success_score")


def collect_places(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and publish ``places_ratings``; logs the ten best scores."""
    root = warehouse or warehouse_root(spark, data_dir)
    path = store.publish_table(scored_places(spark, data_dir, fresh=True), root, "places_ratings")
    table = spark.read.parquet(path)
    best = pl.top_places(table)
    store.write_csv_report(best, f"{path}-reports/top_places")
    for row in best.collect():
        log.info("top place %s %s %.2f", row["rank"], row["name"], row["success_score"])
    return table


def top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring places overall."""
    return pl.top_places(scored_places(spark, data_dir))


def target_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the score."""
    return stats.describe(scored_places(spark, data_dir), "success_score")


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts and business types a question may name, per city."""
    return peers.dimension_values(scored_places(spark, data_dir))


def district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district averages and counts attached to every place."""
    return peers.district_stats(scored_places(spark, data_dir))


def competition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer counts, peer mean score and above-peers flag per place."""
    return peers.competition_stats(scored_places(spark, data_dir))


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based score quartiles per district and type."""
    return peers.approx_segment_quantiles(scored_places(spark, data_dir))
