"""Market jobs: where businesses cluster, how markets move, and where to open a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import drift, history, sites
from ..operators import marketplaces as mp
from ..operators import models as md
from ..operators import weather as we
from ..operators.matching import match_places
from ..operators.opportunity import district_opportunity as rank_markets
from ..operators.places import dedup_places, places_ingest
from ..session import materialize, warehouse_root
from ..sources import store
from .answers import segment_filter
from .common import daily_weather, distinct_pois_with_categories, raw, raw_pois, scored_places
from .features import feature_rows
from .models import champion, score_places, train_test_split


def build_marketplaces(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Find clusters of neighbouring businesses and publish them as the marketplaces table."""
    found = mp.marketplaces(raw_pois(spark, data_dir), raw(spark, data_dir, "districts"))
    return spark.read.parquet(store.publish_table(found, warehouse or warehouse_root(spark, data_dir), "marketplaces"))


def match_places_to_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed place with the map point of the same business, its street and its opening hours."""
    return match_places(scored_places(spark, data_dir), raw_pois(spark, data_dir))


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.observations(raw(spark, data_dir, "place_responses"), raw(spark, data_dir, "place_lookups"))


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every place's rating and review count."""
    return history.place_versions(_observations(spark, data_dir))


def market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reviews per place, month by month, for every district and business type."""
    return history.market_trend(_observations(spark, data_dir), scored_places(spark, data_dir))


def site_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted success of a new business of each type at 2,500 points of every city, best sites first."""
    inputs = materialize(sites.site_features(
        sites.site_grid(raw(spark, data_dir, "cities")), scored_places(spark, data_dir),
        distinct_pois_with_categories(raw_pois(spark, data_dir)), we.weather_summary(daily_weather(spark, data_dir)),
        raw(spark, data_dir, "districts")))
    _, model = champion(spark, data_dir)
    columns = ["city_id", "place_type", "cell_row", "cell_col", "latitude", "longitude", "district", "type_count_in_district",
               "total_pois_500m"]
    return sites.best_first(md.predict(model, inputs, keep=columns))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the inputs that prediction jobs send have moved from those that models are trained on."""
    trained = feature_rows(spark, data_dir).where("success_score is not null")
    return drift.input_drift(trained, raw(spark, data_dir, "prediction_jobs"), md.MODEL_INPUTS)


def district_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts and business types of every city, most unmet demand first."""
    return rank_markets(raw(spark, data_dir, "districts"), scored_places(spark, data_dir), raw_pois(spark, data_dir),
                        segment_filter(spark, data_dir))


def business_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of places still open as time passes, per district and business type."""
    responses = raw(spark, data_dir, "place_responses")
    places = dedup_places(places_ingest(responses)).select("place_id", "response_id", "city_id", "district", "place_type").join(
        responses.select("response_id", F.col("requested_at").alias("start")), "response_id")
    return history.business_survival(places, history.place_statuses(raw(spark, data_dir, "place_lookups")))


def champion_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the champion's predictions against how places did in every later month."""
    predictions = score_places(spark, data_dir).select("place_id", "prediction").join(train_test_split(spark, data_dir), "place_id")
    top = scored_places(spark, data_dir).agg(F.max("log_reviews")).scalar()
    return drift.prediction_decay(predictions, history.monthly_outcomes(_observations(spark, data_dir), top))
