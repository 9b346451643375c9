"""Weather jobs: from raw archive responses to daily observations and climate features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import weather as we
from ..session import warehouse_root
from ..sources import store
from .common import daily_weather, raw


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable response and day."""
    return we.weather_ingest(raw(spark, data_dir, "weather_responses"))


def weather_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that contribute nothing, with the reason (failed, malformed, unequal)."""
    return we.weather_rejections(raw(spark, data_dir, "weather_responses"))


def collect_weather(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and publish ``weather_observations``; rejected responses go to quarantine."""
    root = warehouse or warehouse_root(spark, data_dir)
    store.publish_table(weather_rejections(spark, data_dir), root, "weather_responses_quarantine")
    path = store.publish_table(daily_weather(spark, data_dir, fresh=True), root, "weather_observations")
    return spark.read.parquet(path)


def weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weather per city and calendar month, with season flags."""
    return we.weather_monthly(daily_weather(spark, data_dir))


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three climate numbers per city."""
    return we.weather_summary(daily_weather(spark, data_dir))


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose weather departs from the city's normal for the calendar month."""
    return we.weather_anomalies(daily_weather(spark, data_dir))
