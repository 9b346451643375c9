"""Raw input tables, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` under the data folder.  Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "cities",
    "districts",
    "place_responses",
    "map_nodes",
    "map_ways",
    "weather_responses",
    "ask_requests",
    "prediction_jobs",
    "metric_samples",
    "training_runs",
    "logged_models",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name."""
    return spark.read.parquet(table_path(data_dir, name))
