"""Training runs, logged models and the champion alias, as tables.

Runs, logged models and registered versions are append-only Parquet
tables; the champion alias is a replaced one-row table.  Choosing the
champion is a join of models to their runs and a global top-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_COLUMNS = ["run_id", "run_seq", "experiment", "model", "params", "rmse", "mae", "r2", "cv_r2_mean", "cv_r2_std",
               "model_path", "started_at"]
MODEL_COLUMNS = ["model_id", "name", "source_run_id", "r2", "created_at"]


def model_scores(runs: DataFrame, models: DataFrame) -> DataFrame:
    """Each logged model with its score: its own r2, else its run's; unscored models dropped."""
    r = runs.select(F.col("run_id").alias("_run_id"), F.col("r2").alias("_run_r2"), F.col("model_path").alias("_path"))
    j = models.join(r, models["source_run_id"] == r["_run_id"], "left")
    return j.withColumn("score", F.coalesce(F.col("r2"), F.col("_run_r2"))).where(F.col("score").isNotNull()).select(
        *MODEL_COLUMNS, "score", F.col("_path").alias("model_path"))


def pick_champion(scored: DataFrame) -> DataFrame:
    """Highest score; ties by earliest created_at, then smallest model_id."""
    return scored.orderBy(F.col("score").desc(), F.col("created_at").asc(), F.col("model_id").asc()).limit(1)


def leaderboard(runs: DataFrame) -> DataFrame:
    """Runs with an r2, ranked per experiment by r2 (ties by run_seq)."""
    w = Window.partitionBy("experiment").orderBy(F.col("r2").desc(), F.col("run_seq").asc())
    return runs.where(F.col("r2").isNotNull()).select(
        "experiment", F.row_number().over(w).cast("int").alias("rank"), "run_id", "run_seq", "model", "r2", "rmse",
        "mae", "cv_r2_mean")
