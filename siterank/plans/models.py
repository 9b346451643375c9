"""Model jobs: training matrix, fits, tuning, stacking, explanations and the champion.

Training runs at full size: 200 trees a model, five folds, and a search of 30
trials with 100 to 500 trees each.  The search takes tens of minutes even on
small tables, since each boosted tree costs several Spark jobs; callers may
pass another ``budget``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explain as ex
from ..operators import models as md
from ..operators import registry as rg
from ..operators import segments as sg
from ..session import materialize, new_run_dir, warehouse_root
from ..sources import store
from .answers import asked_segments
from .common import log, raw
from .features import feature_rows

def _matrix(spark: SparkSession, data_dir: str, drop=(), seed: int = 42, features: DataFrame | None = None):
    features = features if features is not None else feature_rows(spark, data_dir)
    matrix, inputs, medians = md.training_matrix(features, drop=drop)
    matrix = materialize(matrix.withColumn("is_test", md.split_column(seed)), "matrix")
    return matrix, inputs, medians


def _train_test(matrix: DataFrame):
    return matrix.where(~F.col("is_test")).drop("is_test"), matrix.where(F.col("is_test")).drop("is_test")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and median-filled model inputs per labelled place."""
    matrix, _, _ = _matrix(spark, data_dir)
    return matrix.drop("is_test")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Test flag per place: a fixed hash of place id and seed, about 20%."""
    matrix, _, _ = _matrix(spark, data_dir, seed=seed)
    return matrix.select("place_id", "is_test")


def _fit_on_train(spark, data_dir, candidates, budget: md.Budget):
    matrix, inputs, medians = _matrix(spark, data_dir)
    train, test = _train_test(matrix)
    fitted = md.run_parallel(lambda c: (c, c.fit(train, inputs, medians, budget)), candidates, budget.parallelism)
    return fitted, train, test, inputs


def regression_metrics(spark: SparkSession, data_dir: str, budget: md.Budget = md.FULL) -> DataFrame:
    """Holdout RMSE, MAE and R^2 of ridge, forest and boosting."""
    cands = md.default_candidates(budget)[:3]
    fitted, _, test, _ = _fit_on_train(spark, data_dir, cands, budget)
    parts = []
    for cand, model in fitted:
        scored = model.transform(test).select("label", "prediction")
        parts.append(md.regression_metrics(scored).select(F.lit(cand.name).alias("model"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate(spark: SparkSession, data_dir: str, budget: md.Budget = md.FULL) -> DataFrame:
    """Five-fold R^2 over all rows for ridge, forest and boosting."""
    matrix, inputs, medians = _matrix(spark, data_dir)
    rows = []
    for cand in md.default_candidates(budget)[:3]:
        rows += md.cross_validate(cand, matrix.drop("is_test"), inputs, medians, budget)
    return spark.createDataFrame([(r["model"], r["fold"], r["n_fit"], r["n_eval"], r["r2"]) for r in rows],
                                 "model string, fold int, n_fit bigint, n_eval bigint, r2 double")


def ridge_regression(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients on the standardized scale, plus the intercept."""
    matrix, inputs, medians = _matrix(spark, data_dir)
    train, _ = _train_test(matrix)
    model = md.fit_ridge(train, inputs, medians, alpha)
    n = train.count()
    coef = md.ridge_coefficients(model, train, inputs)
    return spark.createDataFrame([(f, c, n) for f, c in coef], "feature string, coefficient double, n_fit bigint")


def _test_predictions(spark, data_dir, cand: md.Candidate, budget: md.Budget) -> DataFrame:
    fitted, _, test, _ = _fit_on_train(spark, data_dir, [cand], budget)
    return md.predict(fitted[0][1], test)


def random_forest(spark: SparkSession, data_dir: str, budget: md.Budget = md.FULL) -> DataFrame:
    """Forest predictions for the test rows."""
    return _test_predictions(spark, data_dir, md.default_candidates(budget)[1], budget)


def gradient_boosting(spark: SparkSession, data_dir: str, budget: md.Budget = md.FULL) -> DataFrame:
    """Boosted-tree predictions for the test rows."""
    return _test_predictions(spark, data_dir, md.default_candidates(budget)[2], budget)


def search_trials(train: DataFrame, inputs, medians, registry: str, budget: md.Budget = md.FULL, seed: int = 42) -> list[dict]:
    """The search's trials, with every finished fit stored in the registry.

    A search over the same rows, inputs, sizes and seed goes on where an
    earlier one stopped, whichever job asks for it.
    """
    spark = train.sparkSession
    rows = train.agg(F.count(F.lit(1)), F.sum(F.xxhash64(md.KEY, "label", *inputs).cast("decimal(38,0)"))).first()
    asked = (tuple(rows), list(inputs), seed, budget.search_trials, budget.search_folds, budget.search_trees)
    table = f"{registry}/search_trials/{hashlib.sha1(repr(asked).encode()).hexdigest()[:16]}"

    def record(trial: int, fold: int, r2: float | None) -> None:
        # A folder per fit, since fits end side by side.
        spark.createDataFrame([(r2,)], "r2 double").coalesce(1).write.mode("append").parquet(f"{table}/trial={trial}/fold={fold}")

    stored = _read_or_empty(spark, table, "r2 double, trial int, fold int").collect()
    return md.hyperparameter_search(train, inputs, medians, budget, seed, {(r["trial"], r["fold"]): r["r2"] for r in stored}, record)


def hyperparameter_search(spark: SparkSession, data_dir: str, seed: int = 42, budget: md.Budget = md.FULL) -> DataFrame:
    """Seeded random search of boosting parameters by 3-fold R^2; the best is refitted."""
    matrix, inputs, medians = _matrix(spark, data_dir)
    train, _ = _train_test(matrix)
    trials = search_trials(train, inputs, medians, _registry(spark, data_dir), budget, seed)
    best = next((t for t in trials if t["is_best"]), None)
    if best is not None:
        md.default_candidates(budget, best)[2].fit(train, inputs, medians, budget)
    return spark.createDataFrame(
        [(t["trial"], t["n_trees"], t["max_depth"], t["learning_rate"], t["row_sample"], t["col_sample"], t["cv_r2"],
          t["is_best"]) for t in trials],
        "trial int, n_trees int, max_depth int, learning_rate double, row_sample double, col_sample double, "
        "cv_r2 double, is_best boolean")


def stacking_ensemble(spark: SparkSession, data_dir: str, budget: md.Budget = md.FULL) -> DataFrame:
    """Stacked-model predictions for the test rows; the model is saved."""
    fitted, _, test, _ = _fit_on_train(spark, data_dir, [md.default_candidates(budget)[3]], budget)
    model = fitted[0][1]
    model.save(f"{new_run_dir(spark, 'stack')}/model")
    return md.predict(model, test)


def shap_importance(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                    budget: md.Budget = md.FULL) -> DataFrame:
    """Mean |SHAP| per input of the boosted model over the test rows; CSV of the top ten."""
    fitted, _, test, inputs = _fit_on_train(spark, data_dir, [md.default_candidates(budget)[2]], budget)
    contrib = ex.shap_values(fitted[0][1], test)
    ranked = materialize(ex.mean_abs_shap(contrib, inputs), "shap")
    store.write_csv_report(ranked.where(F.col("rank") <= 10).orderBy("rank"),
                           report_dir or f"{new_run_dir(spark, 'reports')}/importance")
    return ranked


def model_leaderboard(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Runs ranked per experiment by holdout R^2; written as CSV."""
    board = rg.leaderboard(raw(spark, data_dir, "training_runs"))
    store.write_csv_report(board.orderBy("experiment", "rank"), report_dir or f"{new_run_dir(spark, 'reports')}/leaderboard")
    return board


# ---------------------------------------------------------------- registry


def _registry(spark, data_dir, warehouse=None):
    return (warehouse or warehouse_root(spark, data_dir)).rstrip("/") + "/registry"


def _read_or_empty(spark, path, schema):
    return spark.read.schema(schema).parquet(path) if _path_exists(spark, path) else spark.createDataFrame([], schema)


RUNS_SCHEMA = ("run_id string, run_seq bigint, experiment string, model string, params map<string,string>, "
               "rmse double, mae double, r2 double, cv_r2_mean double, cv_r2_std double, model_path string, "
               "started_at timestamp")
MODELS_SCHEMA = "model_id string, name string, source_run_id string, r2 double, created_at timestamp"
VERSIONS_SCHEMA = "model_id string, name string, source_run_id string, score double, version bigint, registered_at timestamp"


def register_champion(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Best logged model across experiments becomes the next champion version."""
    reg = registry or _registry(spark, data_dir)
    scored = rg.model_scores(raw(spark, data_dir, "training_runs"), raw(spark, data_dir, "logged_models"))
    return _register(spark, reg, scored)


def _register(spark, reg, scored) -> DataFrame:
    best = rg.pick_champion(scored).collect()
    if not best:
        return spark.createDataFrame([], "model_id string, name string, source_run_id string, score double, version bigint")
    versions = _read_or_empty(spark, f"{reg}/model_versions", VERSIONS_SCHEMA)
    version = versions.count() + 1
    b = best[0]
    row = (b["model_id"], b["name"], b["source_run_id"], float(b["score"]), version)
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([row + (now,)], VERSIONS_SCHEMA).write.mode("append").parquet(f"{reg}/model_versions")
    alias = spark.createDataFrame([("champion",) + row], "alias string, model_id string, name string, "
                                  "source_run_id string, score double, version bigint")
    store.publish_table(alias, reg, "aliases")
    return spark.createDataFrame([row], "model_id string, name string, source_run_id string, score double, version bigint")


def _log_runs(spark, reg, runs: list[tuple]) -> DataFrame:
    """Append runs and their saved models to the registry."""
    runs_df = spark.createDataFrame(runs, RUNS_SCHEMA)
    runs_df.write.mode("append").parquet(f"{reg}/runs")
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(f"m-{uuid.uuid4().hex[:24]}", r[3], r[0], r[7], now) for r in runs], MODELS_SCHEMA).write.mode(
        "append").parquet(f"{reg}/logged_models")
    return runs_df


def _log_first_model(spark, data_dir, reg) -> None:
    """Fit, save and log one forest at full size, for a registry without any stored model."""
    cand = md.default_candidates(md.FULL)[1]
    started = dt.datetime.now(dt.timezone.utc)
    fitted, _, test, _ = _fit_on_train(spark, data_dir, [cand], md.FULL)
    run_id = uuid.uuid4().hex
    path = f"{reg}/models/{run_id}/model"
    fitted[0][1].save(path)
    met = md.metrics_row(fitted[0][1], test)
    seq = _read_or_empty(spark, f"{reg}/runs", RUNS_SCHEMA).agg(F.max("run_seq")).first()[0] or 0
    _log_runs(spark, reg, [(run_id, seq + 1, "first-model", cand.name, {k: str(v) for k, v in cand.params.items()},
                            met["rmse"], met["mae"], met["r2"], None, None, path, started)])


def train_and_log(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                  experiment: str = "site-score", budget: md.Budget = md.FULL) -> DataFrame:
    """Train every candidate, log runs and models, save them, and write the reports."""
    reg = _registry(spark, data_dir, warehouse)
    matrix, inputs, medians = _matrix(spark, data_dir)
    train, test = _train_test(matrix)
    trials = search_trials(train, inputs, medians, reg, budget)
    best = next((t for t in trials if t["is_best"]), None)
    cands = md.default_candidates(budget, best)
    all_rows = matrix.drop("is_test")
    seq0 = _read_or_empty(spark, f"{reg}/runs", RUNS_SCHEMA).agg(F.max("run_seq")).first()[0] or 0

    def train_one(item):
        i, cand = item
        run_id = uuid.uuid4().hex
        started = dt.datetime.now(dt.timezone.utc)
        model = cand.fit(train, inputs, medians, budget)
        path = f"{reg}/models/{run_id}/model"
        model.save(path)
        met = md.metrics_row(model, test)
        mean, std = md.cv_summary(md.cross_validate(cand, all_rows, inputs, medians, budget))
        params = {k: str(v) for k, v in cand.params.items()}
        return (run_id, seq0 + i + 1, experiment, cand.name, params, met["rmse"], met["mae"], met["r2"], mean, std,
                path, started)

    runs = md.run_parallel(train_one, list(enumerate(cands)), len(cands))
    runs_df = _log_runs(spark, reg, runs)
    reports = f"{reg}/reports/{runs[0][0]}"
    store.write_csv_report(rg.leaderboard(runs_df).orderBy("experiment", "rank"), f"{reports}/leaderboard")
    tree_runs = [r for r in runs if r[3] in ("gradient_boosting", "random_forest") and r[7] is not None]
    if tree_runs:
        top = max(tree_runs, key=lambda r: r[7])
        contrib = ex.shap_values(PipelineModel.load(top[10]), test)
        store.write_csv_report(ex.mean_abs_shap(contrib, inputs).orderBy("rank"), f"{reports}/importance")
    for r in runs:
        log.info("run %s %s r2=%s", r[1], r[3], r[7])
    return runs_df.select("run_id", "run_seq", "model", "rmse", "mae", "r2", "cv_r2_mean", "cv_r2_std", "model_path")


_LOADED: dict[str, PipelineModel] = {}


def _path_exists(spark, path: str) -> bool:
    fs, p = store._hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _alias_id(spark: SparkSession, reg: str) -> str | None:
    """The model_id under the champion alias; None before the first registration."""
    path = store.current_snapshot(spark, reg, "aliases")
    row = spark.read.parquet(path).where("alias = 'champion'").first() if path else None
    return row["model_id"] if row else None


def champion(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> tuple[dict, PipelineModel]:
    """The model under the champion alias if its files are stored, else the best logged model whose files are.

    Logged models are those of the given registry tables and those logged
    here.  If none is stored, one forest is fitted and logged first.
    """
    reg = _registry(spark, data_dir, warehouse)
    for attempt in range(2):
        runs = raw(spark, data_dir, "training_runs").select(*rg.RUN_COLUMNS).unionByName(
            _read_or_empty(spark, f"{reg}/runs", RUNS_SCHEMA))
        models = raw(spark, data_dir, "logged_models").select(*rg.MODEL_COLUMNS).unionByName(
            _read_or_empty(spark, f"{reg}/logged_models", MODELS_SCHEMA))
        ranked = rg.model_scores(runs, models).orderBy(F.col("score").desc(), F.col("created_at").asc(),
                                                       F.col("model_id").asc()).collect()
        named = _alias_id(spark, reg)
        ranked.sort(key=lambda r: r["model_id"] != named)
        for r in ranked:
            path = r["model_path"]
            if path and _path_exists(spark, path):
                if path not in _LOADED:
                    _LOADED[path] = PipelineModel.load(path)
                return r.asDict(), _LOADED[path]
        if attempt == 0:
            _log_first_model(spark, data_dir, reg)
    raise RuntimeError("no loadable model after training")


def top_drivers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The champion's five most important inputs by its built-in importance."""
    _, model = champion(spark, data_dir)
    table = ex.importance_table(model)
    schema = "rank int, feature string, importance double"
    if table is None:
        return spark.createDataFrame([], schema)
    table = table.sort_values(["importance", "feature"], ascending=[False, True]).head(k)
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(zip(table["feature"], table["importance"]))],
                                 schema)


def score_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion prediction for every place of the feature table."""
    _, model = champion(spark, data_dir)
    feats = feature_rows(spark, data_dir)
    return md.predict(model, feats, keep=("place_id", "success_score")).select(
        "place_id", F.col("success_score").alias("label"), "prediction")


def segment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each input adds to the champion's predictions for the places of every district and business type."""
    _, model = champion(spark, data_dir)
    inputs, means = md.model_inputs(model), None
    if not any(isinstance(stage, ex.ENSEMBLES) for stage in model.stages):
        matrix, known, _ = _matrix(spark, data_dir)
        means = dict.fromkeys(inputs, 0.0) | _train_test(matrix)[0].agg(*[F.avg(c).alias(c) for c in known]).first().asDict()
    segment = ["city_id", "district", "place_type"]
    return ex.segment_contributions(ex.shap_values(model, feature_rows(spark, data_dir), segment, means), inputs, segment)


def segment_predictions(spark: SparkSession, data_dir: str, feats: DataFrame, asked: DataFrame) -> DataFrame:
    _, model = champion(spark, data_dir)
    rows = sg.segment_rows(feats)
    scored = md.predict(model, rows, keep=("city_id", "seg_district", "seg_type"))
    agg = scored.groupBy("city_id", "seg_district", "seg_type").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("prediction").alias("_mean"), F.max("prediction").alias("_max"))
    keys = ["city_id", "resolved_district", "resolved_type"]
    cond = [F.col("city_id").eqNullSafe(F.col("_c")), F.col("resolved_district").eqNullSafe(F.col("seg_district")),
            F.col("resolved_type").eqNullSafe(F.col("seg_type"))]
    agg = agg.withColumnRenamed("city_id", "_c")
    out = asked.join(agg, cond, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select(*keys, n.alias("n_places"), F.round("_mean", 1).alias("predicted_mean"),
                      F.round("_max", 1).alias("predicted_max"),
                      F.when(n == 0, F.lit("no matching places to analyze")).alias("note"))


def segment_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion predictions summarized per asked segment."""
    feats = feature_rows(spark, data_dir)
    return segment_predictions(spark, data_dir, feats, asked_segments(spark, data_dir, feats))


def leakage_comparison(spark: SparkSession, data_dir: str, budget: md.Budget = md.FULL) -> DataFrame:
    """Holdout accuracy of each candidate with all inputs and without the label-derived ones."""
    feats = feature_rows(spark, data_dir)
    rows = []
    for variant, drop in (("all_inputs", ()), ("no_label_derived", md.LABEL_DERIVED)):
        matrix, inputs, medians = _matrix(spark, data_dir, drop=drop, features=feats)
        train, test = _train_test(matrix)
        trials = search_trials(train, inputs, medians, _registry(spark, data_dir), budget)
        best = next((t for t in trials if t["is_best"]), None)
        cands = md.default_candidates(budget, best)

        def one(c, train=train, test=test, inputs=inputs, medians=medians):
            return c.name, md.metrics_row(c.fit(train, inputs, medians, budget), test)

        for name, met in md.run_parallel(one, cands, len(cands)):
            rows.append((name, variant, len(inputs), met["rmse"], met["mae"], met["r2"]))
    return spark.createDataFrame(rows, "model string, variant string, n_inputs int, rmse double, mae double, r2 double")
