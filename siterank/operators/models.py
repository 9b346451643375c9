"""Regression models on the feature table with Spark MLlib.

Every fitted model is one ``PipelineModel``: a ``SQLTransformer`` that fills
missing inputs with the medians of the training matrix, a
``VectorAssembler`` over the inputs in trained order, and the regressor
(for the stack: three base regressors and a linear combiner over their
predictions).  Saving and loading a model therefore keeps its fill values,
and scoring never needs the training data.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stats import exact_median

# Numeric feature-table columns that reach the model, in trained order.
MODEL_INPUTS = [
    "latitude", "longitude", "district_avg_rating", "district_avg_reviews", "district_place_count",
    "district_avg_score", "type_count_in_district", "type_avg_score", "above_type_avg",
    "dist_nearest_pharmacy", "dist_nearest_bank", "dist_nearest_supermarket", "dist_nearest_fuel",
    "cafes_500m", "restaurants_500m", "pharmacies_500m", "banks_500m", "total_pois_500m",
    "avg_annual_temp", "rainy_days_per_year", "peak_season_months", "price_level_encoded", "log_total_pois_500m",
]
# Inputs computed from the label itself (target leakage).
LABEL_DERIVED = ["type_avg_score", "above_type_avg", "district_avg_score", "district_avg_rating", "district_avg_reviews"]
LABEL = "success_score"
KEY = "place_id"


@dataclass(frozen=True)
class Budget:
    """Sizes of the training work: trees, trials and folds."""
    boost_trees: int = 200
    forest_trees: int = 200
    search_trials: int = 30
    search_folds: int = 3
    search_trees: tuple[int, int] = (100, 500)
    cv_folds: int = 5
    stack_folds: int = 5
    parallelism: int = 8


FULL = Budget()


# ---------------------------------------------------------------- matrix


def input_medians(features: DataFrame, inputs: Sequence[str]) -> dict[str, float | None]:
    """Exact median of every input in one job over the unpivoted inputs."""
    long = features.select(KEY, *[F.col(c).cast("double").alias(c) for c in inputs]).unpivot(
        KEY, list(inputs), "feature", "value")
    med = exact_median(long, "value", ["feature"]).collect()
    found = {r["feature"]: r["median"] for r in med}
    return {c: found.get(c) for c in inputs}


def training_matrix(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, drop: Sequence[str] = ()):
    """Labelled rows, the usable inputs and their fill medians.

    Inputs null in every row are dropped.  Returns (matrix, inputs, medians)
    where the matrix has place_id, label and the median-filled inputs.
    """
    rows = features.where(F.col(LABEL).isNotNull())
    cand = [c for c in inputs if c not in set(drop)]
    medians = input_medians(rows, cand)
    used = [c for c in cand if medians[c] is not None]
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))).alias(c) for c in used]
    matrix = rows.select(F.col(KEY), F.col(LABEL).cast("double").alias("label"), *filled)
    return matrix, used, {c: float(medians[c]) for c in used}


def _bucket(key: str, salt: str, modulus: int):
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), F.col(key)))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(modulus))


def split_column(seed: int = 42, test_permille: int = 200, key: str = KEY):
    """True for test rows: a fixed function of the key and the seed (about 20%)."""
    return _bucket(key, f"split{seed}", 1000) < F.lit(test_permille)


def fold_column(k: int, seed: int = 42, key: str = KEY, salt: str = "fold"):
    """Fold 0..k-1: a fixed function of the key and the seed."""
    return _bucket(key, f"{salt}{seed}", 1000 * k).cast("int") % F.lit(k)


# ---------------------------------------------------------------- pipelines


def fill_stage(inputs: Sequence[str], medians: dict[str, float]) -> SQLTransformer:
    """Replace nulls (and NaN) by the stored medians; part of the saved model."""
    parts = [f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), NULL), CAST('{float(medians[c])!r}' AS DOUBLE)) AS `__in_{i}`"
             for i, c in enumerate(inputs)]
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def assembler(inputs: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=[f"__in_{i}" for i in range(len(inputs))], outputCol=out, handleInvalid="keep")


def model_inputs(model: PipelineModel) -> list[str]:
    """Input names in trained order, read back from a saved pipeline."""
    stmt = model.stages[0].getStatement()
    names = []
    for part in stmt.split(" AS `__in_")[:-1]:
        names.append(part.rsplit("CAST(`", 1)[1].split("`", 1)[0])
    return names


def align_inputs(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Add absent inputs as 0 so the model sees every trained input."""
    have = set(df.columns)
    missing = [F.lit(0.0).alias(c) for c in inputs if c not in have]
    return df.select("*", *missing) if missing else df


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Model output on ``df``: absent inputs 0, missing values the stored medians."""
    out = model.transform(align_inputs(df, model_inputs(model)))
    return out.select(*keep, F.col("prediction").cast("double").alias("prediction"))


def ridge_reg_param(train: DataFrame, alpha: float = 1.0) -> float:
    """MLlib's regParam for the objective sum of squares + alpha * |w|^2.

    MLlib scales its penalty by the label deviation and the row count.
    """
    r = train.agg(F.stddev_pop("label").alias("s"), F.count(F.lit(1)).alias("n")).first()
    if not r["n"] or not r["s"]:
        return 0.0
    return float(alpha) * float(r["s"]) / float(r["n"])


def constant_inputs(train: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Inputs with min = max over the rows: no information for a linear fit."""
    r = train.agg(*[(F.max(c) == F.min(c)).alias(c) for c in inputs]).first()
    return [c for c in inputs if r[c] is None or r[c]]


@dataclass
class Candidate:
    """A named model recipe: how to fit it on a training matrix."""
    name: str
    kind: str
    params: dict

    def fit(self, train: DataFrame, inputs: Sequence[str], medians: dict[str, float],
            budget: Budget = FULL) -> PipelineModel:
        if self.kind == "ridge":
            return fit_ridge(train, inputs, medians, **self.params)
        if self.kind == "forest":
            return fit_pipeline(train, inputs, medians, forest(**self.params))
        if self.kind == "boosting":
            return fit_pipeline(train, inputs, medians, boosting(**self.params))
        if self.kind == "stack":
            from .stacking import fit_stack
            return fit_stack(train, inputs, medians, budget=budget, **self.params)
        raise ValueError(self.kind)


def forest(n_trees: int = 200, max_depth: int = 8, min_split: int = 5, seed: int = 42, prediction_col="prediction",
           features_col="features") -> RandomForestRegressor:
    """Regression forest; a node needs at least ``min_split`` rows to split."""
    return RandomForestRegressor(numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=max(1, -(-min_split // 2)),
                                 seed=seed, featureSubsetStrategy="all", predictionCol=prediction_col,
                                 featuresCol=features_col)


def boosting(n_trees: int = 200, max_depth: int = 5, learning_rate: float = 0.05, row_sample: float = 1.0,
             col_sample: float = 1.0, seed: int = 42, prediction_col="prediction", features_col="features") -> GBTRegressor:
    """Squared-loss boosted trees.  Column sampling is per node in MLlib."""
    strategy = "all" if col_sample >= 1.0 else f"{col_sample:.6f}"
    return GBTRegressor(maxIter=n_trees, maxDepth=max_depth, stepSize=learning_rate, subsamplingRate=row_sample,
                        featureSubsetStrategy=strategy, seed=seed, lossType="squared", predictionCol=prediction_col,
                        featuresCol=features_col)


def fit_pipeline(train: DataFrame, inputs, medians, estimator) -> PipelineModel:
    return Pipeline(stages=[fill_stage(inputs, medians), assembler(inputs), estimator]).fit(train)


def fit_ridge(train: DataFrame, inputs, medians, alpha: float = 1.0, standardize: bool = True) -> PipelineModel:
    """L2 regression with standardized inputs, intercept unpenalized.

    Constant inputs are left out of the solve (coefficient 0); the pipeline
    still accepts every input so scoring stays aligned.
    """
    const = set(constant_inputs(train, inputs))
    idx = [i for i, c in enumerate(inputs) if c not in const]
    lr = LinearRegression(regParam=ridge_reg_param(train, alpha), elasticNetParam=0.0, solver="normal",
                          standardization=standardize, fitIntercept=True, featuresCol="features_used")
    stages = [fill_stage(inputs, medians), assembler(inputs),
              VectorAssembler(inputCols=[f"__in_{i}" for i in idx] or ["__in_0"], outputCol="features_used",
                              handleInvalid="keep"), lr]
    return Pipeline(stages=stages).fit(train)


def ridge_coefficients(model: PipelineModel, train: DataFrame, inputs: Sequence[str]) -> list[tuple[str, float]]:
    """Coefficients on the standardized scale (times the population deviation)."""
    used = model.stages[2].getInputCols()
    lr = model.stages[-1]
    sd = train.agg(*[F.stddev_pop(c).alias(c) for c in inputs]).first()
    coef = {c: 0.0 for c in inputs}
    for col, w in zip(used, lr.coefficients.toArray()):
        name = inputs[int(col[len("__in_"):])]
        coef[name] = float(w) * float(sd[name] or 0.0)
    # Standardized inputs have mean 0, so the intercept on that scale is the mean label.
    return [(c, coef[c]) for c in inputs] + [("intercept", float(train.agg(F.avg("label")).first()[0]))]


# ---------------------------------------------------------------- evaluation


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, RMSE, MAE and R^2 (null when the labels are all equal), in one aggregate."""
    err = F.col(label) - F.col(prediction)
    agg = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                   F.sum(err * err).alias("sse"), F.var_pop(label).alias("var"))
    sst = F.col("var") * F.col("n")
    return agg.select("n", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def metrics_row(model: PipelineModel, test: DataFrame) -> dict:
    scored = model.transform(test).select("label", "prediction")
    r = regression_metrics(scored).first()
    return {"n": r["n"], "rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"]}


def run_parallel(fn, items, parallelism: int):
    """Run independent fits concurrently; Spark schedules their jobs side by side."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as ex:
        return list(ex.map(fn, items))


def cross_validate(candidate: Candidate, matrix: DataFrame, inputs, medians, budget: Budget = FULL,
                   seed: int = 42) -> list[dict]:
    """k-fold R^2 over all rows of ``matrix``; one dict per fold."""
    k = budget.cv_folds
    data = matrix.withColumn("_fold", fold_column(k, seed)).cache()

    def one(f):
        fit_rows, eval_rows = data.where(F.col("_fold") != f), data.where(F.col("_fold") == f)
        m = candidate.fit(fit_rows, inputs, medians, budget)
        met = metrics_row(m, eval_rows)
        return {"model": candidate.name, "fold": f, "n_fit": fit_rows.count(), "n_eval": met["n"], "r2": met["r2"]}

    try:
        return run_parallel(one, range(k), budget.parallelism)
    finally:
        data.unpersist()


def cv_summary(folds: list[dict]) -> tuple[float | None, float | None]:
    vals = [f["r2"] for f in folds if f["r2"] is not None]
    if not vals:
        return None, None
    mean = sum(vals) / len(vals)
    return mean, math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))


# ---------------------------------------------------------------- search


def draw_trials(n: int, seed: int = 42, trees=(100, 500), depth=(3, 8), rate=(0.01, 0.3), sample=(0.6, 1.0)) -> list[dict]:
    """Seeded random draws of boosting parameters (rate on a log scale)."""
    rng = random.Random(seed)
    out = []
    for t in range(n):
        out.append({"trial": t, "n_trees": rng.randint(*trees), "max_depth": rng.randint(*depth),
                    "learning_rate": math.exp(rng.uniform(math.log(rate[0]), math.log(rate[1]))),
                    "row_sample": rng.uniform(*sample), "col_sample": rng.uniform(*sample)})
    return out


def hyperparameter_search(train: DataFrame, inputs, medians, budget: Budget = FULL, seed: int = 42,
                          finished: Mapping[tuple[int, int], float | None] | None = None,
                          record: Callable[[int, int, float | None], None] = lambda *_: None) -> list[dict]:
    """Mean k-fold R^2 on the training rows for each drawn trial.

    All (trial, fold) fits are independent and run concurrently.  ``record``
    is told each one's R^2 when it ends; those in ``finished`` don't run again.
    """
    finished = finished or {}
    trials = draw_trials(budget.search_trials, seed, trees=budget.search_trees)
    k = budget.search_folds
    data = train.withColumn("_fold", fold_column(k, seed, salt="search")).cache()

    def one(job):
        trial, f = job
        if (trial["trial"], f) in finished:
            return trial["trial"], finished[trial["trial"], f]
        params = {x: trial[x] for x in ("n_trees", "max_depth", "learning_rate", "row_sample", "col_sample")}
        m = fit_pipeline(data.where(F.col("_fold") != f), inputs, medians, boosting(seed=seed, **params))
        r2 = metrics_row(m, data.where(F.col("_fold") == f))["r2"]
        record(trial["trial"], f, r2)
        return trial["trial"], r2

    try:
        scores = run_parallel(one, [(t, f) for t in trials for f in range(k)], budget.parallelism)
    finally:
        data.unpersist()
    by_trial: dict[int, list[float]] = {}
    for t, r2 in scores:
        by_trial.setdefault(t, []).append(r2 if r2 is not None else float("nan"))
    for t in trials:
        vals = by_trial[t["trial"]]
        t["cv_r2"] = sum(vals) / len(vals) if vals and not any(math.isnan(v) for v in vals) else None
    valid = [t for t in trials if t["cv_r2"] is not None]
    best = max(valid, key=lambda t: (t["cv_r2"], -t["trial"])) if valid else None
    for t in trials:
        t["is_best"] = best is not None and t["trial"] == best["trial"]
    return trials


def default_candidates(budget: Budget, tuned: dict | None = None) -> list[Candidate]:
    """Ridge, forest, (tuned) boosting and the stack, in training order."""
    boost = dict(n_trees=budget.boost_trees, max_depth=5, learning_rate=0.05)
    if tuned:
        boost = {k: tuned[k] for k in ("n_trees", "max_depth", "learning_rate", "row_sample", "col_sample")}
    return [
        Candidate("ridge", "ridge", {"alpha": 1.0}),
        Candidate("random_forest", "forest", {"n_trees": budget.forest_trees, "max_depth": 8, "min_split": 5}),
        Candidate("gradient_boosting", "boosting", boost),
        Candidate("stacking", "stack", {}),
    ]
