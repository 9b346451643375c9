"""Explanations of models: contributions of every input to a prediction, and built-in importance.

A tree model's contributions are path-dependent tree SHAP values (Lundberg, Erion
and Lee, 2018, arXiv:1802.03888).  Along the path to a leaf, every input has a
share of the training rows that stay on the path, and a row either meets the
input's conditions or not.  The Shapley weights of all subsets of inputs are an
integral over products of these two, and Gauss-Legendre points give it exactly.
So all rows of a block and all leaves of a tree are explained by a few array
operations.  The trees are read from the model's own saved files.

A linear model's contributions are coefficients times distances from the
training means; a stack adds those of its base models, by the combiner's weights.
In each case they sum, with the expected value, to the prediction.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .models import KEY, align_inputs, model_inputs

try:  # ship this module's code with the task, so executors need not have the package installed
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

ENSEMBLES = (GBTRegressionModel, RandomForestRegressionModel)
ROWS_AT_ONCE = 256


class Paths(NamedTuple):
    """A tree's leaves (rows) by the inputs on the path to them (columns, padded with conditions that always hold)."""
    feature: np.ndarray
    above: np.ndarray
    upto: np.ndarray
    share: np.ndarray
    value: np.ndarray
    reached: np.ndarray


def tree_model(model: PipelineModel):
    """The ensemble stage of a pipeline, or None for models without trees."""
    last = model.stages[-1]
    return last if isinstance(last, ENSEMBLES) else None


def _leaf_paths(nodes: dict) -> Paths:
    leaves, open_nodes = [], [(nodes[0], {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if node["leftChild"] < 0:
            leaves.append((path, node["prediction"], node["cover"] / nodes[0]["cover"]))
            continue
        above, upto, share = path.get(node["feature"], (-np.inf, np.inf, 1.0))
        left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
        open_nodes.append((left, path | {node["feature"]: (above, min(upto, node["threshold"]), share * left["cover"] / node["cover"])}))
        open_nodes.append((right, path | {node["feature"]: (max(above, node["threshold"]), upto, share * right["cover"] / node["cover"])}))
    width = max(1, *[len(path) for path, _, _ in leaves]) if leaves else 1
    padded = np.array([[(f, *conditions) for f, conditions in path.items()] + [(0, -np.inf, np.inf, 1.0)] * (width - len(path))
                       for path, _, _ in leaves])
    return Paths(padded[..., 0].astype(int), padded[..., 1], padded[..., 2], padded[..., 3],
                 np.array([value for _, value, _ in leaves]), np.array([reached for _, _, reached in leaves]))


def ensemble_paths(spark: SparkSession, ensemble) -> list[tuple[float, Paths]]:
    """Every tree with its weight in the prediction."""
    folder = new_run_dir(spark, "trees")
    ensemble.save(folder)
    node = F.col("nodeData")
    rows = spark.read.parquet(f"{folder}/data").select(
        "treeID", node["id"].alias("id"), node["prediction"].alias("prediction"), node["impurityStats"][0].alias("cover"),
        node["leftChild"].alias("leftChild"), node["rightChild"].alias("rightChild"), node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold")).collect()
    trees: dict[int, dict] = {}
    for row in rows:
        trees.setdefault(row["treeID"], {})[row["id"]] = row.asDict()
    forest = isinstance(ensemble, RandomForestRegressionModel)
    weights = [1.0 / len(trees)] * len(trees) if forest else ensemble.treeWeights
    return [(float(weights[i]), _leaf_paths(trees[i])) for i in sorted(trees)]


def _leaf_contributions(met: np.ndarray, tree: Paths) -> np.ndarray:
    """What every condition of every leaf adds, if ``met`` says which of them hold; a first axis of any length goes through."""
    points, weights = np.polynomial.legendre.leggauss(tree.feature.shape[1] // 2 + 1)
    total = np.zeros(met.shape)
    for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = (1 - point) * tree.share + point * met
        total += weight * factors.prod(axis=2, keepdims=True) / factors
    return total * (met - tree.share) * tree.value[:, None]


def _cases(x: np.ndarray, tree: Paths) -> np.ndarray:
    """For every row and leaf, the conditions that hold as bits of a number; a leaf has 8 at most."""
    found = np.zeros((len(x), len(tree.value)), np.uint8)
    for f in np.unique(tree.feature):
        of_it = tree.feature == f
        limits = np.unique([tree.above[of_it], tree.upto[of_it]])
        limits = limits[np.isfinite(limits)]
        at = np.append(limits, np.inf)[:, None, None]  # one value of each range between limits
        holds = np.packbits(of_it & (at > tree.above) & (at <= tree.upto), axis=2, bitorder="little")[..., 0]
        found |= holds[np.searchsorted(limits, x[:, f])]
    return found


def tree_contributions(x: np.ndarray, tree: Paths) -> np.ndarray:
    """SHAP values of one tree: a row per row of ``x``, a column per input.

    A leaf's contributions depend only on which of its conditions hold.  With
    more rows than such cases, each case is worked out once and looked up.
    """
    leaves, width = tree.feature.shape
    inputs, found = np.eye(x.shape[1])[tree.feature.ravel()], np.empty(x.shape)
    few = width <= 8 and 2 ** width <= len(x)
    if few:
        case, bits = _cases(x, tree), np.arange(2 ** width)[:, None] >> np.arange(width) & 1
        known = _leaf_contributions(np.repeat(bits[:, None], leaves, axis=1), tree)
    for start in range(0, len(x), ROWS_AT_ONCE):
        some = slice(start, start + ROWS_AT_ONCE)
        if few:
            each = known[case[some], np.arange(leaves)]
        else:
            at = x[some][:, tree.feature]
            each = _leaf_contributions((at > tree.above) & (at <= tree.upto), tree)
        found[some] = each.reshape(len(each), -1) @ inputs
    return found


def _parts(spark: SparkSession, model: PipelineModel, inputs: Sequence[str], means: dict[str, float] | None):
    """(weighted trees, a coefficient and a mean per input, expected value) of any of the library's models."""
    last, slopes, centre = model.stages[-1], np.zeros(len(inputs)), np.zeros(len(inputs))
    if isinstance(last, ENSEMBLES):
        trees, constant = ensemble_paths(spark, last), 0.0
    elif isinstance(last, LinearRegressionModel):
        constant = float(last.intercept)
        bases = [s for s in model.stages if isinstance(s, ENSEMBLES)]
        trees = [(float(c) * w, t) for c, base in zip(last.coefficients, bases) for w, t in ensemble_paths(spark, base)]
        if not bases:
            if means is None:
                raise ValueError("a linear model's contributions need the training means")
            used = [int(c.removeprefix("__in_")) for c in model.stages[-2].getInputCols()]
            slopes[used] = last.coefficients.toArray()
            centre = np.array([means[c] for c in inputs], float)
            constant += float(slopes @ centre)
    else:
        raise ValueError(f"no explanation for {type(last).__name__}")
    return trees, slopes, centre, constant + sum(w * float(t.value @ t.reached) for w, t in trees)


def shap_values(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = (KEY,), means: dict[str, float] | None = None) -> DataFrame:
    """Per row: one contribution per input (``shap_<input>``), the expected value and the prediction.

    Rows go through the model's own fill and assembly stages; the trees are
    broadcast once and each Arrow batch is explained on the executors.
    ``means`` holds the training mean per input, for linear models only.
    """
    inputs, spark = model_inputs(model), rows.sparkSession
    trees, slopes, centre, expected = _parts(spark, model, inputs, means)
    shared = spark.sparkContext.broadcast(trees)
    prepared = model.transform(align_inputs(rows, inputs)).select(
        *keep, F.col("prediction").cast("double").alias("prediction"), vector_to_array(F.col("features")).alias("_x"))
    schema = ", ".join([f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keep]
                       + ["prediction double", "expected_value double"] + [f"`shap_{c}` double" for c in inputs])

    def explain(batches):
        for table in batches:
            if len(table):
                x = np.stack(table["_x"].to_numpy())
                found = slopes * (x - centre)
                for weight, tree in shared.value:
                    found += weight * tree_contributions(x, tree)
                yield pd.concat([table.drop(columns="_x").assign(expected_value=expected),
                                 pd.DataFrame(found, table.index, [f"shap_{c}" for c in inputs])], axis=1)

    return prepared.mapInPandas(explain, schema)


def segment_contributions(contributions: DataFrame, inputs: Sequence[str], segment: Sequence[str]) -> DataFrame:
    """Mean contribution of every input per segment, strongest first, with the mean prediction that they add up to."""
    means = contributions.groupBy(*segment).agg(
        F.count(F.lit(1)).alias("n_places"), F.first("expected_value").alias("base"), F.avg("prediction").alias("predicted_mean"),
        *[F.avg(f"shap_{c}").alias(f"shap_{c}") for c in inputs])
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"shap_{c}").alias("contribution")) for c in inputs]))
    strongest = Window.partitionBy(*segment).orderBy(F.abs("contribution").desc(), "feature")
    return means.select(*segment, "n_places", "base", "predicted_mean", each).select(
        *segment, "feature", "n_places", "contribution", F.row_number().over(strongest).cast("int").alias("rank"), "base",
        "predicted_mean")


def mean_abs_shap(contrib: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Mean |contribution| per input over the rows, ranked (ties by name)."""
    long = contrib.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.abs(F.col(f"shap_{c}")).alias("a"))
                                             for c in inputs])))
    agg = long.groupBy("feature").agg(F.avg("a").alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return agg.select("feature", "mean_abs_shap", F.row_number().over(w).cast("int").alias("rank"))


def importance_table(model: PipelineModel) -> pd.DataFrame | None:
    """Built-in (impurity) importance per input, normalized to sum 1; None without trees."""
    ens = tree_model(model)
    if ens is None:
        return None
    inputs = model_inputs(model)
    imp = ens.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    return pd.DataFrame({"feature": inputs, "importance": [float(v) / total for v in imp]})
