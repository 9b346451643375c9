"""Stacked ensemble: three tree models under a linear combiner.

The combiner is fitted on out-of-fold predictions of the bases (each
training row predicted by base fits that never saw it), then the bases are
refitted on all training rows.  The result is an ordinary ``PipelineModel``
(fill, assemble, three bases writing p0..p2, assemble, combiner), so it
saves, loads and scores like any other model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import models as md

BASES = [
    ("boosting", dict(max_depth=5, learning_rate=0.05)),
    ("forest", dict(max_depth=8)),
    ("boosting", dict(max_depth=4, learning_rate=0.05)),
]


def _base(i: int, budget: md.Budget, seed: int):
    kind, params = BASES[i]
    col = f"__p{i}"
    if kind == "forest":
        return md.forest(n_trees=budget.forest_trees, seed=seed, prediction_col=col, **params)
    return md.boosting(n_trees=budget.boost_trees, seed=seed, prediction_col=col, **params)


def fit_stack(train: DataFrame, inputs, medians, budget: md.Budget = md.FULL, alpha: float = 1.0,
              seed: int = 42) -> PipelineModel:
    k = budget.stack_folds
    fill, asm = md.fill_stage(inputs, medians), md.assembler(inputs)
    prepared = asm.transform(fill.transform(train.withColumn("_sfold", md.fold_column(k, seed, salt="stack"))))
    prepared = prepared.select(md.KEY, "label", "features", "_sfold").cache()

    def oof(job):
        i, f = job
        m = _base(i, budget, seed).fit(prepared.where(F.col("_sfold") != f))
        return i, f, m.transform(prepared.where(F.col("_sfold") == f)).select(md.KEY, f"__p{i}")

    def refit(i):
        return _base(i, budget, seed).fit(prepared)

    try:
        jobs = [(i, f) for i in range(len(BASES)) for f in range(k)]
        parts = md.run_parallel(oof, jobs, budget.parallelism)
        meta = prepared.select(md.KEY, "label")
        for i in range(len(BASES)):
            col = None
            for j, f, df in parts:
                if j == i:
                    col = df if col is None else col.unionByName(df)
            meta = meta.join(col, md.KEY)
        meta_asm = VectorAssembler(inputCols=[f"__p{i}" for i in range(len(BASES))], outputCol="__meta")
        meta_rows = meta_asm.transform(meta).cache()
        reg = md.ridge_reg_param(meta_rows, alpha)
        combiner = LinearRegression(regParam=reg, elasticNetParam=0.0, solver="normal", standardization=False,
                                    fitIntercept=True, featuresCol="__meta").fit(meta_rows)
        bases = md.run_parallel(refit, range(len(BASES)), budget.parallelism)
        meta_rows.unpersist()
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[fill, asm, *bases, meta_asm, combiner])
