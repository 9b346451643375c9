import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from siterank.operators import explain as ex
from siterank.operators import models as md
from siterank.operators import registry as rg
from siterank.plans import models as model_plans


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    r = md.regression_metrics(df).first()
    assert (r.rmse, r.mae, r.r2) == pytest.approx((0.57735, 0.33333, 0.5), abs=1e-5)


def matrix(spark, n=200, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * np.array([1.0, 5.0, 0.1]) + np.array([0.0, 10.0, 3.0])
    y = 2 * x[:, 0] - 0.5 * x[:, 1] + 7 * x[:, 2] + rng.normal(size=n) * 0.3 + 4
    rows = [(f"p{i}", float(y[i]), *map(float, x[i]), 1.0) for i in range(n)]
    return spark.createDataFrame(rows, "place_id string, label double, a double, b double, c double, k double"), x, y


def test_ridge_matches_closed_form(spark):
    df, x, y = matrix(spark)
    inputs = ["a", "b", "c", "k"]
    model = md.fit_ridge(df, inputs, {c: 0.0 for c in inputs}, alpha=1.0)
    coef = dict(md.ridge_coefficients(model, df, inputs))
    z = (x - x.mean(0)) / x.std(0)
    w = np.linalg.solve(z.T @ z + np.eye(3), z.T @ (y - y.mean()))
    assert [coef["a"], coef["b"], coef["c"]] == pytest.approx(list(w), rel=1e-6)
    assert coef["k"] == 0.0
    assert coef["intercept"] == pytest.approx(y.mean())


def test_split_and_folds_are_fixed_functions(spark):
    df = spark.range(5000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("place_id"))
    a = df.select("place_id", md.split_column(42).alias("t"), md.fold_column(5).alias("f"))
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.18 <= share <= 0.22
    b = df.repartition(7).select("place_id", md.split_column(42).alias("t"), md.fold_column(5).alias("f"))
    assert a.exceptAll(b).count() == 0
    sizes = [r["count"] for r in a.groupBy("f").count().collect()]
    assert len(sizes) == 5 and all(0.18 * 5000 <= s <= 0.22 * 5000 for s in sizes)


def test_tree_shap_is_additive(spark):
    df, _, _ = matrix(spark, n=150)
    inputs = ["a", "b", "c", "k"]
    for est in (md.boosting(n_trees=5, max_depth=3), md.forest(n_trees=4, max_depth=4)):
        model = md.fit_pipeline(df, inputs, {c: 0.0 for c in inputs}, est)
        contrib = ex.shap_values(model, df).toPandas()
        total = contrib[[f"shap_{c}" for c in inputs]].sum(axis=1) + contrib["expected_value"]
        assert np.allclose(total, contrib["prediction"], rtol=1e-6, atol=1e-9)


def test_tree_shap_equals_weighted_subsets():
    """Shapley values by definition, for a tree that splits on one input twice."""
    node = lambda value, cover, left=-1, right=-1, feature=-1, threshold=None: {
        "prediction": value, "cover": cover, "leftChild": left, "rightChild": right, "feature": feature, "threshold": threshold}
    nodes = {0: node(0, 10, 1, 2, 0, 0.5), 1: node(5.0, 4), 2: node(0, 6, 3, 4, 1, 2.0), 3: node(0, 4, 5, 6, 0, 1.5), 4: node(-3.0, 2),
             5: node(1.0, 3), 6: node(0, 1, 7, 8, 2, 0.0), 7: node(7.0, 0.5), 8: node(9.0, 0.5)}

    def value(x, known, at=0):
        n = nodes[at]
        if n["leftChild"] < 0:
            return n["prediction"]
        sides = n["leftChild"], n["rightChild"]
        if n["feature"] in known:
            return value(x, known, sides[int(x[n["feature"]] > n["threshold"])])
        return sum(nodes[s]["cover"] / n["cover"] * value(x, known, s) for s in sides)

    rows = np.array([[0.5, 2.0, 1.0], [1.0, 1.0, -1.0], [2.0, 1.0, 0.5], [2.0, 3.0, 0.0]])
    found = ex.tree_contributions(rows, ex._leaf_paths(nodes))
    for x, got in zip(rows, found, strict=True):
        orders = list(itertools.permutations(range(3)))
        want = [np.mean([value(x, o[:o.index(i) + 1]) - value(x, o[:o.index(i)]) for o in orders]) for i in range(3)]
        assert got == pytest.approx(want)


def test_cases_of_a_leaf_are_worked_out_once(monkeypatch):
    """Many rows get the values that each would get alone, and don't multiply the work."""
    rng = np.random.default_rng(3)
    nodes = {i: {"prediction": float(i), "cover": 2.0 ** (4 - (i + 1).bit_length()), "leftChild": 2 * i + 1 if i < 7 else -1,
                 "rightChild": 2 * i + 2, "feature": i % 3, "threshold": float(i % 4)} for i in range(15)}
    tree, rows = ex._leaf_paths(nodes), rng.integers(-1, 5, (3000, 3)).astype(float)
    alone = np.concatenate([ex.tree_contributions(row[None], tree) for row in rows])
    worked_out, plain = [], ex._leaf_contributions
    monkeypatch.setattr(ex, "_leaf_contributions", lambda met, t: worked_out.append(len(met)) or plain(met, t))
    assert np.allclose(ex.tree_contributions(rows, tree), alone)
    assert sum(worked_out) <= 2 ** tree.feature.shape[1]


def test_segment_contributions_add_up(spark):
    df, x, _ = matrix(spark)
    inputs = ["a", "b", "c", "k"]
    model = md.fit_ridge(df, inputs, {c: 0.0 for c in inputs})
    means = df.agg(*[F.avg(c).alias(c) for c in inputs]).first().asDict()
    half = df.withColumn("half", F.col("a") > 1)
    rows = ex.segment_contributions(ex.shap_values(model, half, ["half"], means), inputs, ["half"]).toPandas()
    assert rows["base"].nunique() == 1 and list(rows.groupby("half").size()) == [4, 4]
    for side, part in rows.groupby("half"):
        assert part["base"].iloc[0] + part["contribution"].sum() == pytest.approx(part["predicted_mean"].iloc[0])
        assert part["n_places"].iloc[0] == ((x[:, 0] > 1) == side).sum()
        assert list(part.sort_values("rank")["contribution"].abs()) == sorted(part["contribution"].abs(), reverse=True)


def test_champion_pick(spark):
    runs = spark.createDataFrame([("r1", 0.9), ("r2", 0.95), ("r3", None)], "run_id string, r2 double").withColumn(
        "model_path", F.lit(None).cast("string"))
    models = spark.createDataFrame([("a", "x", "r1", 0.9, "2026-01-01"), ("b", "y", "r2", None, "2026-01-02"),
                                    ("c", "z", "r3", None, "2026-01-03")],
                                   "model_id string, name string, source_run_id string, r2 double, created_at string")
    best = rg.pick_champion(rg.model_scores(runs, models)).collect()
    assert [r.model_id for r in best] == ["b"]


def test_saved_stack_reloads(spark, tmp_path):
    df, _, _ = matrix(spark, n=120)
    inputs = ["a", "b", "c", "k"]
    budget = md.Budget(boost_trees=3, forest_trees=3, stack_folds=2, parallelism=4)
    from pyspark.ml import PipelineModel
    from siterank.operators.stacking import fit_stack
    model = fit_stack(df, inputs, {c: 0.0 for c in inputs}, budget)
    model.save(str(tmp_path / "stack"))
    again = PipelineModel.load(str(tmp_path / "stack"))
    p1 = {r.place_id: r.prediction for r in md.predict(model, df).collect()}
    p2 = {r.place_id: r.prediction for r in md.predict(again, df).collect()}
    assert p1 == pytest.approx(p2)
    absent = md.predict(again, df.drop("k")).exceptAll(md.predict(again, df.withColumn("k", F.lit(0.0))))
    assert absent.isEmpty()
    contrib = ex.shap_values(again, df).toPandas()
    total = contrib[[f"shap_{c}" for c in inputs]].sum(axis=1) + contrib["expected_value"]
    assert np.allclose(total, contrib["prediction"], rtol=1e-6)


def test_search_repeats_no_finished_fit(spark, tmp_path, monkeypatch):
    df, _, _ = matrix(spark, n=120)
    inputs = ["a", "b", "c", "k"]
    budget = md.Budget(search_trials=2, search_folds=2, search_trees=(2, 3), parallelism=1)
    fit, fits = md.fit_pipeline, []

    def search(stop_after=99, rows=df, seed=42):
        def counted(*args):
            if len(fits) >= stop_after:
                raise InterruptedError("stopped for the test")
            fits.append(1)
            return fit(*args)

        fits.clear()
        monkeypatch.setattr(md, "fit_pipeline", counted)
        return model_plans.search_trials(rows, inputs, dict.fromkeys(inputs, 0.0), str(tmp_path), budget, seed)

    with pytest.raises(InterruptedError):
        search(stop_after=3)
    first = search()
    assert len(fits) == 1
    assert search() == first and not fits
    assert [t["is_best"] for t in first].count(True) == 1
    search(rows=df.where("place_id <> 'p7'"))
    assert len(fits) == 4


def test_draws_stay_in_their_ranges():
    trials = md.draw_trials(30)
    assert trials == md.draw_trials(30) and [t["trial"] for t in trials] == list(range(30))
    for t in trials:
        assert 100 <= t["n_trees"] <= 500 and 3 <= t["max_depth"] <= 8 and 0.01 <= t["learning_rate"] <= 0.3
        assert 0.6 <= t["row_sample"] <= 1 and 0.6 <= t["col_sample"] <= 1
