"""Which model scores: the registered champion first, then the best one whose files are stored."""

import datetime as dt
import os

from siterank.operators import models as md
from siterank.plans import models
from siterank.sources import store


def test_alias_decides_and_missing_files_are_passed_over(spark, tmp_path):
    data_dir, registry = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), f"{tmp_path}/registry"
    rows = spark.createDataFrame([(str(k), float(k), float(2 * k)) for k in range(20)], "place_id string, x double, label double")
    now = dt.datetime.now(dt.timezone.utc)
    runs = []
    for name, r2 in (("good", 0.5), ("poor", 0.1), ("lost", 0.99)):
        path = f"{registry}/models/{name}"
        if name != "lost":
            md.fit_ridge(rows, ["x"], {"x": 0.0}).save(path)
        runs.append((name, 1, "test", "ridge", {}, 1.0, 1.0, r2, None, None, path, now))
    models._log_runs(spark, registry, runs)
    ids = {r["source_run_id"]: r["model_id"] for r in spark.read.parquet(f"{registry}/logged_models").collect()}
    assert models.champion(spark, data_dir, str(tmp_path))[0]["model_id"] == ids["good"]
    for name, expected in (("poor", "poor"), ("lost", "good")):
        store.publish_table(spark.createDataFrame([("champion", ids[name])], "alias string, model_id string"), registry, "aliases")
        assert models.champion(spark, data_dir, str(tmp_path))[0]["model_id"] == ids[expected]


def test_training_is_full_size_by_default():
    sizes = md.Budget()
    assert (sizes.boost_trees, sizes.forest_trees, sizes.search_trials, sizes.search_trees) == (200, 200, 30, (100, 500))
    assert (sizes.search_folds, sizes.cv_folds, sizes.stack_folds) == (3, 5, 5) and md.FULL == sizes
