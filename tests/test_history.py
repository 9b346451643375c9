"""Place versions, market trends and input drift, on made-up responses and messages."""

import datetime as dt
import json
import random

import pytest
from siterank.operators.stats import exact_quantiles


def day(month, d, hour=0):
    return dt.datetime(2026, month, d, hour)


def test_quantiles_of_large_groups(spark):
    import numpy as np

    rng = np.random.default_rng(2)
    rows = [(None if i % 3 else "g", float(v)) for i, v in enumerate(rng.normal(size=5000))] + [("one", 2.0), ("none", None)]
    got = {r.k: r for r in exact_quantiles(spark.createDataFrame(rows, "k string, v double").repartition(7), "v", [0.25, 0.9], ["k"]).collect()}
    for key in (None, "g", "one"):
        values = [v for k, v in rows if k == key]
        assert (got[key].n, got[key].q25, got[key].q90) == pytest.approx((len(values), *np.quantile(values, [0.25, 0.9])))
    assert "none" not in got
