import math
import random

import pytest
from pyspark.sql import functions as F

from siterank.functions.encode import price_level_encoded
from siterank.functions.geo import Grid, haversine_m
from siterank.functions.text import fixed_decimals, html_escape, strip_ws


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_haversine_hand_cases(spark):
    assert one(spark, haversine_m(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))) == pytest.approx(111194.93, abs=0.01)
    d = one(spark, haversine_m(F.lit(33.9989), F.lit(-6.8504), F.lit(34.0131), F.lit(-6.8326)))
    assert d == pytest.approx(2277.12, abs=0.01)
    assert one(spark, haversine_m(F.lit(None).cast("double"), F.lit(0.0), F.lit(1.0), F.lit(0.0))) is None


def test_price_level_codes(spark):
    df = spark.createDataFrame([("PRICE_LEVEL_FREE",), ("PRICE_LEVEL_VERY_EXPENSIVE",), ("PRICE_LEVEL_UNSPECIFIED",),
                                (None,)], "p string")
    assert [r[0] for r in df.select(price_level_encoded(F.col("p"))).collect()] == [0.0, 4.0, 1.0, 1.0]


def test_text_helpers(spark):
    assert one(spark, html_escape(F.lit("""a&b<c>"d'"""))) == "a&amp;b&lt;c&gt;&quot;d&#x27;"
    assert one(spark, strip_ws(F.lit("\n\t x y  "))) == "x y"
    assert one(spark, fixed_decimals(F.lit(62.25), 1)) == "62.3"
    assert one(spark, fixed_decimals(F.lit(70.0), 1)) == "70.0"


def brute_pairs(centres, points, r):
    out = set()
    for i, (a, b) in enumerate(centres):
        for j, (c, d) in enumerate(points):
            p1, p2 = math.radians(a), math.radians(c)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
            if 2 * 6371000 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(max(0, 1 - h))) <= r:
                out.add((i, j))
    return out


@pytest.mark.parametrize("lat0,lon0", [(34.0, -6.85), (89.7, 10.0), (-10.0, 179.99)])
def test_grid_join_equals_brute_force(spark, lat0, lon0):
    from siterank.operators.spatial import radius_join
    rng = random.Random(7)
    centres = [(max(-90, min(90, lat0 + rng.uniform(-0.02, 0.02))), ((lon0 + rng.uniform(-0.05, 0.05) + 180) % 360) - 180)
               for _ in range(60)]
    points = [(max(-90, min(90, lat0 + rng.uniform(-0.02, 0.02))), ((lon0 + rng.uniform(-0.05, 0.05) + 180) % 360) - 180)
              for _ in range(120)]
    c = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(centres)], "ci int, c_lat double, c_lon double")
    p = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(points)], "pj int, p_lat double, p_lon double")
    got = {(r.ci, r.pj) for r in radius_join(c, p, 1500.0).collect()}
    assert got == brute_pairs(centres, points, 1500.0)


def test_grid_columns_follow_latitude(spark):
    g = Grid(500.0)
    rows = spark.range(1).select(g.cols(g.row(F.lit(0.0))).alias("eq"), g.cols(g.row(F.lit(64.0))).alias("north"),
                                 g.cols(g.row(F.lit(89.999))).alias("pole")).first()
    assert rows.eq > 2 * rows.north > 1000 and rows.pole == 1
    big = Grid(3.0e7)
    assert spark.range(1).select(big.cols(big.row(F.lit(10.0)))).first()[0] == 1
