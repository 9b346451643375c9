import math

import duckdb
import pytest

from siterank.plans import models, pois, weather
from siterank.plans.result_sql import sql_text
from siterank.sources.tables import RAW_TABLES

QUERIES = {"bbox_filter": pois.bbox_filter, "poi_tag_filter": pois.poi_tag_filter, "way_centroid": pois.way_centroid,
           "model_leaderboard": models.model_leaderboard, "weather_summary": weather.weather_summary}


def key(row):
    return repr(tuple(round(v, 5) if isinstance(v, float) and not math.isnan(v) else v for v in row))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_root, name, sf):
    d = f"{data_root}/{sf}"
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(sql_text(name)).fetchall()
    df = QUERIES[name](spark, d)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert len(g) == len(e) and all(same(x, y) for x, y in zip(g, e)), (g, e)
