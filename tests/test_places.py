import json

import pytest
from pyspark.sql import functions as F

from siterank.operators import places as pl
from siterank.operators.stats import describe, exact_quantiles

RESP = "response_id bigint, city_id bigint, district string, district_ord int, place_type string, type_ord int, tile int, http_status int, body string"


def place(pid=None, name=None, rating=None, count=None, price=None, lat=None, lon=None):
    e = {}
    if pid is not None:
        e["id"] = pid
    if name is not None:
        e["displayName"] = {"text": name, "languageCode": "fr"}
    if rating is not None:
        e["rating"] = rating
    if count is not None:
        e["userRatingCount"] = count
    if price is not None:
        e["priceLevel"] = price
    if lat is not None:
        e["location"] = {"latitude": lat, "longitude": lon}
    return e


def responses(spark, rows):
    return spark.createDataFrame(rows, RESP)


def test_ingest_and_audit(spark):
    # Made-up responses: usable, failed, empty, truncated and non-JSON bodies.
    body = json.dumps({"places": [place("a", "Café <1>", 4.5, 10, "PRICE_LEVEL_FREE", 34.0, -6.8), place(name="x")]})
    escaped = json.dumps({"places": [place("b", "Café")]}, ensure_ascii=True)
    rows = [(1, 1, "D", 0, "cafe", 1, 0, 200, body), (2, 1, "D", 0, "cafe", 1, 1, 429, None),
            (3, 1, "D", 0, "cafe", 1, 1, 200, "{}"), (4, 1, "D", 0, "cafe", 1, 2, 200, '{"places": [{"id": "c"'),
            (5, 1, "D", 0, "cafe", 1, 3, 200, "not json"), (6, 1, "D", 0, "bank", 4, 0, 200, escaped),
            (7, 1, "D", 0, "bank", 4, 0, 200, '{"places": 3}')]
    df = responses(spark, rows)
    audit = {r.response_id: (r.outcome, r.n_places, r.retried) for r in pl.response_audit(df).collect()}
    assert audit[1] == ("ok", 2, False) and audit[2] == ("failed", 0, True) and audit[3] == ("empty", 0, False)
    assert audit[4][0] == "malformed" and audit[5][0] == "malformed" and audit[7][0] == "malformed"
    got = {(r.response_id, r.pos): r for r in pl.places_ingest(df).collect()}
    assert set(got) == {(1, 0), (1, 1), (6, 0)}
    a = got[(1, 0)]
    assert (a.place_id, a.name, a.rating, a.review_count, a.price_level) == ("a", "Café <1>", 4.5, 10, "PRICE_LEVEL_FREE")
    b = got[(1, 1)]
    assert (b.place_id, b.name, b.rating, b.review_count, b.latitude) == ("", "x", None, 0, None)
    assert got[(6, 0)].name == "Café"


def test_dedup_first_sighting_wins(spark):
    rows = [(10, 1, "Hassan", 1, "restaurant", 0, 0, 200, json.dumps({"places": [place("p", "n")]})),
            (5, 1, "Agdal", 0, "cafe", 1, 0, 200, json.dumps({"places": [place("q"), place("p", "n")]}))]
    out = {r.place_id: r for r in pl.dedup_places(pl.places_ingest(responses(spark, rows))).collect()}
    assert (out["p"].district, out["p"].place_type, out["p"].response_id, out["p"].pos) == ("Agdal", "cafe", 5, 1)


def test_median_and_score_hand_cases(spark):
    df = spark.createDataFrame([("a", 5.0, 99), ("b", 3.0, 9), ("c", None, 0), ("d", 4.0, None)],
                               "place_id string, rating double, review_count bigint")
    df = df.withColumn("review_count", F.coalesce("review_count", F.lit(0).cast("bigint")))
    filled = pl.median_impute(df).withColumn("rating", F.col("rating_filled"))
    scores = {r.place_id: r.success_score for r in pl.success_score(filled).collect()}
    assert scores == pytest.approx({"a": 100.0, "b": 50.0, "c": 30.0, "d": 30.0})
    zero = spark.createDataFrame([("a", 3.0, 0)], "place_id string, rating double, review_count bigint")
    assert pl.success_score(zero).first().success_score is None


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = exact_quantiles(df, "v", [0.5, 0.25], names=["m", "q"]).first()
    assert (r.n, r.m, r.q) == (4, 2.5, 1.75)
    d = describe(df, "v").first()
    assert (d.n, d.min, d.p50, d.max) == (4, 1.0, 2.5, 4.0)


def test_peer_stats_hand_case(spark):
    from siterank.operators.peers import competition_stats
    df = spark.createDataFrame([("a", 1, "D", "cafe", 40.0), ("b", 1, "D", "cafe", 50.0), ("c", 1, "D", "cafe", 60.0)],
                               "place_id string, city_id bigint, district string, place_type string, success_score double")
    got = {r.place_id: (r.type_count_in_district, r.type_avg_score, r.above_type_avg) for r in competition_stats(df).collect()}
    assert got == {"a": (3, 50.0, 0), "b": (3, 50.0, 0), "c": (3, 50.0, 1)}


def test_a_response_is_parsed_once_for_all_its_columns(spark, capsys):
    body = F.concat(F.lit('{"places": [{"id": "p'), F.col("id"), F.lit('", "rating": 4}]}'))
    responses = spark.range(3).select(
        F.col("id").alias("response_id"), F.lit("c").alias("city_id"), F.lit("d").alias("district"), F.lit(0).alias("district_ord"),
        F.lit("cafe").alias("place_type"), F.lit(0).alias("type_ord"), F.lit(200).alias("http_status"), body.alias("body"))
    found = pl.places_ingest(responses)
    assert sorted(r["place_id"] for r in found.collect()) == ["p0", "p1", "p2"]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("from_json(") == 2  # the response, and the list in it
