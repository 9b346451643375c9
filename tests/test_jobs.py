"""Whole jobs over a small snapshot, compared with plain loops over the base tables."""

import math
from statistics import mean, median

import pytest
from test_spatial import hav

from siterank.plans import answers, features, weather
from siterank.plans.common import daily_weather, distinct_pois_with_categories, raw_pois, scored_places
from siterank.session import warehouse_root


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def places(spark, folder):
    return scored_places(spark, folder).collect()


def segments(place):
    return [(place.city_id, d, t) for d in (place.district, None) for t in (place.place_type, None)]


def grouped(places):
    groups = {}
    for place in places:
        for segment in segments(place):
            groups.setdefault(segment, []).append(place)
    return groups


def test_segment_summary(spark, folder, places):
    rows = {(r.city_id, r.district, r.place_type): r for r in answers.segment_summary(spark, folder).collect()}
    groups = grouped(places)
    assert {s for s, r in rows.items() if r.n_places} == {s for s in groups if s in rows} and len(rows) >= 4
    for segment, row in rows.items():
        found = groups.get(segment, [])
        assert row.n_places == len(found)
        if found:
            scores = [p.success_score for p in found]
            assert row.avg_success_score == pytest.approx(mean(scores), abs=0.0501)
            assert row.median_success_score == pytest.approx(median(scores), abs=0.0501)
            assert row.avg_rating == pytest.approx(mean(p.rating for p in found), abs=0.00501)
        else:
            assert (row.avg_success_score, row.median_success_score, row.avg_rating) == (None, None, None)


def test_segment_top_places(spark, folder, places):
    rows = answers.segment_top_places(spark, folder).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r.rank):
        found.setdefault((r.city_id, r.district, r.place_type), []).append((r.rank, r.place_id))
    for segment, top in found.items():
        best = sorted(grouped(places)[segment], key=lambda p: (-p.success_score, p.place_id))[:5]
        assert top == [(i + 1, p.place_id) for i, p in enumerate(best)]


def test_catchment_search(spark, folder, places):
    rows = {}
    for r in features.catchment_search(spark, folder).collect():
        rows.setdefault((r.district_id, r.place_type), {})[r.rank] = r.place_id
    want = {}
    for d in spark.read.parquet(f"{folder}/districts.parquet").collect():
        for p in places:
            if None not in (p.latitude, p.longitude) and hav(d.latitude, d.longitude, p.latitude, p.longitude) <= d.radius_m:
                want.setdefault((d.district_id, p.place_type), []).append(p)
    assert rows == {k: {i + 1: p.place_id for i, p in enumerate(sorted(v, key=lambda p: (-p.review_count, p.place_id))[:20])}
                    for k, v in want.items()}


def test_features_and_weekly_refresh(spark, folder, places, tmp_path):
    table = features.refresh_places_weekly(spark, folder, str(tmp_path))
    rows = {r.place_id: r.asDict() for r in table.collect()}
    assert rows.keys() == {p.place_id for p in places}
    pois = distinct_pois_with_categories(raw_pois(spark, folder)).collect()
    prices = dict(zip(("FREE", "INEXPENSIVE", "MODERATE", "EXPENSIVE", "VERY_EXPENSIVE"), range(5), strict=True))
    for p in places:
        row = rows[p.place_id]
        district = [q for q in places if (q.city_id, q.district) == (p.city_id, p.district)]
        peers = [q.success_score for q in district if q.place_type == p.place_type]
        assert row["district_place_count"] == len(district) and row["type_count_in_district"] == len(peers)
        assert row["district_avg_reviews"] == pytest.approx(mean(q.review_count for q in district))
        assert row["type_avg_score"] == pytest.approx(mean(peers))
        assert row["above_type_avg"] == int(p.success_score > mean(peers) * (1 + 1e-12))
        assert row["price_level_encoded"] == prices.get((p.price_level or "").removeprefix("PRICE_LEVEL_"), 1)
        assert [c for c, v in row.items() if c.startswith("type_") and v is True] == [f"type_{p.place_type}"]
        if None not in (p.latitude, p.longitude):
            away = [(hav(p.latitude, p.longitude, q.latitude, q.longitude), q.cats) for q in pois]
            assert row["total_pois_500m"] == sum(d <= 500 for d, _ in away)
            assert row["log_total_pois_500m"] == pytest.approx(math.log1p(row["total_pois_500m"]))
            banks = [d for d, cats in away if "bank" in cats]
            assert row["dist_nearest_bank"] == pytest.approx(min(banks) if banks else 9999.0, rel=1e-6)


def test_empty_tables_fail_validation(spark, folder):
    full = {"raw_pois": raw_pois(spark, folder), "places_ratings": scored_places(spark, folder),
            "weather_observations": daily_weather(spark, folder)}
    assert all(r.passed for r in features.check_tables(spark, full).collect())
    with pytest.raises(RuntimeError, match="raw_pois"):
        features.check_tables(spark, full | {"raw_pois": full["raw_pois"].limit(0)})


def test_inputs_do_not_share_published_tables(spark, data_root):
    one, other = (warehouse_root(spark, f"{data_root}/{name}") for name in ("sf0.001", "sf0.01"))
    assert one != other and one.startswith(spark.conf.get("siterank.warehouse.dir"))


def test_base_tables_follow_their_input(spark, folder, tmp_path):
    full = spark.read.parquet(f"{folder}/weather_responses.parquet")
    counts = []
    for share in (full, full.where("start_date < '2021'")):
        share.write.mode("overwrite").parquet(str(tmp_path / "weather_responses.parquet"))
        counts.append(weather.weather_monthly(spark, str(tmp_path)).count() and daily_weather(spark, str(tmp_path)).count())
    assert 0 < counts[1] < counts[0]
