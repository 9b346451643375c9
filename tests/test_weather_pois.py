import json

import pytest
from pyspark.sql import functions as F

from siterank.operators import pois as po
from siterank.operators import weather as we

WRESP = "response_id bigint, city_id bigint, requested_at timestamp, http_status int, body string"


def daily(times, tmax, tmin, rain, wind):
    return json.dumps({"daily": {"time": times, "temperature_2m_max": tmax, "temperature_2m_min": tmin,
                                 "precipitation_sum": rain, "wind_speed_10m_max": wind}})


def test_weather_monthly_and_summary(spark):
    body = daily(["2024-01-01", "2024-01-02"], [18.5, 17.0], [10.0, 9.5], [0.0, 2.1], [15.0, 20.0])
    bad = daily(["2024-01-03"], [1.0, 2.0], [1.0], [1.0], [1.0])
    df = spark.sql("select 1L response_id, 7L city_id, timestamp'2026-01-01 00:00:00' requested_at, 200 http_status") \
        .withColumn("body", F.lit(body)).unionByName(
        spark.sql("select 2L response_id, 7L city_id, timestamp'2026-01-02 00:00:00' requested_at, 200 http_status")
        .withColumn("body", F.lit(bad)))
    obs = we.latest_observations(we.weather_ingest(df))
    assert obs.count() == 2
    m = we.weather_monthly(obs).first()
    assert (m.month, m.avg_temp_max, m.avg_temp_min, m.avg_precip, m.avg_wind, m.is_peak_season, m.is_ramadan_period) == \
        pytest.approx((1, 17.75, 9.75, 1.05, 17.5, 0, 0))
    s = we.weather_summary(obs).first()
    assert (s.avg_annual_temp, s.rainy_days_per_year, s.peak_season_months) == (17.75, 1, 4)
    assert [r.response_id for r in we.weather_rejections(df).collect()] == [2]


def test_latest_fetch_wins_even_with_null(spark):
    old = daily(["2024-12-01"], [10.0], [5.0], [1.0], [3.0])
    new = daily(["2024-12-01"], [None], [6.0], [2.0], [4.0])
    rows = [(1, 7, "2026-01-01 00:00:00", 200, old), (2, 7, "2026-02-01 00:00:00", 200, new)]
    df = spark.createDataFrame(rows, "response_id bigint, city_id bigint, requested_at string, http_status int, body string") \
        .withColumn("requested_at", F.to_timestamp("requested_at"))
    r = we.latest_observations(we.weather_ingest(df)).first()
    assert (r.temp_max, r.temp_min) == (None, 6.0)


def test_tag_filter_and_ring_centroid(spark):
    nodes = spark.createDataFrame(
        [(1, 34.0, -6.85, {"amenity": "bench"}), (2, 34.0, -6.84, {"building": "supermarket"}),
         (3, 34.01, -6.84, {"landuse": "residential"}), (4, 34.01, -6.85, {}), (4, 34.01, -6.85, {}),
         (5, None, None, {"amenity": "cafe"})],
        "node_id bigint, latitude double, longitude double, tags map<string,string>")
    ways = spark.createDataFrame([(10, [1, 2, 3, 4, 1], {"shop": "bakery"}), (11, [], {"shop": "x"}), (12, [1, 99], {"shop": "y"})],
                                 "way_id bigint, node_ids array<bigint>, tags map<string,string>")
    kept = {(r.element, r.element_id) for r in po.poi_tag_filter(nodes, ways).collect()}
    assert kept == {("node", 1), ("node", 2), ("node", 5), ("way", 10), ("way", 11), ("way", 12)}
    cent = {r.way_id: r for r in po.way_centroid(ways, nodes).collect()}
    assert set(cent) == {10}
    assert (cent[10].latitude, cent[10].longitude, cent[10].n_vertices) == pytest.approx((34.004, -6.846, 5))


def test_bbox_edges(spark):
    nodes = spark.createDataFrame([(1, 33.97, -6.87, {}), (2, 33.9699, -6.87, {}), (1, 33.97, -6.87, {})],
                                  "node_id bigint, latitude double, longitude double, tags map<string,string>")
    cities = spark.createDataFrame([(1, 33.97, -6.87, 34.03, -6.80)], "city_id bigint, south double, west double, north double, east double")
    assert [r.node_id for r in po.bbox_filter(nodes, cities).collect()] == [1]


def test_boxes_over_several_cells_and_shared_points(spark):
    points = [(i, -1.5 + 0.25 * i, 0.5 * i - 1, {}) for i in range(12)] + [(99, None, 0.0, {})]
    boxes = [(1, -1.5, -1.0, 0.5, 2.0), (2, -0.25, -0.5, 1.0, 4.0), (3, 5.0, 5.0, 4.0, 4.0)]
    nodes = spark.createDataFrame(points, "node_id bigint, latitude double, longitude double, tags map<string,string>")
    cities = spark.createDataFrame(boxes, "city_id bigint, south double, west double, north double, east double")
    want = {(n, c) for n, lat, lon, _ in points for c, s, w, north, e in boxes if lat is not None and s <= lat <= north and w <= lon <= e}
    assert {(r.node_id, r.city_id) for r in po.bbox_filter(nodes, cities).collect()} == want


def test_collected_points_of_interest(spark):
    nodes = spark.createDataFrame(
        [(1, 0.0, 0.0, {"amenity": "cafe", "addr:street": "Main"}), (1, 0.0, 0.0, {"amenity": "cafe", "addr:street": "Main"}),
         (2, 1.5, 1.5, {"shop": "bakery"}), (3, 0.5, 0.5, {"highway": "crossing"}), (4, 9.0, 9.0, {"amenity": "bank"}),
         (5, None, None, {"amenity": "bank"}), (6, 2.0, 4.0, {})],
        "node_id bigint, latitude double, longitude double, tags map<string,string>")
    ways = spark.createDataFrame(
        [(1, [3, 6, 3], {"building": "retail"}), (2, [6, 3], {"shop": "x"}), (3, [3, 5], {"shop": "x"}), (4, [], {"shop": "x"}),
         (5, [3], {"building": "house"})], "way_id bigint, node_ids array<bigint>, tags map<string,string>")
    cities = spark.createDataFrame([(1, 0.0, 0.0, 2.0, 2.0), (2, 1.0, 1.0, 3.0, 3.0)],
                                   "city_id bigint, south double, west double, north double, east double")
    rows = {(r.city_id, r.element, r.element_id): r for r in po.collect_pois(nodes, ways, cities, "2026-03-02").collect()}
    # The second way begins outside both boxes; its mean position doesn't count.
    assert rows.keys() == {(1, "node", 1), (1, "node", 2), (2, "node", 2), (1, "way", 1)}
    cafe, way = rows[1, "node", 1], rows[1, "way", 1]
    assert (cafe.amenity, cafe.addr_street, cafe.name, cafe.source) == ("cafe", "Main", "", "osm_pbf")
    assert (way.latitude, way.longitude) == pytest.approx((1.0, 5 / 3))
    x, y = map(float, way.geometry.removeprefix("POINT (").rstrip(")").split())
    assert (x, y) == (way.longitude, way.latitude)


def test_categories_are_exact_and_may_overlap(spark):
    rows = [(1, "node", 1, "pharmacy", "supermarket"), (1, "node", 2, "Bank", ""), (1, "way", 2, "fuel", "")]
    pois = spark.createDataFrame(rows, "city_id bigint, element string, element_id bigint, amenity string, shop string")
    assert {(r.element, r.element_id, r.category) for r in po.poi_categories(pois).collect()} == {
        ("node", 1, "pharmacy"), ("node", 1, "supermarket"), ("way", 2, "fuel")}


def test_weather_bodies_are_parsed_once(spark):
    responses = spark.range(1).selectExpr("id response_id", "id city_id", "200 http_status", "current_timestamp() requested_at", "string(id) body")
    plan = we.weather_ingest(responses)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
