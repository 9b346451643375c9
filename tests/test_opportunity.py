import math

import pytest

from siterank.operators.opportunity import district_opportunity


def test_hand_worked_market(spark):
    districts = spark.createDataFrame([(1, 1, "A", 34.0, -6.0, 1000.0), (2, 1, "B", 35.0, -6.0, 0.0)],
                                      "district_id long, city_id long, name string, latitude double, longitude double, radius_m double")
    places = spark.createDataFrame([(1, "A", "cafe", 30), (1, "A", "cafe", 0), (1, "B", "bank", 10), (2, "A", "cafe", 99)],
                                   "city_id long, district string, place_type string, review_count long")
    pois = spark.createDataFrame([(1, "cafe", "", 34.001, -6.0), (1, "bank", "mall", 34.0, -6.0), (1, "cafe", "", 34.1, -6.0), (2, "cafe", "", 34.0, -6.0)],
                                 "city_id long, amenity string, shop string, latitude double, longitude double")
    questions = spark.createDataFrame([(1, "A", "bank"), (1, "A", None), (1, None, "bank")], "city_id long, resolved_district string, resolved_type string")
    rows = {(r.district, r.place_type): r for r in district_opportunity(districts, places, pois, questions).collect()}
    assert len(rows) == 12
    cafe, bank, other = rows["A", "cafe"], rows["A", "bank"], rows["B", "bank"]
    assert (cafe.n_places, cafe.n_reviews, cafe.n_questions, cafe.poi_density) == (2, 30, 0, pytest.approx(1 / math.pi))
    # Shares of reviews and questions less those of places and of the three map points in reach, halved.
    assert cafe.opportunity == pytest.approx((30 / 40 - 2 / 3 - 1 / 3) / 2, abs=1e-6)
    assert bank.opportunity == pytest.approx((1 - 1 / 3) / 2, abs=1e-6) and bank["rank"] == 1
    assert other.poi_density is None and other.opportunity == pytest.approx((10 / 40 - 1 / 3) / 2, abs=1e-6)
