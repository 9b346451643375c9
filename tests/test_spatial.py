import math
import random

import numpy as np
import pytest

from siterank.operators import nearby
from siterank.operators.spatial import nearest_distances, radius_counts


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371000 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(max(0, 1 - h)))


def test_hand_case(spark):
    places = spark.createDataFrame([("p", 34.0, -6.85), ("q", None, None)], "place_id string, latitude double, longitude double")
    pois = spark.createDataFrame([(34.004, -6.85, ["bank"]), (34.005, -6.85, ["bank"]), (34.1, -6.85, ["pharmacy"])],
                                 "latitude double, longitude double, cats array<string>")
    near = {(r.place_id, r.category): r.distance_m for r in
            nearest_distances(places, pois, ["pharmacy", "bank", "fuel"]).collect()}
    assert near[("p", "bank")] == pytest.approx(444.78, abs=0.01)
    assert near[("p", "pharmacy")] == pytest.approx(11119.49, abs=0.01)
    assert near[("p", "fuel")] == 9999.0 and near[("q", "bank")] is None
    counts = {r.place_id: r for r in radius_counts(places, pois, [("bank", "banks")], 500.0).collect()}
    assert (counts["p"].banks, counts["p"].total_pois, counts["q"].total_pois) == (1, 1, 0)


def test_nearest_and_counts_equal_brute_force(spark):
    rng = random.Random(3)
    pl = [(f"p{i}", 34 + rng.uniform(-0.05, 0.05), -6.85 + rng.uniform(-0.05, 0.05)) for i in range(80)]
    cats = ["cafe", "bank", "fuel"]
    po = [(34 + rng.uniform(-0.05, 0.05), -6.85 + rng.uniform(-0.05, 0.05), [rng.choice(cats)]) for _ in range(60)]
    po.append((40.0, 10.0, ["fuel"]))  # a far-away POI: only found by the widening search
    places = spark.createDataFrame(pl, "place_id string, latitude double, longitude double")
    pois = spark.createDataFrame(po, "latitude double, longitude double, cats array<string>")
    near = {(r.place_id, r.category): r.distance_m for r in nearest_distances(places, pois, cats).collect()}
    for pid, a, b in pl:
        for c in cats:
            best = min(hav(a, b, x, y) for x, y, cs in po if c in cs)
            assert near[(pid, c)] == pytest.approx(best, rel=1e-9)
    counts = {r.place_id: r for r in radius_counts(places, pois, [("cafe", "cafes")], 1000.0).collect()}
    for pid, a, b in pl:
        assert counts[pid].total_pois == sum(1 for x, y, _ in po if hav(a, b, x, y) <= 1000.0)
        assert counts[pid].cafes == sum(1 for x, y, cs in po if "cafe" in cs and hav(a, b, x, y) <= 1000.0)


def test_crowded_cells_far_north_are_split_and_complete(spark, monkeypatch):
    monkeypatch.setattr(nearby, "BLOCK", 16)
    rng = random.Random(5)
    spot = lambda: (64 + rng.uniform(-0.02, 0.02), -13.8 + rng.uniform(-0.04, 0.04))
    pl = [(f"p{i}", *spot()) for i in range(300)]
    po = [(*spot(), [rng.choice(["cafe", "bank"])]) for _ in range(400)]
    po += po[:50] + [(64.0, -13.8, [])] * 40  # several at one spot
    places = spark.createDataFrame(pl, "place_id string, latitude double, longitude double")
    pois = spark.createDataFrame(po, "latitude double, longitude double, cats array<string>")
    reach = nearby.Grid(500.0).neighbourhood(nearby.F.col("latitude"), nearby.F.col("longitude"))
    assert nearby.blocks(places.withColumn("_cell", reach), ["place_id"]).where("size(place_id) < 40").count() > 20
    counts = {r.place_id: (r.total_pois, r.cafes) for r in radius_counts(places, pois, [("cafe", "cafes")], 500.0).collect()}
    near = {r.place_id: r.distance_m for r in nearest_distances(places, pois, ["bank"]).collect()}
    for pid, a, b in pl:
        within = [cs for x, y, cs in po if hav(a, b, x, y) <= 500.0]
        assert counts[pid] == (len(within), sum("cafe" in cs for cs in within))
        assert near[pid] == pytest.approx(min(hav(a, b, x, y) for x, y, cs in po if "bank" in cs), rel=1e-9)


def test_a_block_of_points_meets_the_places_around_it_together():
    # Five pairs of blocks with 2, 1, 3, 0 and 2 places; the first, third and last have the same block of points.
    cell, part, offsets = np.array([7, 7, 7, 9, 7]), np.array([0, 1, 0, 0, 0]), np.array([0, 2, 3, 6, 6, 8])
    met = [(cell[pair], part[pair], places.tolist()) for pair, places in nearby.meetings(cell, part, offsets)]
    assert met == [(7, 0, [0, 1, 3, 4, 5, 6, 7]), (7, 1, [2])]
