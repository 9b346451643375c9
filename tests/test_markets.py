"""Marketplaces, matches and candidate sites against brute force, on made-up places."""

import random

import pytest
from pyspark.sql import functions as F
from test_spatial import hav
from siterank.operators.features import feature_table
from siterank.operators.graph import connected_components
from siterank.operators.matching import match_places

POI = "city_id long, element string, element_id long, latitude double, longitude double"


def groups_of(points, reach):
    """Clusters by repeated merging of all pairs in reach."""
    root = {p: p for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in points:
        for b in points:
            if a[0] == b[0] and hav(a[3], a[4], b[3], b[4]) <= reach:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    found = {}
    for p in points:
        found.setdefault(find(p), []).append(p)
    return found


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(999, i) for i in range(900, 940)] + [(500, 500)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, **{i: 900 for i in (*range(900, 940), 999)}, 500: 500}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_matches_are_mutually_nearest(spark):
    rng = random.Random(12)
    spots = [(34 + rng.uniform(0, 0.002), -6 + rng.uniform(0, 0.002)) for _ in range(60)]
    spot = lambda: rng.choice(spots)  # several at one spot, so that distances are equal
    places = [(f"p{i:03}", 1, rng.choice(["cafe", "shopping_mall"]), *spot()) for i in range(150)] + [("x", 1, "cafe", None, None), ("y", 1, "bakery", 34.0, -6.0)]
    pois = [(1, rng.choice(["node", "way"]), i, rng.choice(["cafe", "Cafe", ""]), rng.choice(["mall", ""]), "", None, *spot()) for i in range(150)]
    got = {r.place_id: (r.element, r.element_id) for r in match_places(
        spark.createDataFrame(places, "place_id string, city_id long, place_type string, latitude double, longitude double"),
        spark.createDataFrame(pois, "city_id long, element string, element_id long, amenity string, shop string, opening_hours string, "
                                    "addr_street string, latitude double, longitude double")).collect()}
    near = [(hav(p[3], p[4], q[7], q[8]), p[0], q[1:3]) for p in places if p[3] for q in pois
            if (q[3] == "cafe" if p[2] == "cafe" else p[2] == "shopping_mall" and q[4] == "mall") and hav(p[3], p[4], q[7], q[8]) <= 50]
    of_place, of_poi = {}, {}
    for distance, place, poi in near:
        of_place[place] = min(of_place.get(place, (99,)), (distance, poi))
        of_poi[poi] = min(of_poi.get(poi, (99,)), (distance, place))
    expected = {p: (None, None) for p, *_ in places} | {p: poi for p, (_, poi) in of_place.items() if of_poi[poi][1] == p}
    assert got == expected and sum(v != (None, None) for v in got.values()) > 20
