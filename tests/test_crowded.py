"""Nearest neighbours in crowds and far from them, against brute force."""

import math
import random

from snapshot_lake.operators import crowded


def km(a, b):
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1, math.sqrt(h)))


def hall(n):
    """``n`` made-up pins within a few metres, and a few odd ones around the world."""
    pick = random.Random(n)
    crowd = [(round(50 + pick.random() / 20_000, 7), round(8 + pick.random() / 20_000, 7)) for _ in range(n)]
    return [*crowd, crowd[0], crowd[0], (50.01, 8.0), (-50.0, -172.0), (0.0, 179.9999), (0.0, -179.9999), (90.0, 0.0), (89.9999, 120.0), (-90.0, 5.0), (45.0, 7.0)]


def test_crowds_and_lone_points_equal_brute_force(spark):
    places = hall(400)
    points = spark.createDataFrame([(k, *p) for k, p in enumerate(places)], "id long, lat double, lon double")
    got = {r.id: r for r in crowded.nearest_in_crowds(points).collect()}
    assert set(got) == set(range(len(places)))
    for k, p in enumerate(places):
        far = {j: km(p, q) for j, q in enumerate(places) if j != k}
        least = min(far.values())
        assert abs(got[k].distance_km - least) <= 1e-6 * least + 1e-12
        assert got[k].neighbor_id == min(j for j, d in far.items() if d <= least * (1 + 1e-6))
    assert crowded.nearest_in_crowds(points.limit(1)).count() == crowded.nearest_in_crowds(points.limit(0)).count() == 0


def test_compared_pairs_follow_the_number_of_points(spark):
    for n in (300, 3_000):
        points = spark.createDataFrame([(k, *p) for k, p in enumerate(hall(n))], "id long, lat double, lon double")
        pairs = crowded._compared(crowded.places_of(points), 1e-6).count()
        assert pairs <= 150 * n


def test_search_starts_with_a_near_place(spark):
    """Cells farther away than a place known to be near need not be compared."""
    crowd = spark.range(400).selectExpr("id", "48 + (id % 20) * 1e-6D AS lat", "11 + floor(id / 20) * 1e-6D AS lon")
    lone = spark.createDataFrame([(1000, -30.0, 140.0)], "id long, lat double, lon double")
    bounds = {r["id1"]: r["bound"] * 6_371_000 for r in crowded._leaves(crowded.places_of(crowd.union(lone)))[1].collect()}
    nearest = 0.07  # metres between neighbours of the crowd
    assert len(bounds) == 401 and all(nearest < bounds[i] < 100 for i in range(400)) and bounds[1000] > 10_000_000
