"""Districts of connected points, against links between all pairs."""

import math

from snapshot_lake.operators import districts
from snapshot_lake.plans import pins

from .test_crowded import hall, km


def by_all_pairs(places, step):
    """The smallest index that each place is connected with."""
    label = list(range(len(places)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for i, p in enumerate(places):
        for j in range(i):
            if abs(p[0] - places[j][0]) < 0.002 and km(p, places[j]) <= step:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [root(k) for k in range(len(places))]


def same_as_all_pairs(rows, places, names, step=0.1):
    want = by_all_pairs(places, step)
    got = {r[0]: (r.district_id, r.district_size) for r in rows}
    assert got == {names[k]: (names[w], want.count(w)) for k, w in enumerate(want)}


def test_chains_crowds_and_lone_points(spark):
    degree = 1 / (math.radians(1) * 6371.0)  # of latitude, for a kilometre
    chain = [(10 + k * 0.0999 * degree, 20.0) for k in range(40)]
    broken = [(-10 - k * 0.1001 * degree, 20.0) for k in range(5)]
    # two made-up crowds whose nearest pins are just within, or just beyond, a step
    near = [(30 + side * 0.0995 * degree + (1 if side else -1) * k * 1e-7, 5 + k % 7 * 1e-7) for side in (0, 1) for k in range(150)]
    far = [(40 + side * 0.1001 * degree + (1 if side else -1) * k * 1e-7, 5.0) for side in (0, 1) for k in range(150)]
    edges = [(0.0, 179.9996), (0.0, -179.9999), (89.9997, 0.0), (89.9997, 180.0), (90.0, 77.0), (-90.0, 1.0), (-90.0, 2.0)]
    places = [*chain[::-1], *broken, *near, *far, *edges, *hall(200)]
    points = spark.createDataFrame([(k, *p) for k, p in enumerate(places)], "id long, lat double, lon double")
    same_as_all_pairs(districts.districts(points, 0.1).collect(), places, range(len(places)))
    assert districts.districts(points.limit(0), 0.1).count() == 0
    assert [tuple(r) for r in districts.districts(points.where("id = 7"), 0.1).collect()] == [(7, 7, 1)]


def test_map_pins(spark, sf001):
    located = sorted(map(tuple, pins.located_pins(spark, sf001).collect()))
    same_as_all_pairs(pins.venue_districts(spark, sf001).collect(), [r[1:] for r in located], [r[0] for r in located])
