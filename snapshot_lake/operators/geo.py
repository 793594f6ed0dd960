"""Exact nearest neighbour of located listings on a sphere, without pairing
every point with every other.

Points are placed on the unit sphere and bucketed into a 3-D grid of cubes
with side ``s``. A point is compared only with the points of its own cube and
the 26 around it; anything outside lies more than ``s`` away (straight-line),
so a neighbour found within ``s`` is the true nearest. Points left without
such a proof go to the next round with a cube eight times wider; the last
round's cubes cover the sphere, so every point is settled. Dense rounds only
carry the few points that are still open. The first side is taken from the
data: it shrinks until the fullest cube holds a bounded number of points, so
a crowded area is first compared within small cubes.

Coordinates shared by several ids are collapsed first: a point whose exact
coordinates carry another id has that id at distance 0, and every other
point only ever needs the smallest id at a given coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
TIE_TOLERANCE = 1e-9


def _unit_vector(lat, lon):
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> F.Column:
    """Great-circle distance by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _pick(cands: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per point: smallest distance, ties within tolerance to the smallest id."""
    best = cands.groupBy(*key_cols).agg(F.min("distance_km").alias("dmin"))
    near = cands.join(best, key_cols).where(
        F.col("distance_km") <= F.col("dmin") * (1 + TIE_TOLERANCE)
    )
    return near.groupBy(*key_cols).agg(
        F.min("neighbor_id").alias("neighbor_id"),
        F.min("dmin").alias("distance_km"),
        F.min("chord").alias("chord"),
    )


def first_side(targets: DataFrame, first_cell_km: float, growth: int, max_cell_targets: int,
               min_cell_km: float) -> float:
    """Side (on the unit sphere) of the first round's cells: the largest of
    ``first_cell_km / growth**k`` (down to ``min_cell_km``) whose fullest cell
    holds at most ``max_cell_targets`` targets, so a dense area starts in
    cells small enough that comparing within them stays cheap. One
    aggregation over the targets for all candidate sides; only one row per
    candidate side reaches the driver."""
    sides = [first_cell_km / EARTH_RADIUS_KM]
    while sides[-1] / growth >= min_cell_km / EARTH_RADIUS_KM:
        sides.append(sides[-1] / growth)
    arr = F.array(*[F.lit(v) for v in sides])
    cells = targets.select(F.posexplode(arr).alias("k", "side"), "x", "y", "z").select(
        "k", *[F.floor(F.col(c) / F.col("side")).cast("long").alias(f"c{c}") for c in ("x", "y", "z")]
    )
    fullest = dict(
        cells.groupBy("k", "cx", "cy", "cz").count().groupBy("k").agg(F.max("count")).collect()
    )
    for k, v in enumerate(sides):
        if fullest.get(k, 0) <= max_cell_targets:
            return v
    return sides[-1]


def nearest_neighbors(points: DataFrame, first_cell_km: float = 0.5, growth: int = 8,
                      max_cell_targets: int = 4096, min_cell_km: float = 0.001) -> DataFrame:
    """For each (id, lat, lon) point: the nearest point with a different id.

    ``points`` has columns id, lat, lon (distinct rows). Returns id, latitude,
    longitude, neighbor_id and distance_km; a point with no other id is
    omitted.
    """
    pts = points.select("id", "lat", "lon").distinct()
    x, y, z = _unit_vector(F.col("lat"), F.col("lon"))
    pts = pts.withColumns({"x": x, "y": y, "z": z}).checkpoint()
    key = ["id", "lat", "lon"]

    # Smallest and second smallest id per exact coordinate.
    per_coord = pts.groupBy("lat", "lon").agg(F.min("id").alias("id1")).join(
        pts.join(pts.groupBy("lat", "lon").agg(F.min("id").alias("m")), ["lat", "lon"])
        .where(F.col("id") != F.col("m")).groupBy("lat", "lon").agg(F.min("id").alias("id2")),
        ["lat", "lon"], "left",
    )
    coincident = pts.join(per_coord, ["lat", "lon"]).where(F.col("id2").isNotNull()).select(
        *key,
        F.when(F.col("id") == F.col("id1"), F.col("id2")).otherwise(F.col("id1")).alias("neighbor_id"),
        F.lit(0.0).alias("distance_km"),
    )
    # Targets: one representative (smallest id) per coordinate, plus the
    # second id so a representative can see another id at its coordinate.
    targets = per_coord.withColumns({"x": x, "y": y, "z": z})
    open_pts = pts.join(coincident.select(*key), key, "left_anti")

    settled = [coincident]
    side = first_side(targets, first_cell_km, growth, max_cell_targets, min_cell_km)
    while True:
        last = side >= 2.0
        width = side

        def cell(c: str, width: float = width) -> F.Column:
            return F.floor(F.col(c) / F.lit(width)).cast("long")

        tgt = targets.select(
            F.col("id1").alias("t1"), F.col("id2").alias("t2"),
            F.col("lat").alias("tlat"), F.col("lon").alias("tlon"),
            F.col("x").alias("tx"), F.col("y").alias("ty"), F.col("z").alias("tz"),
            cell("x").alias("cx"), cell("y").alias("cy"), cell("z").alias("cz"),
        )
        offs = F.array(*[F.lit(o) for o in (-1, 0, 1)])
        probe = open_pts.select(
            *key, "x", "y", "z",
            F.explode(offs).alias("dx"),
        ).withColumn("dy", F.explode(offs)).withColumn("dz", F.explode(offs)).select(
            *key, "x", "y", "z",
            (cell("x") + F.col("dx")).alias("cx"),
            (cell("y") + F.col("dy")).alias("cy"),
            (cell("z") + F.col("dz")).alias("cz"),
        )
        cands = probe.join(tgt, ["cx", "cy", "cz"]).withColumn(
            "neighbor_id", F.when(F.col("t1") != F.col("id"), F.col("t1")).otherwise(F.col("t2"))
        ).where(F.col("neighbor_id").isNotNull()).select(
            *key, "neighbor_id",
            haversine_km(F.col("lat"), F.col("lon"), F.col("tlat"), F.col("tlon")).alias("distance_km"),
            F.sqrt(F.pow(F.col("x") - F.col("tx"), 2) + F.pow(F.col("y") - F.col("ty"), 2)
                   + F.pow(F.col("z") - F.col("tz"), 2)).alias("chord"),
        )
        picked = _pick(cands, key).checkpoint()
        if last:
            settled.append(picked.select(*key, "neighbor_id", "distance_km"))
            break
        proven = picked.where(F.col("chord") <= F.lit(side) * (1 - 1e-12))
        settled.append(proven.select(*key, "neighbor_id", "distance_km"))
        open_pts = open_pts.join(proven.select(*key), key, "left_anti").checkpoint()
        if open_pts.limit(1).count() == 0:
            break
        side = side * growth if side * growth < 2.0 else 2.0 + 1e-9
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out.select(
        "id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        "neighbor_id", "distance_km",
    )

