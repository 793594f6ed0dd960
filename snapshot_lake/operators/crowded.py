"""Exact nearest neighbours where points may be crowded together or far apart.

Space is cut into cells, each into smaller ones as long as it holds more than a
few places. Every point searches the cells from the largest down: a cell is only
looked into if it can hold something nearer than what another one surely does. So
the number of places that a point is compared with does not depend on how crowded
its surroundings are, nor on how far away the nearest one lies.

Points at the same coordinates are one place, and have each other at distance 0.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .geo import EARTH_RADIUS_KM, haversine_km

#: Each level cuts the sides of a cell in four; cells of the last one are 5 cm wide.
LEVELS = 14
#: Places of a cell that is not cut any more.
FEW = 16
AXES = ("x", "y", "z")


def _side(level: int) -> float:
    return 2 / 4**level


def _cell(axis: str, level: Column) -> Column:
    """The number of a place's cell of some level along an axis."""
    return F.call_function("shiftright", F.col(f"c{axis}"), (2 * LEVELS - 2 * level).cast("int"))


def places_of(points: DataFrame) -> DataFrame:
    """One row for each different (lat, lon) of (id, lat, lon): its two smallest ids and its place on the unit sphere."""
    la, lo = F.radians("lat"), F.radians("lon")
    first = points.groupBy("lat", "lon").agg(F.min("id").alias("id1"))
    other = points.join(first, ["lat", "lon"]).where("id > id1").groupBy("lat", "lon").agg(F.min("id").alias("id2"))
    last = 4**LEVELS - 1
    return first.join(other, ["lat", "lon"], "left").withColumns({"x": F.cos(la) * F.cos(lo), "y": F.cos(la) * F.sin(lo), "z": F.sin(la)}).withColumns(
        {f"c{a}": F.least(F.floor((F.col(a) + 1) / _side(LEVELS)), F.lit(last)) for a in AXES})


def _leaves(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All cells with their number of places, and the places with the largest cell that
    isn't cut and ``bound``: another place surely lies within this distance, the diagonal
    of the smallest cell that holds one."""
    levels = places.select("id1", "lat", "lon", *(f"c{a}" for a in AXES), F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("level"))
    levels = levels.select("id1", "lat", "lon", "level", *(_cell(a, F.col("level")).alias(a) for a in AXES))
    cells = levels.groupBy("level", *AXES).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    whole = (F.col("n") <= FEW) | (F.col("level") == LEVELS)
    held = levels.join(cells, ["level", *AXES]).groupBy("id1", "lat", "lon").agg(
        F.min(F.when(whole, F.struct("level", *AXES))).alias("cell"), F.max(F.when(F.col("n") > 1, F.col("level"))).alias("shared"))
    diagonal = F.sqrt(F.lit(3.0)) * 2 / F.pow(F.lit(4.0), F.col("shared"))
    return cells, held.select("id1", "lat", "lon", "cell.*", F.coalesce(diagonal, F.lit(4.0)).alias("bound")).checkpoint()


def _compared(places: DataFrame, tolerance: float) -> DataFrame:
    """Every place without a second id beside each place that might be its nearest."""
    cells, held = _leaves(places)
    own = [f"c{a}" for a in AXES]
    waiting = places.where("id2 IS NULL").join(held.select("id1", "bound"), "id1").select("id1", "lat", "lon", *AXES, *own, "bound", *(F.lit(0).cast("long").alias(f"p{a}") for a in AXES))
    found = []
    for level in range(1, LEVELS + 1):
        side = _side(level)
        inner = cells.where(F.col("level") == level).select("n", *(F.col(a).alias(f"i{a}") for a in AXES), *(F.shiftright(a, 2).alias(f"p{a}") for a in AXES))
        low = {a: F.col(f"i{a}") * side - 1 for a in AXES}
        near = reduce(add, (F.pow(F.greatest(low[a] - F.col(a), F.col(a) - low[a] - side, F.lit(0.0)), 2) for a in AXES))
        far = reduce(add, (F.pow(F.greatest(F.abs(low[a] - F.col(a)), F.abs(low[a] + side - F.col(a))), 2) for a in AXES))
        at_home = reduce(and_, (_cell(a, F.lit(level)) == F.col(f"i{a}") for a in AXES))
        sure = F.when((F.col("n") > 1) | ~at_home, F.sqrt(far))  # such a cell holds another place
        tried = waiting.join(inner, [f"p{a}" for a in AXES]).withColumns({"near": F.sqrt(near), "sure": sure})
        within = F.col("near") <= F.col("bound") * (1 + 10 * tolerance) + 1e-14
        bound = F.least("bound", F.min("sure").over(Window.partitionBy("id1")))
        # what the earlier bound rules out can't lower it, and need not be shuffled
        tried = tried.where(within).withColumn("bound", bound).where(within).checkpoint()
        whole = (F.col("n") <= FEW) | F.lit(level == LEVELS)
        found.append(tried.where(whole).select("id1", "lat", "lon", "bound", F.lit(level).alias("level"), *(F.col(f"i{a}").alias(a) for a in AXES)))
        waiting = tried.where(~whole).select("id1", "lat", "lon", *AXES, *own, "bound", *(F.col(f"i{a}").alias(f"p{a}") for a in AXES))
        if waiting.isEmpty():
            break
    others = held.select(F.col("id1").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "level", *AXES)
    return reduce(DataFrame.unionByName, found).join(others, ["level", *AXES]).where("id1 != other")


def nearest_in_crowds(points: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """For each (id, lat, lon), ids being unique: latitude, longitude, neighbor_id and distance_km of the nearest other point.

    Distances within ``tolerance`` of the smallest count as equal, and the smallest
    id is taken. A single point has no row."""
    places = places_of(points).checkpoint()
    pairs = _compared(places, tolerance).withColumn("km", haversine_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")))
    reach = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("bound") * (1 + 10 * tolerance) / 2, F.lit(1.0))) + 1e-9
    pairs = pairs.where(F.col("km") <= reach)
    least = F.min("km").over(Window.partitionBy("id1"))
    alone = pairs.withColumn("least", least).where(F.col("km") <= F.col("least") * (1 + tolerance)).groupBy("id1", "lat", "lon").agg(
        F.min("other").alias("neighbor_id"), F.min("least").alias("distance_km"))
    together = points.join(places.where("id2 IS NOT NULL").select("lat", "lon", "id1", "id2"), ["lat", "lon"]).select(
        "id", "lat", "lon", F.when(F.col("id") == F.col("id1"), F.col("id2")).otherwise(F.col("id1")).alias("neighbor_id"), F.lit(0.0).alias("distance_km"))
    rows = alone.withColumnRenamed("id1", "id").unionByName(together)
    return rows.select("id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "neighbor_id", "distance_km")
