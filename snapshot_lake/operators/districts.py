"""Groups of points on Earth that are connected by short steps.

Space is cut into cells so small that any two of their points are within one step:
a cell is one group, however many points stand in it. What is left is whether two
cells near each other are linked. Both are halved again and again, along each axis,
and a pair of parts is given up once it is too far apart; the cells are linked as
soon as some pair of parts is near enough as a whole. Parts are measured by the box
around their points, which for a single place is that place. Thousands of
points in one spot therefore cost no comparisons between them.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import sin, sqrt
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .clusters import connected_ids
from .geo import EARTH_RADIUS_KM

AXES = ("x", "y", "z")
#: How often cells are halved at most; their parts are then far below a millimetre for steps up to some kilometres.
HALVINGS = 24


def _boxes(points: DataFrame, halvings: int) -> DataFrame:
    """The parts of cells after some halvings: their numbers, and the least and greatest place along each axis."""
    part = [F.shiftright(f"c{a}", HALVINGS - halvings).alias(a) for a in AXES]
    ends = [f(f"p{a}").alias(f"{name}_{a}") for a in AXES for f, name in ((F.min, "low"), (F.max, "high"))]
    return points.groupBy(*part).agg(*ends, F.min("id").alias("home"), F.count(F.lit(1)).alias("n"))


def _side_of(boxes: DataFrame, side: str) -> DataFrame:
    """Boxes renamed for one side of a pair, with the number of the part that they came from."""
    return boxes.select(*(F.shiftright(a, 1).alias(f"{side}_from_{a}") for a in AXES), *(F.col(c).alias(f"{side}_{c}") for c in boxes.columns if c not in ("home", "n")))


def _apart() -> tuple[Column, Column]:
    """The squares of the least and greatest distance that points of two boxes can have."""
    least = (F.greatest(F.col(f"a_low_{a}") - F.col(f"b_high_{a}"), F.col(f"b_low_{a}") - F.col(f"a_high_{a}"), F.lit(0.0)) for a in AXES)
    most = (F.greatest(F.col(f"a_high_{a}") - F.col(f"b_low_{a}"), F.col(f"b_high_{a}") - F.col(f"a_low_{a}")) for a in AXES)
    return reduce(add, (d * d for d in least)), reduce(add, (d * d for d in most))


def _near_cells(cells: DataFrame, side: float) -> DataFrame:
    """Pairs of cells, each once, that are at most two apart along every axis."""
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    offset = F.inline(F.array(*(F.struct(*(F.lit(d).alias(f"d{a}") for a, d in zip(AXES, s))) for s in steps)))
    one = cells.select(F.col("home").alias("a"), *(F.col(c).alias(f"a_{c}") for c in cells.columns if c not in ("home", "n")), offset)
    one = one.withColumns({f"b_{a}": F.col(f"a_{a}") + F.col(f"d{a}") for a in AXES}).drop(*(f"d{a}" for a in AXES))
    # most neighbours lie above or below the ground
    from_centre = F.sqrt(reduce(add, (F.pow((F.col(f"b_{a}") + 0.5) * side - 1, 2) for a in AXES)))
    other = cells.select(F.col("home").alias("b"), *(F.col(c).alias(f"b_{c}") for c in cells.columns if c not in ("home", "n")))
    return one.where(F.abs(from_centre - 1) <= side).join(other, [f"b_{a}" for a in AXES])


def _linked_cells(points: DataFrame, cells: DataFrame, reach: float, side: float) -> DataFrame:
    """(a, b): cells with points at most ``reach`` apart, each named by its smallest id."""
    numbers = [f"{s}_{a}" for s in "ab" for a in AXES]
    pairs, found = _near_cells(cells, side), []
    for halvings in range(1, HALVINGS + 2):
        least, most = _apart()
        surely = F.min("most").over(Window.partitionBy("a", "b")) <= reach**2
        tried = pairs.withColumns({"least": least, "most": most}).where(F.col("least") <= reach**2).select("a", "b", *numbers, surely.alias("linked")).checkpoint()
        found.append(tried.where("linked").select("a", "b").distinct())
        waiting = tried.where("not linked")
        if halvings > HALVINGS or waiting.isEmpty():
            break
        boxes = _boxes(points, halvings)
        pairs = waiting.select("a", "b", *(F.col(c).alias(f"{c[0]}_from_{c[2]}") for c in numbers))
        for s in "ab":
            pairs = pairs.join(_side_of(boxes, s), [f"{s}_from_{a}" for a in AXES])
    return reduce(DataFrame.union, found)


def districts(points: DataFrame, step_km: float) -> DataFrame:
    """(id, district_id, district_size) for each (id, lat, lon), ids being unique.

    Points at most ``step_km`` apart are in one district, and so is all that they are
    connected with. It is named by its smallest id; a lone point is its own district."""
    reach = 2 * sin(step_km / EARTH_RADIUS_KM / 2)  # straight through the ground, on a sphere of radius 1
    side = reach / sqrt(3) * (1 - 1e-6)
    la, lo = F.radians("lat"), F.radians("lon")
    placed = points.select("id", (F.cos(la) * F.cos(lo)).alias("px"), (F.cos(la) * F.sin(lo)).alias("py"), F.sin(la).alias("pz"))
    placed = placed.withColumns({f"c{a}": F.floor((F.col(f"p{a}") + 1) / (side / 2**HALVINGS)) for a in AXES}).checkpoint()
    cells = _boxes(placed, 0).checkpoint()
    links = _linked_cells(placed, cells, reach, side)
    both = links.select(F.col("a").alias("id"), F.col("b").alias("node")).union(links.select(F.col("b").alias("id"), F.col("b").alias("node")))
    labels = connected_ids(both.distinct()).withColumnRenamed("id", "home")
    named = cells.join(labels, "home", "left").select(*AXES, "n", F.coalesce("label", "home").alias("district_id"))
    sizes = named.groupBy("district_id").agg(F.sum("n").alias("district_size"))
    at = [F.shiftright(f"c{a}", HALVINGS).alias(a) for a in AXES]
    return placed.select("id", *at).join(named.join(sizes, "district_id"), list(AXES)).select("id", "district_id", "district_size")
