"""Jobs over the pins of a map (``map_pins``), many of which stand within a few metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.crowded import nearest_in_crowds
from ..operators.districts import districts
from ..operators.quality import parsed_coordinates
from ..session import checkpoint_root, read_table


def located_pins(spark: SparkSession, tables: str) -> DataFrame:
    """pin_id as ``id`` with ``lat`` and ``lon`` of every pin whose coordinates are numbers on Earth."""
    pins = parsed_coordinates(read_table(spark, tables, "map_pins")).where(F.col("coord_status") == "valid")
    return pins.select(F.col("pin_id").alias("id"), "lat", "lon")


def nearest_pins(spark: SparkSession, tables: str) -> DataFrame:
    """For each located pin the closest other one and its great-circle distance."""
    checkpoint_root(spark)
    return nearest_in_crowds(located_pins(spark, tables)).withColumnRenamed("id", "pin_id")


def venue_districts(spark: SparkSession, tables: str, step_km: float = 0.1) -> DataFrame:
    """The district of each located pin: all pins that can be reached from it in steps of at most ``step_km``."""
    checkpoint_root(spark)
    return districts(located_pins(spark, tables), step_km).withColumnRenamed("id", "pin_id")


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

NEAREST_PINS_SQL = """
WITH t AS (SELECT pin_id, trim(latitude) AS a, trim(longitude) AS o FROM map_pins),
p AS (SELECT pin_id, a::DOUBLE AS latitude, o::DOUBLE AS longitude FROM t
      WHERE regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(o, '[+-]?[0-9]+([.][0-9]+)?')
        AND abs(a::DOUBLE) <= 90 AND abs(o::DOUBLE) <= 180),
d AS (SELECT p.pin_id, p.latitude, p.longitude, q.pin_id AS other,
             2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(q.latitude - p.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(q.latitude)) * pow(sin(radians(q.longitude - p.longitude) / 2), 2)))) AS km
      FROM p JOIN p q ON q.pin_id <> p.pin_id),
m AS (SELECT *, min(km) OVER (PARTITION BY pin_id) AS least FROM d)
SELECT pin_id, latitude, longitude, min(other) AS neighbor_id, min(least) AS distance_km
FROM m WHERE km <= least * (1 + 1e-6) GROUP BY pin_id, latitude, longitude
"""
