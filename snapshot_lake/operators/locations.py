"""Missing locations of listings, filled from the same venue's other days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import DAY_COLUMN, ID_COLUMN, LOCATION_KEYS
from .conform import key_present


def fill_missing(rows: DataFrame, columns: Sequence[str] = LOCATION_KEYS) -> DataFrame:
    """Fill null and empty values of ``columns`` from rows with the same id.

    Each column is filled on its own, from the latest day up to the row's own that
    has a value, else from the earliest later one. Of several values on that day the
    smallest counts. Filled values never fill others. Rows without an id, and values
    that no day has, stay as they are.

    The days of a venue are summed up first, one row per id and day, so a venue with
    a large share of all rows is small before it is put in order. Only rows that lack
    something are joined."""
    lacking = F.lit(False)
    for c in columns:
        lacking = lacking | ~F.coalesce(key_present(c), F.lit(False))
    lacking = lacking & F.col(ID_COLUMN).isNotNull()
    known = rows.where(F.col(ID_COLUMN).isNotNull()).groupBy(ID_COLUMN, DAY_COLUMN).agg(
        *(F.min(F.when(key_present(c), F.col(c))).alias(f"own_{k}") for k, c in enumerate(columns)))
    by_day = Window.partitionBy(ID_COLUMN).orderBy(DAY_COLUMN)
    until, after = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(1, Window.unboundedFollowing)
    fillers = known.select(
        F.col(ID_COLUMN).alias("_id"), F.col(DAY_COLUMN).alias("_day"),
        *(F.coalesce(F.last(f"own_{k}", True).over(until), F.first(f"own_{k}", True).over(after)).alias(f"_fill_{k}") for k in range(len(columns))))
    filled = rows.where(lacking).join(fillers, (F.col(ID_COLUMN) == F.col("_id")) & (F.col(DAY_COLUMN) == F.col("_day")))
    at = {c: f"_fill_{k}" for k, c in enumerate(columns)}
    filled = filled.select(*(F.when(key_present(c), F.col(c)).otherwise(F.coalesce(at[c], c)).alias(c) if c in at else F.col(c) for c in rows.columns))
    return rows.where(~lacking).unionByName(filled)
