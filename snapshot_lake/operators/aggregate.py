"""Counting operators for gold tables and monitoring.

All counts are hash aggregations with a partial (map-side) phase, so a hot
key such as one country holding most rows is pre-combined in every task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import COUNT_COLUMN, DAY_COLUMN, ID_COLUMN, LOCATION_KEYS, TYPE_KEYS
from .conform import drop_null_keys


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str = ID_COLUMN,
    name: str = COUNT_COLUMN,
    day_col: str | None = DAY_COLUMN,
    drop_empty: bool = True,
) -> DataFrame:
    """Count non-null ids per day and key; rows with a null key (and, with
    ``drop_empty``, an empty one) are left out. A group whose ids are all
    null counts 0; repeated ids count each time."""
    group = ([day_col] if day_col else []) + list(keys)
    kept = drop_null_keys(df, keys) if drop_empty else df.dropna(subset=list(keys))
    return kept.groupBy(*group).agg(F.count(id_col).alias(name))


def gold_by_location(silver: DataFrame) -> DataFrame:
    """Daily listing counts per country, state and city."""
    return count_by(silver, LOCATION_KEYS).select(*LOCATION_KEYS, COUNT_COLUMN, DAY_COLUMN)


def gold_by_type(silver: DataFrame) -> DataFrame:
    """Daily listing counts per brewery type (only a null type is left out;
    location keys also drop empty text because an empty directory name reads
    back as null)."""
    return count_by(silver, TYPE_KEYS, drop_empty=False).select(*TYPE_KEYS, COUNT_COLUMN, DAY_COLUMN)


def distinct_ids_by(df: DataFrame, keys: Sequence[str], id_col: str = ID_COLUMN,
                    name: str = "distinct_ids") -> DataFrame:
    """Exact number of different non-null ids per day and key."""
    return drop_null_keys(df, keys).groupBy(DAY_COLUMN, *keys).agg(
        F.count_distinct(id_col).alias(name)
    )


def approx_distinct_ids_by(df: DataFrame, keys: Sequence[str], id_col: str = ID_COLUMN,
                           name: str = "approx_distinct_ids", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of different non-null ids per day and key.

    Sketches merge across tasks, so memory per group is fixed however many
    rows a group holds. ``rsd`` is the relative standard deviation.
    """
    return drop_null_keys(df, keys).groupBy(DAY_COLUMN, *keys).agg(
        F.approx_count_distinct(id_col, rsd).cast("double").alias(name)
    )


def top_locations(df: DataFrame, k: int = 20, keys: Sequence[str] = LOCATION_KEYS,
                  id_col: str = ID_COLUMN, name: str = "est_count") -> DataFrame:
    """The ``k`` heaviest locations over all days.

    Group counts are exact (the number of groups is bounded by the number of
    places, not rows), and the top-k is taken with a bounded per-task heap.
    Ties at the cut are broken by key so the result is stable.
    """
    counted = (
        drop_null_keys(df.where(F.col(id_col).isNotNull()), keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )
    return counted.orderBy(F.desc(name), *[F.asc(k) for k in keys]).limit(k)


def day_totals(df: DataFrame, count_col: str = COUNT_COLUMN, name: str = "total") -> DataFrame:
    """Sum of a gold table's counts per day."""
    return df.groupBy(DAY_COLUMN).agg(F.sum(count_col).cast("bigint").alias(name))
