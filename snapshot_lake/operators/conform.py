"""Conforming operators: declared schema, day stamp, column names, key guards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import check_day
from ..functions.names import normalized_names
from ..spec import DAY_COLUMN, DECLARED_COLUMNS, LOCATION_KEYS


def cast_schema(
    df: DataFrame, columns: Sequence[str] = DECLARED_COLUMNS, dtype: str = "string"
) -> DataFrame:
    """Cast the declared columns to ``dtype`` (nulls stay null).

    Raises ValueError naming the first declared column missing from ``df``.
    Undeclared columns pass through unchanged and keep their place.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"declared column {missing[0]!r} is missing (all missing: {missing})")
    return df.withColumns({c: F.col(c).cast(dtype) for c in columns})


def stamp_process_date(df: DataFrame, day: str, column: str = DAY_COLUMN) -> DataFrame:
    """Add or overwrite a constant day label; the label must be a real yyyyMMdd date."""
    return df.withColumn(column, F.lit(check_day(day)))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the lake's name rule; raise on a collision."""
    return df.toDF(*normalized_names(df.columns))


def key_present(c: str) -> Column:
    """A grouping key counts when it is neither null nor the empty string."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def drop_null_keys(df: DataFrame, keys: Sequence[str] = LOCATION_KEYS) -> DataFrame:
    """Keep rows whose grouping keys are all present (white space is a value)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & key_present(k)
    return df.where(cond)
