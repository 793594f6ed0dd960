"""Load-validation operators over listing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import DAY_COLUMN, DECLARED_COLUMNS
from .conform import key_present

# A decimal number after trimming: optional sign, digits with an optional
# fraction, or a bare fraction.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def column_null_profile(df: DataFrame, columns: Sequence[str] = DECLARED_COLUMNS) -> DataFrame:
    """Per day and column: rows, nulls and empty strings.

    One pass: all counts are computed in a single aggregate per day, then the
    wide row is unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n__{c}"))
        aggs.append(F.count(F.when(F.col(c) == "", 1)).alias(f"e__{c}"))
    wide = df.groupBy(DAY_COLUMN).agg(*aggs)
    per_col = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"),
                 F.col(f"e__{c}").alias("empties"))
        for c in columns
    ])
    return wide.select(DAY_COLUMN, "rows", F.inline(per_col)).select(
        DAY_COLUMN, "column_name", "rows", "nulls", "empties"
    )


def parsed_coordinates(df: DataFrame) -> DataFrame:
    """Add ``coord_status`` (missing, unparsable, out_of_range, valid) and the
    parsed ``lat``/``lon`` doubles."""
    lat_t, lon_t = F.trim("latitude"), F.trim("longitude")
    numeric = lat_t.rlike(DECIMAL_RE) & lon_t.rlike(DECIMAL_RE)
    lat, lon = lat_t.try_cast("double"), lon_t.try_cast("double")
    status = (
        F.when(~(key_present("latitude") & key_present("longitude")), F.lit("missing"))
        .when(~numeric, F.lit("unparsable"))
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit("out_of_range"))
        .otherwise(F.lit("valid"))
    )
    return df.withColumns({"lat": lat, "lon": lon}).withColumn("coord_status", status)


def coordinate_validation(df: DataFrame) -> DataFrame:
    """Per day: rows, and how many have missing, unparsable, out-of-range or
    valid coordinates (the four add up to rows)."""
    s = F.col("coord_status")
    return parsed_coordinates(df).groupBy(DAY_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(s == k, 1)).alias(k) for k in ("missing", "unparsable", "out_of_range", "valid")],
    )


def state_province_mismatch(df: DataFrame) -> DataFrame:
    """Rows whose two state fields disagree, counted per day, country (null
    kept), state and state_province."""
    a, b = F.col("state"), F.col("state_province")
    bad = (a.isNotNull() & b.isNotNull() & (a != b)) | (a.isNull() != b.isNull())
    return df.where(bad).groupBy(DAY_COLUMN, "country", "state", "state_province").agg(
        F.count(F.lit(1)).alias("rows")
    )


def fold_text(c) -> F.Column:
    """Trim Unicode white space and lower-case."""
    trimmed = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed)


def city_case_variants(df: DataFrame) -> DataFrame:
    """Cities whose spellings differ only by case or surrounding white space,
    within one country and state."""
    return (
        df.where(F.col("country").isNotNull() & F.col("state").isNotNull() & key_present("city"))
        .withColumn("folded", fold_text("city"))
        .groupBy("country", "state", "folded")
        .agg(F.count_distinct("city").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") >= 2)
    )
