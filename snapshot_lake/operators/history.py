"""Operators over the history of daily snapshots (listing rows with a
``process_date``). Each day is a full snapshot, not a delta.

The *loaded days* are the distinct day labels; a day's previous day is the
latest loaded day before it. The day calendar has one row per loaded day, so
it is tiny next to the rows; it is ordered in one window and joined by
broadcast only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import DAY_COLUMN, DECLARED_COLUMNS, ID_COLUMN, VERSION_COLUMNS


def day_calendar(df: DataFrame) -> DataFrame:
    """Loaded days with their index (from 1), previous and next loaded day."""
    days = df.select(DAY_COLUMN).distinct()
    w = Window.orderBy(DAY_COLUMN)
    return days.select(
        DAY_COLUMN,
        F.row_number().over(w).alias("day_index"),
        F.lag(DAY_COLUMN).over(w).alias("prev_day"),
        F.lead(DAY_COLUMN).over(w).alias("next_day"),
    )


def ids_per_day(df: DataFrame) -> DataFrame:
    """Distinct (day, id) pairs with a non-null id."""
    return df.where(F.col(ID_COLUMN).isNotNull()).select(DAY_COLUMN, ID_COLUMN).distinct()


def snapshot_diff(df: DataFrame) -> DataFrame:
    """Ids added to or removed from the snapshot between consecutive days."""
    cal = day_calendar(df)
    present = ids_per_day(df)
    here = present.join(cal, DAY_COLUMN)
    prev_ids = present.select(F.col(DAY_COLUMN).alias("prev_day"), ID_COLUMN)
    next_ids = present.select(F.col(DAY_COLUMN).alias("next_day"), ID_COLUMN)
    added = here.where(F.col("prev_day").isNotNull()).join(
        prev_ids, ["prev_day", ID_COLUMN], "left_anti"
    ).select(DAY_COLUMN, ID_COLUMN, F.lit("added").alias("change"))
    removed = here.where(F.col("next_day").isNotNull()).join(
        next_ids, ["next_day", ID_COLUMN], "left_anti"
    ).select(F.col("next_day").alias(DAY_COLUMN), ID_COLUMN, F.lit("removed").alias("change"))
    return added.unionByName(removed)


def listing_versions(df: DataFrame) -> DataFrame:
    """Every distinct version of each id with first/last day and days seen.

    Grouping treats nulls as equal, which is the version identity wanted.
    """
    return (
        df.where(F.col(ID_COLUMN).isNotNull())
        .groupBy(ID_COLUMN, *VERSION_COLUMNS)
        .agg(
            F.min(DAY_COLUMN).alias("first_seen"),
            F.max(DAY_COLUMN).alias("last_seen"),
            F.count_distinct(DAY_COLUMN).alias("days_seen"),
        )
    )


def listing_lifetime(df: DataFrame) -> DataFrame:
    """First and last day of each id, days present and loaded days missed."""
    cal = day_calendar(df).select(DAY_COLUMN, "day_index")
    per_id = ids_per_day(df).groupBy(ID_COLUMN).agg(
        F.min(DAY_COLUMN).alias("first_seen"),
        F.max(DAY_COLUMN).alias("last_seen"),
        F.count(F.lit(1)).alias("days_present"),
    )
    first_i = cal.select(F.col(DAY_COLUMN).alias("first_seen"), F.col("day_index").alias("fi"))
    last_i = cal.select(F.col(DAY_COLUMN).alias("last_seen"), F.col("day_index").alias("li"))
    return (
        per_id.join(first_i, "first_seen").join(last_i, "last_seen")
        .select(
            ID_COLUMN, "first_seen", "last_seen", "days_present",
            (F.col("li") - F.col("fi") + 1 - F.col("days_present")).cast("bigint").alias("days_missing"),
        )
    )


def version_struct() -> F.Column:
    return F.struct(*VERSION_COLUMNS)


def single_versions(df: DataFrame) -> DataFrame:
    """(day, id, version) for ids with exactly one version on that day."""
    return (
        df.where(F.col(ID_COLUMN).isNotNull())
        .groupBy(DAY_COLUMN, ID_COLUMN)
        .agg(F.count_distinct(version_struct()).alias("n"), F.max(version_struct()).alias("v"))
        .where(F.col("n") == 1)
        .drop("n")
    )


def field_changes(df: DataFrame) -> DataFrame:
    """Field-level changes of ids present with one version on a day and on
    its previous day; null equals null and differs from any text."""
    cal = day_calendar(df).select(DAY_COLUMN, "prev_day")
    one = single_versions(df)
    cur = one.join(cal, DAY_COLUMN).where(F.col("prev_day").isNotNull())
    prev = one.select(F.col(DAY_COLUMN).alias("prev_day"), ID_COLUMN, F.col("v").alias("pv"))
    pair = cur.join(prev, ["prev_day", ID_COLUMN])
    diffs = F.filter(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("pv")[c].alias("old_value"),
                F.col("v")[c].alias("new_value"),
            )
            for c in VERSION_COLUMNS
        ]),
        lambda e: ~e["old_value"].eqNullSafe(e["new_value"]),
    )
    return pair.select(DAY_COLUMN, ID_COLUMN, F.explode(diffs).alias("d")).select(
        DAY_COLUMN, ID_COLUMN, "d.column_name", "d.old_value", "d.new_value"
    )


def duplicate_ids_per_day(df: DataFrame) -> DataFrame:
    """Ids with more than one row on a day: copies and distinct versions."""
    return (
        df.where(F.col(ID_COLUMN).isNotNull())
        .groupBy(DAY_COLUMN, ID_COLUMN)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*DECLARED_COLUMNS)).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


def merge_current(current: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert day snapshots into a current-state table keyed by id.

    Each id takes its values from its latest day; when that day holds several
    versions the largest version wins, so merging day by day, all at once, or
    merging a day again all give the same table. ``current`` has the id, the
    fifteen version fields, first_seen and last_seen (or is None).
    """
    incoming = snapshot.where(F.col(ID_COLUMN).isNotNull()).select(
        ID_COLUMN, *VERSION_COLUMNS,
        F.col(DAY_COLUMN).alias("first_seen"), F.col(DAY_COLUMN).alias("last_seen"),
    )
    rows = incoming if current is None else current.select(incoming.columns).unionByName(incoming)
    merged = rows.groupBy(ID_COLUMN).agg(
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct(F.col("last_seen"), *VERSION_COLUMNS)).alias("m"),
    )
    return merged.select(
        ID_COLUMN, *[F.col("m")[c].alias(c) for c in VERSION_COLUMNS],
        "first_seen", F.col("m.last_seen").alias("last_seen"),
    )


def with_active(current: DataFrame) -> DataFrame:
    """Flag ids present on the latest loaded day (a one-row aggregate first)."""
    latest = current.agg(F.max("last_seen")).first()[0]
    return current.withColumn("active", F.col("last_seen") == F.lit(latest))
