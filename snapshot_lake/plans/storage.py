"""Round trips through silver storage, and day labelling of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_label as label
from ..session import read_table, work_dir
from ..sources import lake
from ..spec import DAY_COLUMN
from . import pipeline
from .listings import LISTING_COLUMNS, latest_day, listings


def silver_write(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write all listing rows to silver (day/country/state/city) and read back."""
    root = root or work_dir(spark, "silver")
    lake.write_silver(listings(spark, tables).select(*LISTING_COLUMNS), root)
    return lake.read_silver(spark, root)


def _stored(spark: SparkSession, tables: str, root: str | None) -> tuple[str, str]:
    df = listings(spark, tables).select(*LISTING_COLUMNS)
    root = root or work_dir(spark, "silver")
    lake.write_silver(df, root)
    return root, latest_day(df)


def silver_day_scan(spark: SparkSession, tables: str, root: str | None = None,
                    day: str | None = None) -> DataFrame:
    """One day of silver (default: the latest) without its day column."""
    root, latest = _stored(spark, tables, root)
    return lake.read_silver(spark, root, day or latest, keep_day=False)


def project_columns(spark: SparkSession, tables: str, root: str | None = None,
                    day: str | None = None) -> DataFrame:
    """Country and state of every silver row of one day, duplicates kept."""
    root, latest = _stored(spark, tables, root)
    return lake.read_silver(spark, root, day or latest, columns=("country", "state"), keep_day=False)


def gold_write(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Publish both gold tables for every loaded day and read the location
    table back from storage."""
    from ..operators import aggregate as agg

    root = root or work_dir(spark, "gold")
    df = listings(spark, tables)
    lake.write_gold(agg.gold_by_location(df), f"{root}/byLocation")
    lake.write_gold(agg.gold_by_type(df), f"{root}/byType")
    return lake.read_gold(spark, f"{root}/byLocation", ("country", "state", "city")).select(
        "country", "state", "city", "listing_count", DAY_COLUMN
    )


def gold_publish(spark: SparkSession, tables: str, root: str | None = None, day: str | None = None) -> DataFrame:
    """Publish one stored silver day (default: the latest) to both gold tables
    and read them back together."""
    root = root or work_dir(spark, "lake")
    rows = listings(spark, tables).select(*LISTING_COLUMNS)
    day = day or latest_day(rows)
    lake.write_silver(rows.where(F.col(DAY_COLUMN) == day), f"{root}/silver")
    pipeline.publish_gold(spark, f"{root}/silver", f"{root}/gold", day)
    return pipeline.read_gold_tables(spark, f"{root}/gold", day)


def rerun_append(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Publish the location counts twice in append mode: a same-day rerun adds
    a second copy of every row instead of replacing the day."""
    from ..operators import aggregate as agg

    root = root or work_dir(spark, "gold-append")
    counts = agg.gold_by_location(listings(spark, tables))
    lake.write_gold(counts, root, mode="append")
    lake.write_gold(counts, root, mode="append")
    return lake.read_gold(spark, root, ("country", "state", "city")).select(
        "country", "state", "city", "listing_count", DAY_COLUMN
    )


def day_label(spark: SparkSession, tables: str) -> DataFrame:
    """Events with the yyyyMMdd label of their timestamp."""
    ev = read_table(spark, tables, "events")
    return ev.select("event_id", "ts", label("ts").alias(DAY_COLUMN))



# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

def _listing_select(nullify=("country", "state", "city")) -> str:
    from ..spec import DECLARED_COLUMNS

    return ", ".join(f"nullif({c}, '') AS {c}" if c in nullify else c for c in DECLARED_COLUMNS)


SILVER_ROUND_TRIP_SQL = f"SELECT {_listing_select()}, process_date FROM listing_rows"

SILVER_DAY_SQL = (
    f"SELECT {_listing_select()} FROM listing_rows "
    "WHERE process_date = (SELECT max(process_date) FROM listing_rows)"
)

PROJECT_COLUMNS_SQL = (
    "SELECT nullif(country, '') AS country, nullif(state, '') AS state FROM listing_rows "
    "WHERE process_date = (SELECT max(process_date) FROM listing_rows)"
)

_GOLD_LOCATION = """
SELECT country, state, city, count(id) AS listing_count, process_date FROM listing_rows
WHERE country IS NOT NULL AND country <> '' AND state IS NOT NULL AND state <> ''
  AND city IS NOT NULL AND city <> '' GROUP BY process_date, country, state, city
"""

GOLD_WRITE_SQL = _GOLD_LOCATION

RERUN_APPEND_SQL = f"{_GOLD_LOCATION} UNION ALL {_GOLD_LOCATION}"

DAY_LABEL_SQL = "SELECT event_id, ts, strftime(ts, '%Y%m%d') AS process_date FROM events"

GOLD_PUBLISH_SQL = f"""
SELECT 'byLocation' AS gold_table, country, state, city, NULL AS brewery_type, listing_count, process_date
FROM ({_GOLD_LOCATION}) WHERE process_date = (SELECT max(process_date) FROM listing_rows)
UNION ALL
SELECT 'byType', NULL, NULL, NULL, brewery_type, count(id), process_date FROM listing_rows
WHERE brewery_type IS NOT NULL AND process_date = (SELECT max(process_date) FROM listing_rows)
GROUP BY brewery_type, process_date
"""
