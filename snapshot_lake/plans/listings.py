"""Jobs over the loaded listing rows (``listing_rows``: one row per record per
loaded day). Each function takes the session and the folder holding the
tables and returns a DataFrame; nothing is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregate as agg
from ..operators import history as hist
from ..operators import quality as qual
from ..operators import trends
from ..operators.clusters import duplicate_clusters
from ..operators.conform import drop_null_keys, stamp_process_date
from ..operators.geo import nearest_neighbors
from ..operators.locations import fill_missing
from ..session import read_table
from ..sources import lake
from ..spec import COUNT_COLUMN, DAY_COLUMN, DECLARED_COLUMNS, ID_COLUMN, LOCATION_KEYS

LISTINGS = "listing_rows"
LISTING_COLUMNS = (*DECLARED_COLUMNS, DAY_COLUMN)


def listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LISTINGS)


def latest_day(df: DataFrame) -> str:
    """The latest loaded day label (a one-row aggregate)."""
    day = df.agg(F.max(DAY_COLUMN)).first()[0]
    if day is None:
        raise ValueError("no loaded day")
    return day


def restamp_listings(spark: SparkSession, tables: str, day: str = "20240901") -> DataFrame:
    """Every listing row relabelled with one day."""
    return stamp_process_date(listings(spark, tables).select(*LISTING_COLUMNS), day)


def listings_with_location(spark: SparkSession, tables: str) -> DataFrame:
    """Listing rows whose country, state and city are all present."""
    return drop_null_keys(listings(spark, tables).select(*LISTING_COLUMNS), LOCATION_KEYS)


def gold_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Daily count of listings per country, state and city."""
    return agg.gold_by_location(listings(spark, tables))


def gold_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Daily count of listings per brewery type."""
    return agg.gold_by_type(listings(spark, tables))


def fill_missing_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Listing rows whose missing country, state and city come from the venue's other days."""
    return fill_missing(listings(spark, tables).select(*LISTING_COLUMNS))


def count_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a state's count jumps or collapses against the loads before."""
    return trends.count_anomalies(listings(spark, tables))


def monthly_market_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Venues that opened, closed and were listed, per month, country and state."""
    return trends.monthly_trend(listings(spark, tables))


def distinct_ids_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ids per day and location, so repeats and reruns do not inflate."""
    return agg.distinct_ids_by(listings(spark, tables), LOCATION_KEYS).select(
        DAY_COLUMN, *LOCATION_KEYS, "distinct_ids"
    )


def approx_distinct_ids_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct ids per day and country (HyperLogLog++)."""
    return agg.approx_distinct_ids_by(listings(spark, tables), ("country",))


def approx_top_cities(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The twenty heaviest locations over all loaded days."""
    return agg.top_locations(listings(spark, tables), k)


def gold_consistency_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: counted silver rows against the sums of both gold tables."""
    df = listings(spark, tables)
    loc_rows = drop_null_keys(df.where(F.col(ID_COLUMN).isNotNull()), LOCATION_KEYS)
    type_rows = df.where(F.col(ID_COLUMN).isNotNull() & F.col("brewery_type").isNotNull())
    counted = (
        df.select(DAY_COLUMN).distinct()
        .join(loc_rows.groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("location_rows")), DAY_COLUMN, "left")
        .join(type_rows.groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("type_rows")), DAY_COLUMN, "left")
        .join(agg.day_totals(agg.gold_by_location(df), COUNT_COLUMN, "location_total"), DAY_COLUMN, "left")
        .join(agg.day_totals(agg.gold_by_type(df), COUNT_COLUMN, "type_total"), DAY_COLUMN, "left")
    )
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    out = counted.select(DAY_COLUMN, z("location_rows"), z("location_total"), z("type_rows"), z("type_total"))
    return out.withColumn(
        "consistent",
        (F.col("location_rows") == F.col("location_total")) & (F.col("type_rows") == F.col("type_total")),
    )


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Ids added or removed between consecutive loaded days."""
    return hist.snapshot_diff(listings(spark, tables))


def listing_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct version of each listing with when it was seen."""
    return hist.listing_versions(listings(spark, tables))


def listing_lifetime(spark: SparkSession, tables: str) -> DataFrame:
    """First and last appearance of each listing and the loaded days it missed."""
    return hist.listing_lifetime(listings(spark, tables))


def field_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Field-level change feed between consecutive loaded days."""
    return hist.field_changes(listings(spark, tables))


def duplicate_ids_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Ids repeated within a day, and whether the copies differ."""
    return hist.duplicate_ids_per_day(listings(spark, tables)).select(
        DAY_COLUMN, ID_COLUMN, "copies", "versions"
    )


def column_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and declared column: rows, nulls and empty strings."""
    return qual.column_null_profile(listings(spark, tables))


def coordinate_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: listings with missing, unparsable, off-Earth or valid coordinates."""
    return qual.coordinate_validation(listings(spark, tables))


def state_province_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Where the two state fields of a listing disagree."""
    return qual.state_province_mismatch(listings(spark, tables))


def city_case_variants(spark: SparkSession, tables: str) -> DataFrame:
    """City spellings that differ only in case or surrounding white space."""
    return qual.city_case_variants(listings(spark, tables))


def duplicate_listing_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Listings linked through a shared phone or website, as clusters."""
    return duplicate_clusters(listings(spark, tables))


def nearest_brewery(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """For each located listing of a day (default: the latest), its nearest
    other listing and the great-circle distance in km."""
    df = listings(spark, tables)
    day = day or latest_day(df)
    pts = (
        qual.parsed_coordinates(df.where((F.col(DAY_COLUMN) == day) & F.col(ID_COLUMN).isNotNull()))
        .where(F.col("coord_status") == "valid")
        .select(ID_COLUMN, "lat", "lon")
        .distinct()
    )
    return nearest_neighbors(pts)


def current_listings_upsert(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Merge every loaded day into the stored current-state table and return it.

    The table is kept as numbered versions under ``store`` (default: a fresh
    folder under the session's checkpoint root); each merge writes the next
    version from the previous one plus the new days.
    """
    from ..session import work_dir

    root = store or work_dir(spark, "current_listings")
    merge_into_current(spark, root, listings(spark, tables))
    return read_current(spark, root)


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(v) for v in lake.partition_values(spark, root, "version"))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of the current-state table, with ``active``."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no current-state table at {root}")
    cur = spark.read.parquet(f"{root}/version={versions[-1]}")
    return hist.with_active(cur)


def merge_into_current(spark: SparkSession, root: str, snapshot: DataFrame) -> int:
    """Merge day snapshots into the stored table; returns the new version."""
    versions = _versions(spark, root)
    current = spark.read.parquet(f"{root}/version={versions[-1]}") if versions else None
    merged = hist.merge_current(current, snapshot)
    nxt = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").option("compression", "gzip").parquet(f"{root}/version={nxt}")
    return nxt


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

_COLS = ", ".join(DECLARED_COLUMNS)
_VERSION = ", ".join(c for c in DECLARED_COLUMNS if c != ID_COLUMN)


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


_LOCATED = " AND ".join(_present(c) for c in LOCATION_KEYS)

RESTAMP_LISTINGS_SQL = f"SELECT {_COLS}, '20240901' AS process_date FROM listing_rows"

LISTINGS_WITH_LOCATION_SQL = f"SELECT {_COLS}, process_date FROM listing_rows WHERE {_LOCATED}"

GOLD_BY_LOCATION_SQL = f"""
SELECT country, state, city, count(id) AS listing_count, process_date
FROM listing_rows WHERE {_LOCATED} GROUP BY process_date, country, state, city
"""

GOLD_BY_TYPE_SQL = """
SELECT brewery_type, count(id) AS listing_count, process_date
FROM listing_rows WHERE brewery_type IS NOT NULL
GROUP BY process_date, brewery_type
"""

DISTINCT_IDS_BY_LOCATION_SQL = f"""
SELECT process_date, country, state, city, count(DISTINCT id) AS distinct_ids
FROM listing_rows WHERE {_LOCATED} GROUP BY 1, 2, 3, 4
"""

TOP_LOCATIONS_SQL = f"""
SELECT country, state, city, count(*) AS est_count
FROM listing_rows WHERE id IS NOT NULL AND {_LOCATED}
GROUP BY 1, 2, 3 ORDER BY est_count DESC, country, state, city LIMIT 20
"""

GOLD_CONSISTENCY_SQL = f"""
WITH d AS (SELECT DISTINCT process_date FROM listing_rows),
lr AS (SELECT process_date, count(*) AS n FROM listing_rows WHERE id IS NOT NULL AND {_LOCATED} GROUP BY 1),
tr AS (SELECT process_date, count(*) AS n FROM listing_rows WHERE id IS NOT NULL AND brewery_type IS NOT NULL GROUP BY 1),
lt AS (SELECT process_date, sum(listing_count) AS n FROM ({GOLD_BY_LOCATION_SQL}) GROUP BY 1),
tt AS (SELECT process_date, sum(listing_count) AS n FROM ({GOLD_BY_TYPE_SQL}) GROUP BY 1)
SELECT d.process_date, coalesce(lr.n, 0) AS location_rows, coalesce(lt.n, 0)::BIGINT AS location_total,
       coalesce(tr.n, 0) AS type_rows, coalesce(tt.n, 0)::BIGINT AS type_total,
       coalesce(lr.n, 0) = coalesce(lt.n, 0) AND coalesce(tr.n, 0) = coalesce(tt.n, 0) AS consistent
FROM d LEFT JOIN lr USING (process_date) LEFT JOIN tr USING (process_date)
LEFT JOIN lt USING (process_date) LEFT JOIN tt USING (process_date)
"""

_CALENDAR = """
SELECT process_date, row_number() OVER (ORDER BY process_date) AS day_index,
       lag(process_date) OVER (ORDER BY process_date) AS prev_day
FROM (SELECT DISTINCT process_date FROM listing_rows)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH p AS (SELECT DISTINCT process_date, id FROM listing_rows WHERE id IS NOT NULL),
c AS ({_CALENDAR})
SELECT c.process_date, p.id, 'added' AS change FROM c JOIN p ON p.process_date = c.process_date
WHERE c.prev_day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p q WHERE q.process_date = c.prev_day AND q.id = p.id)
UNION ALL
SELECT c.process_date, p.id, 'removed' FROM c JOIN p ON p.process_date = c.prev_day
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.process_date = c.process_date AND q.id = p.id)
"""

LISTING_VERSIONS_SQL = f"""
SELECT {_COLS}, min(process_date) AS first_seen, max(process_date) AS last_seen,
       count(DISTINCT process_date) AS days_seen
FROM listing_rows WHERE id IS NOT NULL GROUP BY ALL
"""

LISTING_LIFETIME_SQL = f"""
WITH c AS ({_CALENDAR}),
p AS (SELECT id, min(process_date) AS first_seen, max(process_date) AS last_seen,
             count(DISTINCT process_date) AS days_present
      FROM listing_rows WHERE id IS NOT NULL GROUP BY id)
SELECT p.id, p.first_seen, p.last_seen, p.days_present,
       (l.day_index - f.day_index + 1 - p.days_present) AS days_missing
FROM p JOIN c f ON f.process_date = p.first_seen JOIN c l ON l.process_date = p.last_seen
"""

DUPLICATE_IDS_PER_DAY_SQL = f"""
SELECT process_date, id, count(*) AS copies, count(DISTINCT ({_COLS})) AS versions
FROM listing_rows WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT process_date, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {c} = '') AS empties "
    f"FROM listing_rows GROUP BY process_date"
    for c in DECLARED_COLUMNS
)

_COORDS = r"""
SELECT *, CASE
  WHEN latitude IS NULL OR latitude = '' OR longitude IS NULL OR longitude = '' THEN 'missing'
  WHEN NOT (regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            AND regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) THEN 'unparsable'
  WHEN abs(CAST(trim(latitude) AS DOUBLE)) > 90 OR abs(CAST(trim(longitude) AS DOUBLE)) > 180 THEN 'out_of_range'
  ELSE 'valid' END AS status
FROM listing_rows
"""

COORDINATE_VALIDATION_SQL = f"""
SELECT process_date, count(*) AS rows,
  count(*) FILTER (WHERE status = 'missing') AS missing,
  count(*) FILTER (WHERE status = 'unparsable') AS unparsable,
  count(*) FILTER (WHERE status = 'out_of_range') AS out_of_range,
  count(*) FILTER (WHERE status = 'valid') AS valid
FROM ({_COORDS}) GROUP BY 1
"""

STATE_PROVINCE_MISMATCH_SQL = """
SELECT process_date, country, state, state_province, count(*) AS rows
FROM listing_rows
WHERE (state IS NOT NULL AND state_province IS NOT NULL AND state <> state_province)
   OR ((state IS NULL) <> (state_province IS NULL))
GROUP BY 1, 2, 3, 4
"""

CITY_CASE_VARIANTS_SQL = r"""
SELECT country, state, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS folded,
       count(DISTINCT city) AS variants, count(*) AS rows
FROM listing_rows
WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND city <> ''
GROUP BY 1, 2, 3 HAVING count(DISTINCT city) >= 2
"""

_VERSION_STRUCT = "struct_pack(" + _VERSION + ")"

FIELD_CHANGES_SQL = f"""
WITH c AS ({_CALENDAR}),
v AS (SELECT process_date, id, count(DISTINCT ({_VERSION})) AS n, any_value({_VERSION_STRUCT}) AS ver
      FROM listing_rows WHERE id IS NOT NULL GROUP BY 1, 2),
one AS (SELECT * FROM v WHERE n = 1),
pairs AS (SELECT c.process_date, cur.id, prev.ver AS old, cur.ver AS new
          FROM c JOIN one cur ON cur.process_date = c.process_date
          JOIN one prev ON prev.process_date = c.prev_day AND prev.id = cur.id)
""" + "\nUNION ALL\n".join(
    f"SELECT process_date, id, '{c}' AS column_name, old.{c} AS old_value, new.{c} AS new_value "
    f"FROM pairs WHERE old.{c} IS DISTINCT FROM new.{c}"
    for c in DECLARED_COLUMNS if c != ID_COLUMN
)

_POINTS = f"""
SELECT DISTINCT id, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon
FROM ({_COORDS}) WHERE status = 'valid' AND id IS NOT NULL
  AND process_date = (SELECT max(process_date) FROM listing_rows)
"""

NEAREST_BREWERY_SQL = f"""
WITH p AS ({_POINTS}),
d AS (SELECT a.id, a.lat, a.lon, b.id AS nid,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS dist
      FROM p a JOIN p b ON a.id <> b.id),
m AS (SELECT id, lat, lon, min(dist) AS dmin FROM d GROUP BY 1, 2, 3)
SELECT d.id, d.lat AS latitude, d.lon AS longitude, min(d.nid) AS neighbor_id, min(m.dmin) AS distance_km
FROM d JOIN m USING (id, lat, lon) WHERE d.dist <= m.dmin * (1 + 1e-9)
GROUP BY 1, 2, 3
"""


def sorted_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Location counts in key order (day, country, state, city), as published."""
    return agg.gold_by_location(listings(spark, tables)).orderBy(DAY_COLUMN, *LOCATION_KEYS)


SORTED_COUNTS_SQL = GOLD_BY_LOCATION_SQL + " ORDER BY process_date, country, state, city"

def _filled(column: str) -> str:
    others = f"FROM known k WHERE k.id = l.id AND k.field = '{column}' AND k.process_date"
    return f"""CASE WHEN {column} <> '' THEN {column} ELSE coalesce(
      (SELECT arg_max(k.value, k.process_date) {others} <= l.process_date),
      (SELECT arg_min(k.value, k.process_date) {others} > l.process_date), {column}) END AS {column}"""


_KNOWN_LOCATIONS = " UNION ALL ".join(
    f"SELECT id, process_date, '{c}' AS field, min({c}) AS value FROM listing_rows WHERE id IS NOT NULL AND {c} <> '' GROUP BY 1, 2"
    for c in LOCATION_KEYS)

FILL_MISSING_LOCATIONS_SQL = f"""
WITH known AS ({_KNOWN_LOCATIONS})
SELECT {", ".join(_filled(c) if c in LOCATION_KEYS else c for c in LISTING_COLUMNS)} FROM listing_rows l
"""

COUNT_ANOMALIES_SQL = """
WITH days AS (SELECT process_date, row_number() OVER (ORDER BY process_date) AS k FROM (SELECT DISTINCT process_date FROM listing_rows)),
c AS (SELECT process_date, country, state, count(id) AS n FROM listing_rows WHERE country <> '' AND state <> '' GROUP BY ALL),
g AS (SELECT days.*, country, state, coalesce(n, 0) AS n FROM days CROSS JOIN (SELECT DISTINCT country, state FROM c) LEFT JOIN c USING (process_date, country, state)),
w AS (SELECT *, median(n) OVER h::BIGINT AS baseline, max(n) OVER h AS most FROM g
      WINDOW h AS (PARTITION BY country, state ORDER BY k ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT process_date, country, state, n AS listing_count, baseline,
       CASE WHEN n > 1.5 * baseline THEN 'high' WHEN n < 0.5 * baseline THEN 'low' END AS anomaly
FROM w WHERE k > 7 AND (n > 0 OR most > 0)
"""

MONTHLY_MARKET_TREND_SQL = """
WITH days AS (SELECT process_date AS d, lead(process_date) OVER (ORDER BY process_date) AS next FROM (SELECT DISTINCT process_date FROM listing_rows)),
r AS (SELECT * FROM listing_rows WHERE id IS NOT NULL),
life AS (SELECT id, min(process_date) AS first, max(process_date) AS last FROM r GROUP BY 1),
l AS (SELECT DISTINCT id, process_date AS d, country, state FROM r WHERE country <> '' AND state <> ''),
e AS (SELECT left(d, 6) AS month, country, state, id, 'o' AS kind FROM l JOIN life USING (id) WHERE d = first AND d > (SELECT min(d) FROM days)
      UNION ALL SELECT left(next, 6), country, state, id, 'c' FROM l JOIN life USING (id) JOIN days USING (d) WHERE d = last AND next IS NOT NULL
      UNION ALL SELECT left(d, 6), country, state, id, 'l' FROM l WHERE d IN (SELECT max(d) FROM days GROUP BY left(d, 6)))
SELECT month, country, state, count(DISTINCT id) FILTER (WHERE kind = 'o') AS opened,
       count(DISTINCT id) FILTER (WHERE kind = 'c') AS closed, count(DISTINCT id) FILTER (WHERE kind = 'l') AS listed FROM e GROUP BY ALL
"""
