"""Operators over fetched REST pages ``(page_id, endpoint, page, fetched_at,
status_code, body)``.

A fetch is *usable* when its status is 200 and its body is a JSON array of
objects (an empty array is usable, it just holds no records). A fetch belongs
to the calendar day of ``fetched_at``. Per day and endpoint the usable fetch
that arrived last counts; earlier ones were superseded by a retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsontext as J
from ..functions.dates import day_label
from ..spec import DAY_COLUMN, DECLARED_COLUMNS


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Add ``process_date``, ``records`` (array of record texts), ``reason``
    (null when usable) and ``usable``."""
    with_records = fetches.withColumns(
        {DAY_COLUMN: day_label("fetched_at"), "records": J.parse_records("body")}
    )
    s, b, recs = F.col("status_code"), F.col("body"), F.col("records")
    reason = (
        F.when(s.isNull() | (s != 200), F.lit(J.REASON_HTTP_STATUS))
        .when(b.isNull(), F.lit(J.REASON_NULL_BODY))
        .when(recs.isNull() & ~J.is_json(b), F.lit(J.REASON_INVALID_JSON))
        .when(~J.is_object_array(recs), F.lit(J.REASON_NOT_ARRAY))
    )
    return with_records.withColumn("reason", reason).withColumn(
        "usable", F.col("reason").isNull()
    )


def parsed_fetches(fetches: DataFrame) -> DataFrame:
    """page_id, ``elements`` (JSON texts of a successful fetch's array, whatever it
    holds) and ``reason`` (why there are none)."""
    found = fetches.select("page_id", "status_code", "body", F.when(F.col("status_code") == 200, J.array_elements("body")).alias("elements"))
    reason = (
        F.when(F.col("elements").isNotNull(), None)
        .when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit(J.REASON_HTTP_STATUS))
        .when(F.col("body").isNull(), F.lit(J.REASON_NULL_BODY))
        .when(~J.is_json("body"), F.lit(J.REASON_INVALID_JSON))
        .otherwise(F.lit(J.REASON_NOT_ARRAY))
    )
    return found.select("page_id", "elements", reason.alias("reason"))


def fetch_records(classified: DataFrame) -> DataFrame:
    """One row per usable fetch and array element: page_id, position, record."""
    return classified.where("usable").select(
        "page_id", F.posexplode("records").alias("position", "record")
    ).withColumn("position", F.col("position").cast("int"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Unusable fetches with their reason, and whether a later usable fetch of
    the same endpoint on the same day replaced them (``retried``)."""
    last_usable = (
        classified.where("usable")
        .groupBy(DAY_COLUMN, "endpoint")
        .agg(F.max("fetched_at").alias("_last_usable_at"))
    )
    bad = classified.where(~F.col("usable"))
    return (
        bad.join(last_usable, [DAY_COLUMN, "endpoint"], "left")
        .select(
            "page_id",
            "endpoint",
            "status_code",
            "reason",
            F.coalesce(F.col("_last_usable_at") > F.col("fetched_at"), F.lit(False)).alias("retried"),
        )
    )


def latest_usable_fetch(classified: DataFrame) -> DataFrame:
    """Per day and endpoint, the usable fetch that counts: latest fetched_at,
    ties to the larger page_id. Returns process_date, endpoint, page_id,
    fetched_at and records.

    Implemented as a max over a struct, so partial aggregation keeps one
    candidate per group and task before the shuffle, even for a hot endpoint.
    """
    best = (
        classified.where("usable")
        .groupBy(DAY_COLUMN, "endpoint")
        .agg(F.max(F.struct("fetched_at", "page_id", "records")).alias("b"))
    )
    return best.select(DAY_COLUMN, "endpoint", "b.page_id", "b.fetched_at", "b.records")


def retry_resolution(classified: DataFrame) -> DataFrame:
    """Per day and endpoint: attempts, the chosen fetch and its record count."""
    chosen = F.max(
        F.when(F.col("usable"), F.struct("fetched_at", "page_id", F.size("records").alias("n")))
    )
    return (
        classified.groupBy(DAY_COLUMN, "endpoint")
        .agg(F.count(F.lit(1)).alias("attempts"), chosen.alias("c"))
        .select(
            DAY_COLUMN,
            "endpoint",
            "attempts",
            F.col("c.page_id").alias("chosen_page_id"),
            F.col("c.n").cast("bigint").alias("records"),
        )
    )


#: Positions of the source's list that are put in order together.
STRETCH = 1_000_000


def crawl_gaps(classified: DataFrame) -> DataFrame:
    """Per day, the unbroken runs of list positions that no counted fetch returned,
    up to the highest one returned.

    A fetch of page p with n records a page begins at position (p - 1) n + 1. The
    list is put in order by stretches, and of each only the highest covered position
    is carried on to the later ones, so a long day is spread over many tasks."""
    def asked(name: str) -> Column:
        return F.regexp_extract("endpoint", rf"[?&]{name}=([0-9]+)", 1).try_cast("bigint")

    first = (asked("page") - 1) * asked("per_page") + 1
    counted = latest_usable_fetch(classified).where(F.size("records") > 0)
    covered = counted.select(DAY_COLUMN, first.alias("first"), (first + F.size("records") - 1).alias("last")).where("first > 0")
    dealt = covered.withColumn("stretch", F.floor(F.col("first") / STRETCH))
    until = Window.partitionBy(DAY_COLUMN).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(DAY_COLUMN, "stretch").agg(F.max("last").alias("reached")).withColumn("reached", F.max("reached").over(until))
    before = Window.partitionBy(DAY_COLUMN, "stretch").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.greatest(F.max("last").over(before), "reached"), F.lit(0))
    joined = dealt.join(carried, [DAY_COLUMN, "stretch"]).withColumn("reached", reached)
    return joined.where(F.col("first") > F.col("reached") + 1).select(
        DAY_COLUMN, (F.col("reached") + 1).alias("first_position"), (F.col("first") - 1).alias("last_position"))


def day_record_counts(classified: DataFrame) -> DataFrame:
    """Per day with any fetch: fetches, usable fetches, records over usable
    fetches (repeats counted), and whether the day may be landed."""
    n_rec = F.sum(F.when(F.col("usable"), F.size("records")).otherwise(0)).cast("bigint")
    return (
        classified.groupBy(DAY_COLUMN)
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.count(F.when(F.col("usable"), 1)).alias("n_usable"),
            n_rec.alias("n_records"),
        )
        .withColumn("passes", F.col("n_records") > 0)
    )


def schema_drift(classified: DataFrame, declared=DECLARED_COLUMNS) -> DataFrame:
    """Per day: undeclared record keys with the records holding each, and
    declared keys absent from some records (``raw_key`` = ``missing:<key>``)."""
    declared_arr = F.array(*[F.lit(c) for c in declared])
    recs = classified.where("usable").select(
        DAY_COLUMN, F.explode("records").alias("record")
    ).select(DAY_COLUMN, F.json_object_keys("record").alias("keys"))
    extra = recs.select(
        DAY_COLUMN, F.explode(F.array_distinct(F.array_except("keys", declared_arr))).alias("raw_key")
    )
    missing = recs.select(
        DAY_COLUMN,
        F.explode(F.array_except(declared_arr, F.coalesce("keys", F.array().cast("array<string>")))).alias("k"),
    ).select(DAY_COLUMN, F.concat(F.lit("missing:"), "k").alias("raw_key"))
    counted = extra.unionByName(missing).groupBy(DAY_COLUMN, "raw_key").agg(
        F.count(F.lit(1)).alias("records")
    )
    norm = F.when(
        F.startswith("raw_key", F.lit("missing:")), F.substring("raw_key", 9, 1 << 20)
    ).otherwise(F.trim(F.replace(F.lower("raw_key"), F.lit(" "), F.lit("_"))))
    return counted.select(DAY_COLUMN, "raw_key", norm.alias("normalised_key"), "records")

