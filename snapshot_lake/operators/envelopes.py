"""Operators over bronze envelope files ``(doc_id, file_name, landed_at, body)``.

A file's day is the ``process_date=yyyyMMdd`` segment of its name. A file
name can land more than once (a retried upload); its landings collapse to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext as J
from ..functions.dates import label_to_date
from ..spec import DAY_COLUMN

PROBLEM_INVALID_JSON = "invalid_json"
PROBLEM_MISSING_INNER_0 = "missing_inner_0"
PROBLEM_EXTRA_INNER_KEYS = "extra_inner_keys"


def file_day(file_name) -> F.Column:
    """The eight digits after ``process_date=`` in a file name."""
    return F.regexp_extract(file_name, r"process_date=(\d{8})", 1)


def classify_envelopes(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``entries`` (parsed envelope map), ``missing_0`` and ``extra_keys``
    (entry counts) and ``problem`` (null for a good file)."""
    parsed = files.withColumn("entries", J.parse_envelope(body))
    m = F.col("entries")
    missing = F.size(F.filter(F.map_values(m), lambda v: ~F.map_contains_key(v, F.lit("0"))))
    extra = F.size(
        F.filter(F.map_values(m), lambda v: F.size(F.filter(F.map_keys(v), lambda k: k != F.lit("0"))) > 0)
    )
    problem = (
        F.when(m.isNull(), F.lit(PROBLEM_INVALID_JSON))
        .when(F.col("missing_0") > 0, F.lit(PROBLEM_MISSING_INNER_0))
        .when(F.col("extra_keys") > 0, F.lit(PROBLEM_EXTRA_INNER_KEYS))
    )
    return (
        parsed.withColumn("missing_0", F.when(m.isNotNull(), missing).cast("bigint"))
        .withColumn("extra_keys", F.when(m.isNotNull(), extra).cast("bigint"))
        .withColumn("problem", problem)
    )


def decodable(classified: DataFrame) -> F.Column:
    """A file loads when it parses and every entry has inner key "0"."""
    return F.col("entries").isNotNull() & (F.col("missing_0") == 0)


def decode_entries(classified: DataFrame, keep=("doc_id",)) -> DataFrame:
    """One row per entry of every loadable file: ``keep`` columns, position
    (the outer key) and record (the inner "0" value as JSON text)."""
    return classified.where(decodable(classified)).select(
        *keep, F.explode("entries").alias("position", "inner")
    ).select(*keep, "position", F.col("inner")["0"].alias("record"))


def rejected_files(classified: DataFrame) -> DataFrame:
    """Files that do not load: doc_id, file_name and the reason."""
    return classified.where(~decodable(classified)).select(
        "doc_id",
        "file_name",
        F.when(F.col("entries").isNull(), F.lit(PROBLEM_INVALID_JSON))
        .otherwise(F.lit(PROBLEM_MISSING_INNER_0))
        .alias("reason"),
    )


def bad_entries(classified: DataFrame) -> DataFrame:
    """Files with a problem and how many entries show it."""
    entries = (
        F.when(F.col("problem") == PROBLEM_MISSING_INNER_0, F.col("missing_0"))
        .when(F.col("problem") == PROBLEM_EXTRA_INNER_KEYS, F.col("extra_keys"))
    )
    return classified.where(F.col("problem").isNotNull()).select(
        "doc_id", "file_name", "problem", entries.cast("bigint").alias("entries")
    )


def dedup_landings(files: DataFrame) -> DataFrame:
    """One row per file name: landings, first/last landing, the landing kept
    (latest, ties to the larger doc_id) and whether all bodies are equal.

    Body equality is tested as ``min(body) = max(body)``, which aggregates
    partially per task instead of collecting bodies.
    """
    return files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max(F.struct("landed_at", "doc_id")).alias("_kept"),
        (F.min("body") == F.max("body")).alias("same_body"),
    ).select(
        "file_name",
        file_day(F.col("file_name")).alias(DAY_COLUMN),
        "landings",
        "first_landed",
        "last_landed",
        F.col("_kept.doc_id").alias("kept_doc_id"),
        "same_body",
    )


def kept_landings(files: DataFrame) -> DataFrame:
    """The landing kept for each file name (latest, ties to larger doc_id)."""
    best = files.groupBy("file_name").agg(
        F.max(F.struct("landed_at", "doc_id", "body")).alias("k")
    )
    return best.select("file_name", "k.doc_id", "k.landed_at", "k.body")


def late_files(files: DataFrame) -> DataFrame:
    """File names whose first landing falls on a later date than their day."""
    first = files.groupBy("file_name").agg(F.min("landed_at").alias("first_landed"))
    day = file_day(F.col("file_name"))
    lag = F.datediff(F.to_date("first_landed"), label_to_date(day))
    return (
        first.withColumn(DAY_COLUMN, day)
        .withColumn("days_late", lag.cast("int"))
        .where(F.col("days_late") > 0)
        .select(DAY_COLUMN, "file_name", "first_landed", "days_late")
    )
