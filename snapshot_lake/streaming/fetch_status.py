"""Hourly fetch counts per HTTP status, kept current from a stream of fetches.

No watermark is set: a fetch arriving however late still lands in its hour.
State is one row per (hour, status), which grows with time covered, not with
the number of fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fetches as FE
from ..sources.files import read_parquet_stream
from ..session import work_dir
from . import versioned as V

KEYS = ("window_start", "status_code")


def hourly_counts(fetches: DataFrame) -> DataFrame:
    """Fetches and usable fetches per clock hour and status."""
    c = FE.classify_fetches(fetches)
    w = F.window("fetched_at", "1 hour")
    return c.groupBy(w.alias("w"), "status_code").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "status_code", "fetches", "usable",
    )


def merge_counts(prev: DataFrame | None, updated: DataFrame) -> DataFrame:
    """Replace the rows of every (hour, status) the batch updated."""
    if prev is None:
        return updated
    kept = prev.join(updated.select(*KEYS), list(KEYS), "left_anti")
    return kept.unionByName(updated.select(prev.columns))


def start(spark: SparkSession, fetch_path: str, state_root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    source = read_parquet_stream(spark, fetch_path, max_files_per_trigger)
    counts = hourly_counts(source)
    w = (
        counts.writeStream.outputMode("update")
        .foreachBatch(V.merge_batches(state_root, merge_counts))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def fetch_status_hourly_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stream every fetch through the hourly counts and return the final table."""
    root = root or work_dir(spark, "fetch-status")
    q = start(spark, f"{tables}/fetch_pages.parquet", f"{root}/state", f"{root}/checkpoint")
    q.awaitTermination()
    out = V.read_version(spark, f"{root}/state")
    return out.select("window_start", "window_end", "status_code", "fetches", "usable")


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

HOURLY_FETCH_STATUS_SQL = """
WITH c AS (
  SELECT fetched_at, status_code,
    CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
         THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                       lambda x: json_type(x) = 'OBJECT')), true)
         ELSE false END AS usable
  FROM fetch_pages)
SELECT date_trunc('hour', fetched_at) AS window_start,
       date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS window_end,
       status_code, count(*) AS fetches, count(*) FILTER (WHERE usable) AS usable
FROM c GROUP BY 1, 2, 3
"""
