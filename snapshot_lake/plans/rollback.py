"""Withdraws what failed runs have landed, from all layers of the lake.

Bronze keeps every landing of a file, so that an earlier one counts again once a
later one is withdrawn. Only the days of withdrawn landings are written anew; a day
left without files is emptied in silver and gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import is_day
from ..operators import envelopes as E
from ..session import checkpoint_root, read_table, work_dir
from ..sources import lake
from ..spec import COUNT_COLUMN, DAY_COLUMN, LOCATION_KEYS
from . import pipeline as P
from .snapshots import DECODE_ENVELOPE_SQL, snapshot_files


def failed_landings(log: DataFrame, runs: DataFrame) -> DataFrame:
    """doc_id of the files that only unsuccessful runs have landed.

    Files without a known run aren't among them."""
    won = F.coalesce(F.col("state") == "success", F.lit(False))
    landed = log.where(F.col("doc_id").isNotNull()).select("doc_id", "run_id").join(runs.select("run_id", won.alias("won")), "run_id")
    return landed.groupBy("doc_id").agg(F.max("won").alias("won")).where(~F.col("won")).select("doc_id")


def publish_landings(spark: SparkSession, root: str, days: Sequence[str]) -> None:
    """Silver and gold of the given days, from their landings in ``<root>/landings``."""
    files = E.kept_landings(lake.read_landings(spark, f"{root}/landings", days)).withColumn(DAY_COLUMN, E.file_day(F.col("file_name")))
    P.envelopes_to_silver(files, f"{root}/silver", f"{root}/silver_quarantine", days=days)
    P.publish_gold_days(spark, f"{root}/silver", f"{root}/gold", list(days))


def load_landings(files: DataFrame, root: str) -> list[str]:
    """Store landings, and publish their days. Files whose name holds no real day are left out."""
    dated = files.withColumn(DAY_COLUMN, E.file_day(F.col("file_name"))).where(is_day(DAY_COLUMN))
    days = lake.write_landings(dated, f"{root}/landings")
    publish_landings(files.sparkSession, root, days)
    return days


def withdraw(spark: SparkSession, root: str, doc_ids: DataFrame) -> list[str]:
    """Remove landings from bronze and let silver and gold follow; returns the days that changed."""
    landings = lake.read_landings(spark, f"{root}/landings")
    touched = landings.select("doc_id", DAY_COLUMN).join(doc_ids, "doc_id", "left_semi").select(DAY_COLUMN).distinct()
    days = sorted(r[0] for r in touched.collect())
    if days:
        left = lake.read_landings(spark, f"{root}/landings", days).join(doc_ids, "doc_id", "left_anti")
        lake.write_landings(left, f"{root}/landings", days)
        publish_landings(spark, root, days)
    return days


def failed_run_rollback(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Listing counts per day and location before and after the files of failed runs are withdrawn."""
    root = root or work_dir(spark, "rollback")
    checkpoint_root(spark)
    load_landings(snapshot_files(spark, tables), root)
    gold = f"{root}/gold/byLocation"
    before = lake.read_gold(spark, gold, LOCATION_KEYS).checkpoint()  # its files are replaced below
    withdraw(spark, root, failed_landings(read_table(spark, tables, "landing_log"), read_table(spark, tables, "job_runs")))
    after = lake.read_gold(spark, gold, LOCATION_KEYS)
    keys = [DAY_COLUMN, *LOCATION_KEYS]
    both = before.withColumnRenamed(COUNT_COLUMN, "count_before").join(after.withColumnRenamed(COUNT_COLUMN, "count_after"), keys, "full")
    return both.select(*keys, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("count_before", "count_after")))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

FAILED_RUN_ROLLBACK_SQL = f"""
WITH failed AS (SELECT doc_id FROM landing_log JOIN job_runs USING (run_id) WHERE doc_id IS NOT NULL
                GROUP BY doc_id HAVING NOT bool_or(coalesce(state = 'success', false))),
kept AS (SELECT arg_max(doc_id, (landed_at, doc_id)) AS doc_id, 1 AS b, 0 AS a FROM snapshot_files GROUP BY file_name
         UNION ALL SELECT arg_max(doc_id, (landed_at, doc_id)), 0, 1 FROM snapshot_files ANTI JOIN failed USING (doc_id) GROUP BY file_name),
r AS (SELECT doc_id, regexp_extract(file_name, 'process_date=([0-9]{{8}})', 1) AS process_date, id,
             json_extract_string(body, '$."' || position || '"."0".country') AS country,
             json_extract_string(body, '$."' || position || '"."0".state') AS state,
             json_extract_string(body, '$."' || position || '"."0".city') AS city
      FROM ({DECODE_ENVELOPE_SQL}) JOIN snapshot_files USING (doc_id))
SELECT process_date, country, state, city, count(id) FILTER (WHERE b = 1) AS count_before, count(id) FILTER (WHERE a = 1) AS count_after
FROM r JOIN kept USING (doc_id) WHERE country <> '' AND state <> '' AND city <> '' GROUP BY ALL
"""
