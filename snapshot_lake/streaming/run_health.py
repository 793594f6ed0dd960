"""Watched-job health kept current while run history arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import runs as R
from ..sources.files import read_parquet_stream
from ..session import read_table, work_dir
from . import versioned as V


def merge_latest(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest run per job over the previous state and a batch of runs.

    A max over (run_at, run_id) is order-free, so a run inserted late with an
    earlier run_at never displaces a later one, and replays are harmless.
    """
    fresh = R.latest_run(batch)
    if prev is None:
        return fresh
    both = prev.select(fresh.columns).unionByName(fresh)
    return R.latest_run(both)


def start(
    spark: SparkSession,
    runs_path: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from Parquet files of runs; returns the query."""
    source = read_parquet_stream(spark, runs_path, max_files_per_trigger)
    runs = source.select("job", "run_id", "run_at", "state")
    w = (
        runs.writeStream.foreachBatch(V.merge_batches(state_root, merge_latest))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_report(spark: SparkSession, state_root: str, watch: DataFrame) -> DataFrame:
    """Watched jobs in list order with their latest run as of the last batch."""
    latest = V.read_version(spark, state_root)
    if latest is None:
        latest = spark.createDataFrame([], "job string, run_id bigint, run_at timestamp_ntz, state string")
    return R.watched_status(latest, watch)


def run_health_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stream the whole run history through the health state and report."""
    root = root or work_dir(spark, "run-health-stream")
    q = start(spark, f"{tables}/job_runs.parquet", f"{root}/state", f"{root}/checkpoint")
    q.awaitTermination()
    return current_report(spark, f"{root}/state", read_table(spark, tables, "watch_jobs")).select(
        "pos", "job", "run_id", "run_at", F.col("state")
    )
