"""Jobs over the run history of the lake's scheduled jobs (``job_runs``) and
the ordered list of jobs a health report watches (``watch_jobs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import runs as R
from ..session import read_table


def job_runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "job_runs")


def watch_jobs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "watch_jobs")


def latest_run(spark: SparkSession, tables: str) -> DataFrame:
    """The latest run of every job."""
    return R.latest_run(job_runs(spark, tables))


def watched_job_status(spark: SparkSession, tables: str) -> DataFrame:
    """Each watched job in list order with its latest run, if it ever ran."""
    return R.watched_status(R.latest_run(job_runs(spark, tables)), watch_jobs(spark, tables))


def unsuccessful_jobs(spark: SparkSession, tables: str) -> DataFrame:
    """Jobs whose latest run did not succeed."""
    return R.unsuccessful_latest(R.latest_run(job_runs(spark, tables)))


def status_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One message row: unsuccessful watched jobs in list order, or all clear."""
    return R.status_summary(watched_job_status(spark, tables)).select("jobs", "all_clear")


def run_health_report(spark: SparkSession, tables: str) -> DataFrame:
    """One-row health report over the watched jobs."""
    return R.health_report(watched_job_status(spark, tables))


def run_duration_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per job: finished runs and their durations."""
    return R.duration_stats(job_runs(spark, tables))


def approx_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per job: approximate median and 95th percentile duration."""
    return R.duration_quantiles(job_runs(spark, tables))


def daily_failure_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per job and day: share of runs that failed."""
    return R.daily_failure_rate(job_runs(spark, tables))


def failure_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Streaks of consecutive unsuccessful runs per job."""
    return R.failure_streaks(job_runs(spark, tables))


def missed_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a watched job had no successful run."""
    return R.missed_days(job_runs(spark, tables), watch_jobs(spark, tables))


def backfill_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requested day and note of manual and backfill runs."""
    return R.backfill_requests(job_runs(spark, tables))


def publication_delay(spark: SparkSession, tables: str) -> DataFrame:
    """How long each ingested load took until it showed in gold."""
    return R.publication_delay(job_runs(spark, tables))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

LATEST_RUN_SQL = """
SELECT job, run_id, run_at, state FROM (
  SELECT *, row_number() OVER (PARTITION BY job ORDER BY run_at DESC, run_id DESC) AS rn
  FROM job_runs) WHERE rn = 1
"""

WATCHED_JOB_STATUS_SQL = f"""
SELECT w.pos, w.job, l.run_id, l.run_at, l.state
FROM watch_jobs w LEFT JOIN ({LATEST_RUN_SQL}) l ON w.job = l.job
"""

UNSUCCESSFUL_JOBS_SQL = f"""
SELECT job, run_id, state FROM ({LATEST_RUN_SQL}) WHERE state IS DISTINCT FROM 'success'
"""

STATUS_SUMMARY_SQL = f"""
SELECT string_agg(job, ', ' ORDER BY pos) AS jobs, count(*) = 0 AS all_clear
FROM ({WATCHED_JOB_STATUS_SQL}) WHERE run_id IS NOT NULL AND state IS DISTINCT FROM 'success'
"""

RUN_HEALTH_REPORT_SQL = f"""
WITH s AS ({WATCHED_JOB_STATUS_SQL})
SELECT
  string_agg(job, ', ' ORDER BY pos) FILTER (WHERE run_id IS NOT NULL AND state IS DISTINCT FROM 'success') AS unsuccessful,
  count(*) FILTER (WHERE run_id IS NOT NULL AND state IS DISTINCT FROM 'success') AS n_unsuccessful,
  count(*) FILTER (WHERE run_id IS NULL) AS never_ran,
  CASE WHEN count(*) FILTER (WHERE run_id IS NOT NULL AND state IS DISTINCT FROM 'success') > 0
       THEN 'Latest run did not succeed for: ' || string_agg(job, ', ' ORDER BY pos)
            FILTER (WHERE run_id IS NOT NULL AND state IS DISTINCT FROM 'success')
       ELSE 'All watched jobs succeeded on their latest run' END AS message
FROM s
"""

_DURATIONS = """
SELECT job, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS s
FROM job_runs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
"""

RUN_DURATION_STATS_SQL = f"""
SELECT job, count(*) AS finished_runs, min(s) AS min_seconds, max(s) AS max_seconds,
       avg(s) AS avg_seconds, sum(s) AS total_seconds
FROM ({_DURATIONS}) GROUP BY job
"""

DAILY_FAILURE_RATE_SQL = """
SELECT job, strftime(run_at, '%Y%m%d') AS run_day, count(*) AS runs,
       count(*) FILTER (WHERE state IN ('failed', 'upstream_failed')) AS failed,
       count(*) FILTER (WHERE state IS NULL) AS unknown,
       count(*) FILTER (WHERE state IN ('failed', 'upstream_failed')) / count(*) AS failure_rate
FROM job_runs GROUP BY 1, 2
"""

FAILURE_STREAKS_SQL = """
WITH o AS (
  SELECT job, run_id, run_at, state IS DISTINCT FROM 'success' AS bad,
         row_number() OVER (PARTITION BY job ORDER BY run_at, run_id) AS rn
  FROM job_runs),
g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY job, bad ORDER BY run_at, run_id) AS grp
  FROM o)
SELECT job, arg_min(run_id, rn) AS first_run_id, arg_max(run_id, rn) AS last_run_id,
       count(*) AS length, min(run_at) AS started, max(run_at) AS ended
FROM g WHERE bad GROUP BY job, grp
"""

MISSED_DAYS_SQL = """
WITH span AS (SELECT min(run_at)::DATE AS lo, max(run_at)::DATE AS hi FROM job_runs),
days AS (SELECT strftime(d, '%Y%m%d') AS run_day
         FROM span, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)),
per AS (SELECT job, strftime(run_at, '%Y%m%d') AS run_day, count(*) AS runs,
               count(*) FILTER (WHERE state = 'success') AS ok
        FROM job_runs GROUP BY 1, 2)
SELECT w.pos, w.job, d.run_day, coalesce(p.runs, 0) AS runs
FROM watch_jobs w CROSS JOIN days d
LEFT JOIN per p ON p.job = w.job AND p.run_day = d.run_day
WHERE coalesce(p.ok, 0) = 0
"""

BACKFILL_REQUESTS_SQL = """
SELECT run_id, job, run_type,
       CASE WHEN json_valid(conf) AND json_type(conf) = 'OBJECT'
            THEN json_extract_string(conf, '$.process_date') END AS requested_day,
       CASE WHEN json_valid(conf) AND json_type(conf) = 'OBJECT'
            THEN json_extract_string(conf, '$.note') END AS note
FROM job_runs WHERE run_type IN ('manual', 'backfill')
"""

PUBLICATION_DELAY_SQL = """
WITH d AS (SELECT * FROM job_runs WHERE state = 'success' AND started_at IS NOT NULL AND ended_at IS NOT NULL),
c AS (SELECT i.run_id, i.ended_at AS ingested_at, min((n.started_at, n.run_id, n.ended_at)) AS n
      FROM d i LEFT JOIN d n ON n.job = 'conform_listings' AND n.started_at >= i.ended_at WHERE i.job = 'ingest_listings' GROUP BY 1, 2),
p AS (SELECT c.run_id, ingested_at, c.n[2] AS conform_run_id, min((n.started_at, n.run_id, n.ended_at)) AS n
      FROM c LEFT JOIN d n ON n.job = 'publish_daily_counts' AND n.started_at >= c.n[3] GROUP BY 1, 2, 3)
SELECT run_id, ingested_at, CASE WHEN conform_run_id IS NOT NULL THEN conform_run_id END AS conform_run_id, n[2] AS publish_run_id,
       n[3] AS published_at, date_diff('microsecond', ingested_at, n[3]) / 1e6 AS delay_seconds FROM p
"""
