import os

import pyarrow.parquet as pq
import pytest

from snapshot_lake.plans import runs
from snapshot_lake.streaming import fetch_status, run_health

from .compare import normalized


def _split(src: str, dst: str, order_by: str, parts: int = 3) -> list[str]:
    """Cut a table into ``parts`` files in ``order_by`` order (arrival order),
    kept in a pending folder beside ``dst`` until they arrive."""
    t = pq.read_table(src).sort_by(order_by)
    step = -(-t.num_rows // parts)
    os.makedirs(dst, exist_ok=True)
    os.makedirs(dst + "-pending", exist_ok=True)
    out = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i}.parquet")
        pq.write_table(t.slice(i * step, step), _pending(path))
        out.append(path)
    return out


def _pending(path: str) -> str:
    folder, name = os.path.split(path)
    return os.path.join(folder + "-pending", name)


def _arrive(path: str) -> None:
    os.rename(_pending(path), path)


@pytest.fixture()
def runs_stream(sf001, scratch):
    return _split(f"{sf001}/job_runs.parquet", f"{scratch}/in", "run_id"), f"{scratch}/in"


def test_run_health_stream_restart_equals_batch(spark, sf001, scratch, runs_stream):
    files, folder = runs_stream
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    _arrive(files[0])
    _arrive(files[1])
    run_health.start(spark, folder, state, ckpt, max_files_per_trigger=1).awaitTermination()
    _arrive(files[2])
    run_health.start(spark, folder, state, ckpt, max_files_per_trigger=1).awaitTermination()
    watch = runs.watch_jobs(spark, sf001)
    got = run_health.current_report(spark, state, watch)
    want = runs.watched_job_status(spark, sf001)
    assert normalized(got.collect()) == normalized(want.collect())


def test_hourly_status_restart_no_double_count(spark, sf001, scratch):
    files = _split(f"{sf001}/fetch_pages.parquet", f"{scratch}/in", "fetched_at")
    folder, state, ckpt = f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt"
    _arrive(files[0])
    fetch_status.start(spark, folder, state, ckpt, max_files_per_trigger=1).awaitTermination()
    fetch_status.start(spark, folder, state, ckpt, max_files_per_trigger=1).awaitTermination()
    _arrive(files[2])
    _arrive(files[1])
    fetch_status.start(spark, folder, state, ckpt, max_files_per_trigger=1).awaitTermination()
    from snapshot_lake.streaming.versioned import read_version

    got = read_version(spark, state)
    total = sum(r["fetches"] for r in got.collect())
    assert total == spark.read.parquet(f"{sf001}/fetch_pages.parquet").count()
    want = fetch_status.hourly_counts(spark.read.parquet(f"{sf001}/fetch_pages.parquet"))
    assert normalized(got.select(want.columns).collect()) == normalized(want.collect())
