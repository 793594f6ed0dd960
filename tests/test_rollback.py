"""Withdrawing what failed runs landed, on made-up files."""

import datetime as dt
import json
import os

from snapshot_lake.plans import rollback
from snapshot_lake.spec import DECLARED_COLUMNS


def envelope(*cities):
    records = [dict.fromkeys(DECLARED_COLUMNS, "x") | {"id": f"{c}{k}", "city": c} for k, c in enumerate(cities)]
    return json.dumps({str(k): {"0": r} for k, r in enumerate(records)})


def stored(root):
    """Every data file below a folder, and when it was written."""
    return {os.path.join(base, f): os.stat(os.path.join(base, f)).st_mtime_ns for base, _, files in os.walk(root) for f in files if f.startswith("part-")}


def test_only_days_of_withdrawn_files_change(spark, scratch):
    at = dt.datetime(2024, 5, 1)
    files = spark.createDataFrame([
        (1, "process_date=20240501/a.json", at, envelope("Aa", "Aa", "Bb")),
        (2, "process_date=20240501/a.json", at + dt.timedelta(hours=1), envelope("Bb", "Cc")),
        (3, "process_date=20240502/a.json", at, envelope("Aa")),
        (4, "process_date=20240503/a.json", at, envelope("Aa", "Bb")),
    ], "doc_id long, file_name string, landed_at timestamp, body string")
    log = spark.createDataFrame([(1, 12), (2, 10), (2, 10), (3, 11), (4, 10), (4, 12), (4, None), (None, 10)], "doc_id long, run_id long")
    runs = spark.createDataFrame([(10, "failed"), (11, None), (12, "success")], "run_id long, state string")
    failed = rollback.failed_landings(log, runs)
    assert {r[0] for r in failed.collect()} == {2, 3}

    def gold():
        return {(r.process_date, r.city): r.listing_count for r in rollback.lake.read_gold(spark, f"{scratch}/gold/byLocation", rollback.LOCATION_KEYS).collect()}

    rollback.load_landings(files, scratch)
    assert gold() == {("20240501", "Bb"): 1, ("20240501", "Cc"): 1, ("20240502", "Aa"): 1, ("20240503", "Aa"): 1, ("20240503", "Bb"): 1}
    before = {f: t for f, t in stored(scratch).items() if "process_date=20240503" in f}
    assert rollback.withdraw(spark, scratch, failed) == ["20240501", "20240502"]
    # the earlier landing of the first day counts again
    assert gold() == {("20240501", "Aa"): 2, ("20240501", "Bb"): 1, ("20240503", "Aa"): 1, ("20240503", "Bb"): 1}
    assert before and {f: t for f, t in stored(scratch).items() if "process_date=20240503" in f} == before
    assert {r[0] for r in rollback.lake.read_landings(spark, f"{scratch}/landings").select("doc_id").collect()} == {1, 4}
    assert rollback.withdraw(spark, scratch, failed) == []
