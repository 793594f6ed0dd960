"""Days that are loaded again, emptied or filled with odd files, through all layers."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from snapshot_lake.operators.locations import fill_missing
from snapshot_lake.sources import lake
from snapshot_lake.spec import DECLARED_COLUMNS

FETCHES = "page_id long, endpoint string, page int, fetched_at string, status_code int, body string"


def record(**fields):
    return dict.fromkeys(DECLARED_COLUMNS) | {"country": "C", "state": "S", "city": "A", "brewery_type": "micro"} | fields


def fetched(spark, *pages):
    """One fetch for each (day, records); the later ones arrive later."""
    rows = [(k, "/e?page=1", 1, f"2024-01-{day:02} 10:00:{k:02}", 200, json.dumps(records)) for k, (day, records) in enumerate(pages)]
    return spark.createDataFrame(rows, FETCHES).withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))


def contents(folder):
    return {f: open(f, "rb").read() for f in glob.glob(f"{folder}/**/part-*", recursive=True)}


def gold(spark, root, name, keys):
    return sorted(tuple(r) for r in lake.read_gold(spark, f"{root}/{name}", keys).collect())


def envelope(*ids):
    return json.dumps({str(k): {"0": record(id=i)} for k, i in enumerate(ids)})


def test_filled_locations_stay_filled(spark):
    rows = [("v", None, "1"), ("v", "B", "3"), ("v", "A", "3"), ("v", "", "4"), ("v", " ", "6"), ("v", None, "7"), ("w", "", "1"), (None, None, "1"), (None, "Z", "1")]
    frame = spark.createDataFrame(rows, "id string, city string, process_date string")
    once = fill_missing(frame, ["city"])
    want = [("v", "A", "1"), ("v", "B", "3"), ("v", "A", "3"), ("v", "A", "4"), ("v", " ", "6"), ("v", " ", "7"), *rows[6:]]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, fill_missing(once, ["city"]).collect()), key=str) == sorted(want, key=str)


def test_large_leaf_without_a_city_is_spread(spark, scratch):
    columns = ", ".join(f"{c} string" for c in (*DECLARED_COLUMNS, "process_date"))
    rows = spark.createDataFrame([record(id=str(k), city=("", None)[k % 2], process_date="20240101") for k in range(60)], columns)
    lake.write_silver(rows, scratch + "/s", max_rows_per_file=10)
    assert len(glob.glob(f"{scratch}/s/**/*.parquet", recursive=True)) >= 2 and lake.read_silver(spark, scratch + "/s").count() == 60


def counting(spark, rows):
    """The rows, and a counter of how many of them were worked out."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), seen


def test_new_days_that_are_named_are_worked_out_once(spark, scratch):
    rows, seen = counting(spark, spark.createDataFrame([("a", "20240101"), ("b", "20240103")], "id string, process_date string"))
    written = lake.write_days(rows, f"{scratch}/table", ("process_date",), one_file_per_leaf=False, days=["20240101", "20240102", "20240103"], named_only=True)
    assert written == ["20240101", "20240103"] == lake.partition_values(spark, f"{scratch}/table")
    assert seen.value == 2
