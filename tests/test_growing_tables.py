"""Tables that grow, are loaded again or are stored as folders; odd JSON; clock changes."""

import glob

import pandas as pd
import pytest

from snapshot_lake.functions import jsontext as J
from snapshot_lake.plans import listings
from snapshot_lake.sources import lake
from snapshot_lake.sources.files import read_parquet_stream
from snapshot_lake.spec import DECLARED_COLUMNS


def _listings(spark, days):
    rows = [{c: None for c in DECLARED_COLUMNS} | {"id": f"v{d % 7}", "city": f"c{d}", "process_date": f"202401{d:02}"} for d in days]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*DECLARED_COLUMNS, "process_date")))


@pytest.mark.parametrize("job", [listings.snapshot_diff, listings.field_changes, listings.listing_lifetime])
def test_new_days_count_in_the_same_session(spark, scratch, job):
    table = f"{scratch}/listing_rows.parquet"
    _listings(spark, range(1, 8)).write.parquet(table)
    before = job(spark, scratch).count()
    _listings(spark, range(8, 20)).write.mode("append").parquet(table)
    after = {tuple(r) for r in job(spark, scratch).collect()}
    spark.catalog.clearCache()
    assert after == {tuple(r) for r in job(spark, scratch).collect()}
    assert len(after) >= before


def test_replacing_days_reads_the_input_once_and_empties_named_days(spark, scratch):
    root, seen = f"{scratch}/t", spark.sparkContext.accumulator(0)
    lake.write_days(spark.createDataFrame([(f"202401{d:02}", d) for d in range(1, 22)], "process_date string, n int"), root, ("process_date",))

    def count(batches):
        for b in batches:
            seen.add(len(b))
            yield b

    new = spark.createDataFrame([(f"202401{d:02}", -d) for d in range(1, 21)], "process_date string, n int").mapInPandas(count, "process_date string, n int")
    lake.write_days(new, root, ("process_date",), days=["20240121"])
    assert seen.value == 20
    assert sorted(r.n for r in spark.read.parquet(root).collect()) == list(range(-20, 0))


def test_gold_rows_are_stored_in_key_order(spark, scratch):
    rows = [("C", "S", c, 1, d) for c in "bdac" for d in ("20240101", "20240102")]
    counts = spark.createDataFrame(rows, "country string, state string, city string, listing_count long, process_date string")
    for _ in range(2):  # a first load and a replacement
        lake.write_gold(counts.repartition(4), f"{scratch}/g")
        for day in ("20240101", "20240102"):
            files = glob.glob(f"{scratch}/g/process_date={day}/*.parquet")
            assert [c for f in files for c in pd.read_parquet(f)["city"]] == list("abcd")


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    spark.range(40).repartition(4).write.parquet(f"{scratch}/t.parquet")
    query = read_parquet_stream(spark, f"{scratch}/t.parquet").writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert spark.table("folder_rows").count() == 40


# made-up broken answers of a source
BODIES = {'[{"a":1}]': "ok", "[]": "ok", '[{"a":1}] junk': "invalid", "[{'a':1}]": "invalid", '["{x"]': "ok", "null": "valid", '"err"': "valid", "12": "valid", '{"a":1}': "valid", '[{"a":': "invalid"}


def test_json_bodies(spark):
    frame = spark.createDataFrame([(b,) for b in BODIES], "b string")
    for row in frame.select("b", J.parse_records("b").isNotNull().alias("array"), J.is_json("b").alias("json")).collect():
        assert (row.array, row.json) == {"ok": (True, True), "valid": (False, True), "invalid": (False, False)}[BODIES[row.b]], row.b


def test_envelope_with_a_null_entry_is_rejected(spark):
    frame = spark.createDataFrame([('{"0":{"0":{"id":"a"}},"1":null}',), ('{"0":{"0":{"id":"a"}}}\n',)], "b string")
    assert [r[0] for r in frame.select(J.parse_envelope("b").isNotNull()).collect()] == [False, True]
