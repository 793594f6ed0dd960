import glob
import os

import pytest
from pyspark.sql import functions as F
from snapshot_lake.sources import lake
from snapshot_lake.spec import DECLARED_COLUMNS

COLS = ", ".join(f"{c} string" for c in (*DECLARED_COLUMNS, "process_date"))


def _rows(spark, specs):
    rows = []
    for i, (day, country, state, city) in enumerate(specs):
        r = {c: f"{c}{i}" for c in DECLARED_COLUMNS}
        r.update(country=country, state=state, city=city, process_date=day)
        rows.append(r)
    return spark.createDataFrame(rows, COLS)


def test_silver_keeps_partition_text(spark, scratch):
    cities = ["007", "Saint/Paul", "São Paulo", "a b", "Zürich", "%20x", "", None]
    df = _rows(spark, [("20240101", "C", "S", c) for c in cities])
    root = f"{scratch}/silver"
    lake.write_silver(df, root)
    back = sorted((r["city"] is None, r["city"] or "") for r in lake.read_silver(spark, root).collect())
    want = sorted((c in ("", None), c or "") for c in cities)
    assert back == want
    files = glob.glob(f"{root}/**/*.parquet", recursive=True)
    assert files and all(f.endswith(".gz.parquet") for f in files)
    leaves = {os.path.dirname(f) for f in files}
    assert len(leaves) == len(files)


def test_replace_day_drops_vanished_leaves_and_keeps_other_days(spark, scratch):
    root = f"{scratch}/silver"
    lake.write_silver(_rows(spark, [("20240101", "C", "S", "A"), ("20240101", "C", "S", "B"),
                                    ("20240102", "C", "S", "A")]), root)
    lake.write_silver(_rows(spark, [("20240101", "C", "S", "A")]), root)
    got = sorted((r["process_date"], r["city"]) for r in lake.read_silver(spark, root).collect())
    assert got == [("20240101", "A"), ("20240102", "A")]


def test_append_mode_duplicates_rerun(spark, scratch):
    root = f"{scratch}/silver"
    df = _rows(spark, [("20240101", "C", "S", "A")])
    lake.write_silver(df, root, mode="append")
    lake.write_silver(df, root, mode="append")
    assert lake.read_silver(spark, root).count() == 2


def test_missing_day_is_an_error(spark, scratch):
    root = f"{scratch}/silver"
    lake.write_silver(_rows(spark, [("20240101", "C", "S", "A")]), root)
    with pytest.raises(FileNotFoundError):
        lake.read_silver(spark, root, "20240102")
    with pytest.raises(ValueError):
        lake.read_silver(spark, root, "2024-01-01")
    day = lake.read_silver(spark, root, "20240101", keep_day=False)
    assert "process_date" not in day.columns and day.count() == 1


def test_hot_leaf_is_split_by_row_bound(spark, scratch):
    specs = [("20240101", "C", "S", "Hot")] * 50 + [("20240101", "C", "S", "Cold")] * 3
    root = f"{scratch}/silver"
    lake.write_silver(_rows(spark, specs), root, max_rows_per_file=10)
    hot = glob.glob(f"{root}/process_date=20240101/country=C/state=S/city=Hot/*.parquet")
    cold = glob.glob(f"{root}/process_date=20240101/country=C/state=S/city=Cold/*.parquet")
    assert 2 <= len(hot) <= 5 and len(cold) == 1
    assert lake.read_silver(spark, root).count() == 53


def test_hot_leaf_of_identical_copies_is_split(spark, scratch):
    one = _rows(spark, [("20240101", "C", "S", "Hot")]).collect()[0].asDict()
    copies = spark.createDataFrame([one] * 50, COLS).repartition(8)
    root = f"{scratch}/silver"
    lake.write_silver(copies, root, max_rows_per_file=10)
    hot = glob.glob(f"{root}/process_date=20240101/country=C/state=S/city=Hot/*.parquet")
    assert 2 <= len(hot) <= 5
    assert lake.read_silver(spark, root).count() == 50


def test_leaves_of_one_folder_share_a_task(spark, scratch):
    cities = [f"City {k}" for k in range(30)]
    root = f"{scratch}/silver"
    lake.write_silver(_rows(spark, [("20240101", "C", "S", c) for c in cities]), root)
    files = glob.glob(f"{root}/**/*.parquet", recursive=True)
    assert len(files) == 30 and len({os.path.basename(f).split("-")[1] for f in files}) == 1
    spread = f"{scratch}/spread"
    lake.write_silver(_rows(spark, [("20240101", "C", "S", c) for c in cities]), spread, max_rows_per_file=1)
    files = glob.glob(f"{spread}/**/*.parquet", recursive=True)
    assert len(files) == 30 and len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_small_files_have_no_checksum_files_beside_them(spark, scratch):
    lake.write_silver(_rows(spark, [("20240101", "C", "S", c) for c in "AB"]), f"{scratch}/silver")
    files = glob.glob(f"{scratch}/silver/process_date=*/**/*", recursive=True, include_hidden=True)
    assert len([f for f in files if os.path.isfile(f)]) == 2


@pytest.mark.parametrize("table, jobs_a_day", [("gold", 0), ("silver", 1)])
def test_stored_days_are_replaced_together(spark, scratch, table, jobs_a_day):
    def replace(n):
        rows = _rows(spark, [(f"2024010{d}", "C", "S", c) for d in range(1, n + 1) for c in "AB"])
        frame = rows if table == "silver" else rows.groupBy("process_date", "city").agg(F.count("id").alias("listing_count"))
        write = lake.write_silver if table == "silver" else lake.write_gold
        write(frame, f"{scratch}/{table}{n}")
        group = f"{table}{n}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            write(frame.where("city = 'A'"), f"{scratch}/{table}{n}")
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        read = lake.read_silver(spark, f"{scratch}/{table}{n}") if table == "silver" else lake.read_gold(spark, f"{scratch}/{table}{n}", ["city"])
        assert sorted((r["process_date"], r["city"]) for r in read.collect()) == [(f"2024010{d}", "A") for d in range(1, n + 1)]
        assert not glob.glob(f"{scratch}/*_new-*")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert replace(6) - replace(2) <= 4 * jobs_a_day
