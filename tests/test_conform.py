import pytest
from pyspark.sql import functions as F

from snapshot_lake.functions.dates import check_day
from snapshot_lake.operators.conform import cast_schema, drop_null_keys, normalize_columns, stamp_process_date
from snapshot_lake.spec import DECLARED_COLUMNS


def _listing(spark, **over):
    row = {c: None for c in DECLARED_COLUMNS}
    row.update(over)
    return spark.createDataFrame([row], ", ".join(f"{c} string" for c in DECLARED_COLUMNS))


def test_cast_schema_names_missing_column(spark):
    df = _listing(spark).drop("street")
    with pytest.raises(ValueError, match="street"):
        cast_schema(df)


def test_cast_schema_casts_and_passes_extras(spark):
    df = _listing(spark).withColumn("id", F.lit(42)).withColumn("extra", F.lit(1))
    out = cast_schema(df)
    assert dict(out.dtypes)["id"] == "string" and dict(out.dtypes)["extra"] == "int"
    assert out.first()["id"] == "42" and out.first()["name"] is None


@pytest.mark.parametrize("bad", ["2024091", "20241301", "20240230", "abcdefgh", "2024-09-01", ""])
def test_day_label_must_be_a_date(spark, bad):
    with pytest.raises(ValueError):
        stamp_process_date(_listing(spark), bad)


def test_stamp_overwrites(spark):
    df = _listing(spark, name="x").withColumn("process_date", F.lit("20200101"))
    assert stamp_process_date(df, "20240901").first()["process_date"] == "20240901"
    assert check_day("20240229") == "20240229"


def test_normalize_columns_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_drop_null_keys_keeps_white_space(spark):
    rows = [("a", "s", "c"), ("a", "s", ""), ("a", None, "c"), ("a", "s", " "), (None, "s", "c")]
    df = spark.createDataFrame(rows, "country string, state string, city string")
    got = sorted(tuple(r) for r in drop_null_keys(df).collect())
    assert got == [("a", "s", " "), ("a", "s", "c")]
