"""Input that does not fit is reported, never cut or dropped. All rows are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.cleaning import text_to_double, truncate_to_decimal0
from starforge.operators.conform import conform, rename_positional
from starforge.sources.files import read_delimited_as, run_prefix, scan_json_tree, stage_csv
from starforge.specs import ARRIVALS
from starforge.streaming.incremental import load_arrivals_incremental, read_arrivals_increments


def test_decimals_keep_their_scale(spark):
    df = spark.createDataFrame([("12.349",), ("-12.349",), ("9007199254740993.5",), ("x",)], "a string")
    rows, rejects = conform(df, StructType.fromDDL("a decimal(20,2)"))
    assert [r.a for r in rows.collect()] == [Decimal("12.34"), Decimal("-12.34"), Decimal("9007199254740993.50")]
    assert rejects.count() == 1


def test_names_by_position(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert rename_positional(df, ["b", "a"]).first().asDict() == {"b": 1, "a": 2, "c": 3}
    with pytest.raises(ValueError):
        rename_positional(df, ["w", "x", "y", "z"])


@pytest.mark.parametrize("hour", ["2018-11-15T12:00+05:00", "2018-11-15T12 nonsense", "2018-11-15"])
def test_run_hour_is_a_plain_utc_hour(hour):
    with pytest.raises(ValueError):
        run_prefix(hour)


def test_malformed_files_fail(spark, tmp_dir):
    with open(f"{tmp_dir}/a.json", "w") as f:
        f.write('{"x": 1}\n{"x": \n')
    with open(f"{tmp_dir}/a.csv", "w") as f:
        f.write("x,y\n1,2\nbad,3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_json_tree(spark, tmp_dir, StructType.fromDDL("x int")).collect()
    with pytest.raises(Exception, match="(?i)malformed"):
        stage_csv(spark, f"{tmp_dir}/a.csv", StructType.fromDDL("x int, y int")).collect()
    with pytest.raises(ValueError):
        read_delimited_as(spark, f"{tmp_dir}/a.csv", StructType.fromDDL("x string"))


def test_number_text(spark):
    df = spark.createDataFrame([("12d",), ("1f",), (" -1.5e1 ",), (".5",)], "t string").coalesce(1)
    assert [r[0] for r in df.select(text_to_double(F.col("t"))).collect()] == [None, None, -15.0, 0.5]
    assert spark.range(1).select(truncate_to_decimal0(F.lit(-9.3e18))).first()[0] is None


def test_two_landing_folders_share_one_output(spark, tmp_dir):
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in ARRIVALS if f.name != "cicid"]
    for year in (1, 2):
        spark.range(1).select(F.lit(float(year)).alias("cicid"), *others).write.parquet(f"{tmp_dir}/in{year}")
        for _ in range(2):
            load_arrivals_incremental(spark, f"{tmp_dir}/in{year}", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint{year}")
    assert read_arrivals_increments(spark, f"{tmp_dir}/out").count() == 2
