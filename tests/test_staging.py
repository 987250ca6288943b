"""Conforming text to declared types, JSON staging, positional loads and checks."""

import pytest
from pyspark.sql import functions as F

from starforge.models.arrivals import stage_temperatures
from starforge.operators.conform import conform, rename_positional
from starforge.operators.quality import null_checks, schema_checks
from starforge.sources.code_lists import split_pair
from starforge.sources.files import read_tables, scan_csv, stage_json_auto, stage_json_paths
from starforge.specs import schema

SPEC = schema("userId INT, length DECIMAL(18,0), name STRING")


def write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_json_by_key_keeps_quoted_numbers_and_rejects(spark, tmp_dir):
    # Made-up event lines: quoted and bare ids, a blank, a bad value, a malformed line.
    write(
        f"{tmp_dir}/e.json",
        '{"userId": "7", "length": 218.9, "name": " a "}\n'
        '{"userId": 8, "length": -73.5, "name": ""}\n'
        '{"userId": "", "length": null, "name": "b"}\n'
        '{"userId": "x", "length": 1.0, "name": "c"}\n'
        "{not json\n",
    )
    rows, rejects = stage_json_auto(spark, tmp_dir, SPEC)
    got = sorted(((r["userId"], None if r["length"] is None else int(r["length"]), r["name"]) for r in rows.collect()), key=str)
    assert got == sorted([(7, 218, " a "), (8, -73, None), (None, None, "b")], key=str)
    assert sorted(r["bad_columns"] for r in rejects.collect()) == ["_corrupt_record", "userId"]


def test_json_by_path(spark, tmp_dir):
    write(f"{tmp_dir}/e.json", '{"user": {"id": "9"}, "len": 3.7, "n": "z"}\n{broken\n')
    rows, rejects = stage_json_paths(spark, tmp_dir, ["$.user.id", "$.len", "$.n"], SPEC)
    assert [(r["userId"], int(r["length"]), r["name"]) for r in rows.collect()] == [(9, 3, "z")]
    assert [r["bad_columns"] for r in rejects.collect()] == ["_corrupt_record"]
    with pytest.raises(ValueError):
        stage_json_paths(spark, tmp_dir, ["$.a"], SPEC)


def test_conform_typed_source(spark):
    df = spark.createDataFrame([(2**40, 1.5, "x")], "userId bigint, length double, name string")
    rows, rejects = conform(df, SPEC)
    assert rows.count() == 0
    assert rejects.first()["bad_columns"] == "userId"


def test_rename_positional_keeps_surplus_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert rename_positional(df, ["x", "y"]).columns == ["x", "y", "c"]


def test_null_and_schema_checks(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b string")
    got = {r["column_name"]: (r["observed"], r["passed"]) for r in null_checks(df, "t", ["a", "b"]).collect()}
    assert got == {"a": (1, False), "b": (2, False)}
    spec = schema("a INT, b INT, c STRING")
    got = {r["column_name"]: r["observed"] for r in schema_checks(df, "t", spec).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def test_read_tables(spark, tmp_dir):
    spark.range(3).write.parquet(f"{tmp_dir}/t1")
    spark.range(5).write.parquet(f"{tmp_dir}/t2")
    got = read_tables(spark, tmp_dir, ["t1", "t2"])
    assert {k: v.count() for k, v in got.items()} == {"t1": 3, "t2": 5}
    spark.range(4).selectExpr("id", "id % 2 AS p").write.partitionBy("p").parquet(f"{tmp_dir}/t3")
    found = read_tables(spark, tmp_dir)
    assert {k: v.count() for k, v in found.items()} == {"t1": 3, "t2": 5, "t3": 4}


def test_split_pair(spark):
    # A made-up code-list line.
    df = spark.createDataFrame([("\t'AA '\t=\t'O''X, MN   '",), ("  100 =  'ALPHA'",)], "line string")
    got = [tuple(r[0]) for r in df.select(split_pair(F.col("line"))).collect()]
    assert got == [("AA", "O'X, MN"), ("100", "ALPHA")]


def test_run_prefix_reads_only_that_hour(spark, tmp_dir):
    import os

    from starforge.sources.files import scan_run_prefix

    for name, ts in [("2018-11-04-03-n000-events.json", 1), ("2018-11-04-03-n001-events.json", 2), ("2018-11-04-04-n000-events.json", 3)]:
        os.makedirs(f"{tmp_dir}/log_data/2018/11", exist_ok=True)
        write(f"{tmp_dir}/log_data/2018/11/{name}", f'{{"ts": {ts}}}\n')
    df = scan_run_prefix(spark, tmp_dir, "2018-11-04T03", schema("ts BIGINT, file_path STRING"))
    assert sorted(r["ts"] for r in df.collect()) == [1, 2]
    assert all("2018-11-04-03-" in r["file_path"] for r in df.collect())


def test_paired_checks(spark):
    from starforge.operators.quality import paired_null_checks

    tables = {"a": spark.createDataFrame([(1,), (None,)], "k int"), "b": spark.createDataFrame([], "k int")}
    got = {(r["table_name"], r["check_name"]): r["passed"] for r in paired_null_checks(tables, ["a", "b"], ["k", "k"]).collect()}
    assert got == {("a", "not_empty"): True, ("a", "not_null"): False, ("b", "not_empty"): False, ("b", "not_null"): True}
    with pytest.raises(ValueError):
        paired_null_checks(tables, ["a", "b"], ["k"])


def test_json_events_to_staging_types(spark, tmp_dir):
    import datetime as dt

    from starforge.specs import STAGING_EVENTS

    # A made-up event line with an epoch-millisecond timestamp and a quoted user id.
    write(f"{tmp_dir}/e.json", '{"artist": "A", "ts": 1541289600796, "userId": " 7 ", "length": 218.9, "page": "NextSong", '
          '"registration": 1540919166796.0, "sessionId": 3, "status": 200, "itemInSession": 0}\n')
    rows, rejects = stage_json_auto(spark, tmp_dir, STAGING_EVENTS, epoch_millis=("ts",))
    r = rows.first()
    assert rejects.count() == 0
    assert r["ts"] == dt.datetime(2018, 11, 4, 0, 0, 0, 796000)
    assert (r["userId"], int(r["length"])) == (7, 218)
    # A JSON number read as text keeps its value; its exact rendering is the parser's.
    assert float(r["registration"]) == 1540919166796.0


def test_decimals_of_any_length_are_cut_not_rounded(spark):
    long = "9" * 37
    rows = [("1" + "0" * 21,), (long + "8.99",), ("-218.9",), ("1.5e3",), (" 7 ",), ("1" + "0" * 38,), ("x",)]
    kept, rejects = conform(spark.createDataFrame(rows, "v string"), schema("v DECIMAL(38,0)"))
    assert [int(r["v"]) for r in kept.collect()] == [10**21, int(long + "8"), -218, 1500, 7]
    assert rejects.count() == 2
    kept, _ = conform(spark.createDataFrame([("12.3456",), ("-0.999",)], "v string"), schema("v DECIMAL(10,2)"))
    assert [str(r["v"]) for r in kept.collect()] == ["12.34", "-0.99"]


def test_csv_values_of_another_type_fail_the_read(spark, tmp_dir):
    write(f"{tmp_dir}/a.csv", "n\n1\nx\n")
    with pytest.raises(Exception):
        scan_csv(spark, f"{tmp_dir}/a.csv", schema("n INT")).collect()


def test_temperatures_are_staged_or_rejected(spark):
    # Made-up rows; the second group does not convert.
    good = [(" 2001-02-03", "1.5", "2e-1", " Town ", " "), ("", "", None, None, None), ("2000-02-29", ".5", "+1.", "a", "b")]
    bad = [("1900-13-01", "1", "1", "a", "b"), ("2001-02-03", "n/a", "12d", "a", "b"), ("2001-02-03", "NaN", "", "a", "b")]
    columns = "dt string, average_temperature string, average_temperature_uncertainty string, city string, country string"
    raw = spark.createDataFrame([*good, *bad], columns).selectExpr("*", "'1N' latitude", "'' longitude")
    rows, rejects = stage_temperatures(raw)
    assert [tuple(r)[1:] for r in rows.collect()] == [
        (1.5, 0.2, " Town ", None, "1N", None), (None, None, None, None, "1N", None), (0.5, 1.0, "a", "b", "1N", None),
    ]
    assert [r["bad_columns"] for r in rejects.collect()] == ["dt", "average_temperature,average_temperature_uncertainty", "average_temperature"]
