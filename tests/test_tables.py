"""Stored tables that change in one step; all rows are made up for these tests."""

import pytest

from starforge.operators import tables
from starforge.specs import schema

TYPES = schema("a INT, b STRING")


def frame(spark, rows):
    return spark.createDataFrame(rows, TYPES)


def stored(spark, path, part=tables.ROWS):
    return sorted((tuple(r) for r in tables.read_table(spark, path, TYPES, part).collect()), key=str)


def failing(df):
    from pyspark.sql import functions as F

    return df.withColumn("b", F.when(F.col("a") > 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("b")))


def test_tables_are_replaced_and_extended(spark, tmp_dir):
    assert not tables.table_exists(spark, f"{tmp_dir}/t")
    tables.append_table(frame(spark, [(1, "x")]), f"{tmp_dir}/t")
    tables.append_table(frame(spark, [(2, None)]), f"{tmp_dir}/t")
    assert stored(spark, f"{tmp_dir}/t") == [(1, "x"), (2, None)]
    for n in range(3):
        rows = tables.read_table(spark, f"{tmp_dir}/t", TYPES)
        tables.replace_table(rows.union(frame(spark, [(7, str(n))])), f"{tmp_dir}/t")
    assert stored(spark, f"{tmp_dir}/t") == [(1, "x"), (2, None), (7, "0"), (7, "1"), (7, "2")]
    tables.replace_table(frame(spark, []), f"{tmp_dir}/t")
    assert stored(spark, f"{tmp_dir}/t") == []


def test_a_stopped_write_leaves_the_old_rows(spark, tmp_dir):
    tables.replace_table(frame(spark, [(1, "x")]), f"{tmp_dir}/t")
    tables.append_table(frame(spark, [(2, "y")]), f"{tmp_dir}/t")
    for write in (tables.replace_table, tables.append_table):
        with pytest.raises(Exception, match="stopped"):
            write(failing(frame(spark, [(3, "z")])), f"{tmp_dir}/t")
        assert stored(spark, f"{tmp_dir}/t") == [(1, "x"), (2, "y")]
    tables.append_table(frame(spark, [(4, "z")]), f"{tmp_dir}/t")
    assert stored(spark, f"{tmp_dir}/t") == [(1, "x"), (2, "y"), (4, "z")]


def test_text_partitions_keep_their_text(spark, tmp_dir):
    rows = [(1, "99"), (2, None), (3, "CA"), (4, "ca")]
    tables.replace_table(frame(spark, rows), f"{tmp_dir}/t", ["b"])
    tables.append_table(frame(spark, [(5, "99")]), f"{tmp_dir}/t", ["b"])
    assert stored(spark, f"{tmp_dir}/t") == [*rows, (5, "99")]


def test_one_bad_row_fails_a_load_unless_allowed(spark, tmp_dir):
    good, bad = frame(spark, [(1, "x")]), frame(spark, [(None, "12d")])
    tables.load_staging(good, bad.limit(0), f"{tmp_dir}/t")
    with pytest.raises(tables.RejectedRows) as error:
        tables.load_staging(frame(spark, [(2, "y")]), bad, f"{tmp_dir}/t")
    assert error.value.count == 1 and spark.read.parquet(error.value.path).count() == 1
    assert stored(spark, f"{tmp_dir}/t") == [(1, "x")] and stored(spark, f"{tmp_dir}/t", tables.REJECTS) == []
    tables.load_staging(frame(spark, [(2, "y")]), bad, f"{tmp_dir}/t", append=True, allow_rejects=True)
    assert stored(spark, f"{tmp_dir}/t") == [(1, "x"), (2, "y")]
    assert stored(spark, f"{tmp_dir}/t", tables.REJECTS) == [(None, "12d")]
    tables.load_staging(frame(spark, [(3, "z")]), bad.limit(0), f"{tmp_dir}/t")
    assert stored(spark, f"{tmp_dir}/t") == [(3, "z")] and stored(spark, f"{tmp_dir}/t", tables.REJECTS) == []
