"""Merges, serial keys, checks and decoding on hand-built rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions.keys import sequence_key
from starforge.operators.dedupe import first_per_key, insert_ignore, upsert_columns
from starforge.operators.joins import decode
from starforge.operators.quality import (
    DataQualityError,
    foreign_key_orphans,
    key_checks,
    quality_gate,
    row_checks,
)


def test_insert_ignore_keeps_stored_then_first_new(spark):
    stored = spark.createDataFrame([(1, "a", 0)], "k int, v string, o int")
    batch = spark.createDataFrame([(1, "b", 1), (2, "d", 3), (2, "c", 2), (None, "z", 0)], "k int, v string, o int")
    new = insert_ignore(stored, batch, ["k"], ["o"])
    assert sorted(tuple(r) for r in new.select("k", "v").collect()) == [(2, "c")]


def _users(spark, rows):
    return spark.createDataFrame(
        [(k, f, lv, o, o) for k, f, lv, o in rows],
        "user_id int, first_name string, level string, first_order int, last_order int",
    )


def test_upsert_keeps_first_name_takes_last_level_even_null(spark):
    args = ("user_id", ["first_name"], ["level"], "first_order", "last_order")
    s1 = upsert_columns(None, _users(spark, [(1, "Ann", "free", 1)]), *args)
    s2 = upsert_columns(s1, _users(spark, [(1, "Anne", "paid", 2)]), *args)
    assert [tuple(r) for r in s2.select("user_id", "first_name", "level").collect()] == [(1, "Ann", "paid")]
    s3 = upsert_columns(s2, _users(spark, [(1, "Anne", None, 3)]), *args)
    assert [tuple(r) for r in s3.select("user_id", "first_name", "level").collect()] == [(1, "Ann", None)]
    # Replaying a batch changes nothing.
    s4 = upsert_columns(s3, _users(spark, [(1, "Anne", None, 3)]), *args)
    assert sorted(map(tuple, s4.collect())) == sorted(map(tuple, s3.collect()))


def test_first_per_key_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("s", "f2", 1), ("s", "f1", 2), ("t", None, 1)], "k string, f string, n int")
    got = first_per_key(df, ["k"], [F.col("f").asc_nulls_last(), "n"]).collect()
    assert sorted(tuple(r) for r in got) == [("s", "f1", 2), ("t", None, 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=0, max_size=40), st.integers(1, 6))
def test_sequence_key_is_dense_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    got = sequence_key(df, ["a", "b"], "id", start=1, num_partitions=parts).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(1, len(rows) + 1))
    by_id = [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["id"])]
    assert by_id == sorted(rows)


def test_key_checks_fail_on_cue(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    got = {r["check_name"]: (r["observed"], r["passed"]) for r in key_checks(df, "t", "k").collect()}
    assert got == {"not_empty": (3, True), "not_null": (1, False), "unique_key": (1, False)}
    empty = spark.createDataFrame([], "k int")
    got = {r["check_name"]: (r["observed"], r["passed"]) for r in key_checks(empty, "t", "k").collect()}
    assert got["not_empty"] == (0, False)


def test_row_checks_ignore_surrogate_keys(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", None)], "id long, v string, w string")
    got = {r["check_name"]: (r["observed"], r["passed"]) for r in row_checks(df, "t", ["id"]).collect()}
    assert got == {"not_empty": (3, True), "unique_rows": (1, False)}


def test_quality_gate_raises_after_reporting(spark):
    df = spark.createDataFrame([(None,)], "k int")
    with pytest.raises(DataQualityError) as err:
        quality_gate(key_checks(df, "t", "k"))
    assert {f["check_name"] for f in err.value.failures} == {"not_null"}
    assert len(err.value.report) == 3


def test_orphans_count_non_null_only(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (None,)], "r int")
    dim = spark.createDataFrame([(1,)], "k int")
    assert foreign_key_orphans(fact, "r", dim, "k").first()["orphans"] == 2


def test_decode_with_catch_all(spark):
    codes = spark.createDataFrame([("AA", "Alpha"), ("99", "All Other Codes")], "code string, label string")
    df = spark.createDataFrame([("AA",), ("ZZ",), (None,)], "c string")
    got = sorted(
        (tuple(r) for r in decode(df, F.col("c"), codes, "label", fallback_code="99").collect()),
        key=lambda t: str(t),
    )
    assert got == sorted([("AA", "Alpha"), ("ZZ", "All Other Codes"), (None, None)], key=lambda t: str(t))


names = st.sampled_from(["Ann", "Bo", "Cy"])
levels = st.sampled_from(["free", "paid", None])
user_rows = st.lists(st.tuples(st.integers(0, 3), names, levels), min_size=1, max_size=12)


def row_key(r):
    return str(tuple(r))


def as_users(spark, rows, offset=0):
    return _users(spark, [(k, n, lv, i + offset) for i, (k, n, lv) in enumerate(rows)])


@settings(max_examples=8, deadline=None)
@given(user_rows, user_rows)
def test_upsert_two_ordered_batches_equal_one_and_replay_is_harmless(spark, first, second):
    args = ("user_id", ["first_name"], ["level"], "first_order", "last_order")
    b1, b2 = as_users(spark, first), as_users(spark, second, offset=len(first))
    stepwise = upsert_columns(upsert_columns(None, b1, *args), b2, *args)
    at_once = upsert_columns(None, b1.unionByName(b2), *args)
    replayed = upsert_columns(stepwise, b2, *args)
    assert sorted(stepwise.collect(), key=row_key) == sorted(at_once.collect(), key=row_key)
    assert sorted(replayed.collect(), key=row_key) == sorted(stepwise.collect(), key=row_key)


@settings(max_examples=8, deadline=None)
@given(user_rows, user_rows)
def test_insert_ignore_two_ordered_batches_equal_one(spark, first, second):
    b1, b2 = as_users(spark, first), as_users(spark, second, offset=len(first))
    stored = insert_ignore(None, b1, ["user_id"], ["first_order"])
    stepwise = stored.unionByName(insert_ignore(stored, b2, ["user_id"], ["first_order"]))
    at_once = insert_ignore(None, b1.unionByName(b2), ["user_id"], ["first_order"])
    again = insert_ignore(stepwise, b2, ["user_id"], ["first_order"])
    assert sorted(stepwise.collect(), key=row_key) == sorted(at_once.collect(), key=row_key)
    assert again.count() == 0


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["T", "U", None]), st.sampled_from([1.0, 2.0])), max_size=15),
    st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), st.sampled_from(["T", "U"]), st.sampled_from([1.0, 2.0])), max_size=6),
)
def test_keyed_match_keeps_every_play(spark, plays, catalog):
    from starforge.models.music import match_candidates, match_keyed

    p = spark.createDataFrame([(t, "A", d) for t, d in plays], "song string, artist string, length double")
    c = spark.createDataFrame(
        [(s, t, "AR", "A", d) for s, t, d in catalog],
        "song_id string, title string, artist_id string, artist_name string, duration double",
    )
    assert match_keyed(p, c).count() == len(plays)
    assert match_keyed(p, candidates=match_candidates(c)).count() == len(plays)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([1, 1, 1, 1, 2, None]), st.integers(0, 30), st.sampled_from(["a", "b", None])), max_size=60),
    st.integers(1, 7),
)
def test_with_previous_matches_row_by_row(spark, rows, parts):
    from starforge.operators.ordered import with_previous

    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k int, t int, i int, v string")
    got = with_previous(df, ["k"], ["t", "i"], ["v"], num_partitions=parts).collect()
    got = sorted(((r["k"], r["t"], r["i"], r["has_prev"], r["prev_v"]) for r in got), key=str)
    want, last = [], {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        seen = k in last
        want.append((k, t, i, seen, last[k] if seen else None))
        last[k] = v
    assert got == sorted(want, key=str)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=50), st.integers(1, 6))
def test_dense_key_numbers_every_row_once(spark, values, parts):
    from starforge.functions.keys import dense_key

    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = dense_key(df, "id", start=0).collect()
    assert sorted(r["id"] for r in got) == list(range(len(values)))
    assert sorted(r["v"] for r in got) == sorted(values)


def test_lookup_above_the_bound_falls_back_to_a_shuffle_join(spark):
    import contextlib
    import io

    from starforge.operators.joins import broadcast_bounded, fits_broadcast

    codes = spark.createDataFrame([(f"C{i}", f"label {i}") for i in range(20)], "code string, label string")
    assert fits_broadcast(codes, 20) and not fits_broadcast(codes, 19)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.createDataFrame([("C3",), ("C19",), ("ZZ",)], "c string")
        joined = facts.join(broadcast_bounded(codes, 19), facts["c"] == codes["code"], "left")
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            joined.explain()
        assert "BroadcastHashJoin" not in buf.getvalue()
        got = sorted((r["c"], r["label"]) for r in joined.collect())
        assert got == [("C19", "label 19"), ("C3", "label 3"), ("ZZ", None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
