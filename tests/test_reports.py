"""Queries without exact SQL, checked against brute force or on cue."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.models import music as M
from starforge.operators.quality import DataQualityError
from starforge.operators.tables import read_table
from starforge.plans import arrivals as PA
from starforge.plans import jobs
from starforge.plans import music as PM
from starforge.specs import LOG_EVENTS, SONG_DATA
from tests.conftest import data_dir


def test_describe_arrivals_approx_within_stated_error(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = {r["statistic"]: r for r in PA.describe_arrivals_approx(spark, root).collect()}
    con = duckdb.connect()
    for name, expr in [("i94bir", "i94bir"), ("biryear", "biryear"), ("stay_days", "depdate - arrdate")]:
        rows = con.execute(
            f"SELECT {expr} AS x FROM read_parquet('{root}/arrivals.parquet') WHERE {expr} IS NOT NULL AND NOT isnan({expr})"
        ).fetchall()
        v = np.sort(np.array([r[0] for r in rows], dtype=float))
        n = len(v)
        assert got["count"][name] == n
        assert got["min"][name] == v[0] and got["max"][name] == v[-1]
        assert got["mean"][name] == pytest.approx(v.mean(), rel=1e-9)
        assert got["stddev"][name] == pytest.approx(v.std(ddof=1), rel=1e-9)
        for stat, q in [("25%", 0.25), ("50%", 0.5), ("75%", 0.75)]:
            value = got[stat][name]
            lo, hi = np.searchsorted(v, value, "left"), np.searchsorted(v, value, "right")
            exact_rank = q * n
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def small_root(spark, folder, events):
    # Made-up raw tables: one song record and a few listening events.
    song = [(1, "A1", None, None, "", "Art", "S1", "T", 200.0, 2000, "song_data/a.json", 1)]
    spark.createDataFrame(song, SONG_DATA).write.parquet(f"{folder}/song_data.parquet")
    spark.createDataFrame(events, LOG_EVENTS).write.parquet(f"{folder}/log_events.parquet")
    return folder


def ev(user, path):
    return ("Art", "Logged In", "A", "F", 0, "B", 200.0, "free", "X", "PUT", "NextSong",
            None, 1, "T", 200, 1_541_300_000_000, "ua", user, path)


def test_refresh_validates_hour_before_writing(spark, tmp_dir):
    root = small_root(spark, f"{tmp_dir}/raw", [ev("7", "log_data/2018/11/2018-11-04-03-n000-events.json")])
    with pytest.raises(ValueError):
        jobs.refresh_music_periodic(spark, root, out=f"{tmp_dir}/wh", hour="not an hour")
    assert not os.path.exists(f"{tmp_dir}/wh")


def test_refresh_sets_users_without_an_id_aside(spark, tmp_dir):
    path = "log_data/2018/11/2018-11-04-03-n000-events.json"
    root = small_root(spark, f"{tmp_dir}/raw", [ev("7", path), ev("", path)])
    jobs.refresh_music_periodic(spark, root, out=f"{tmp_dir}/wh", hour="2018-11-04T03")
    assert read_table(spark, f"{tmp_dir}/wh/songplays").count() == 2
    assert [r["user_id"] for r in read_table(spark, f"{tmp_dir}/wh/users").collect()] == [7]
    assert [r["user_id"] for r in read_table(spark, f"{tmp_dir}/wh/users", part="rejects").collect()] == [None]


def test_refresh_fails_after_writing_on_an_empty_table(spark, tmp_dir):
    root = small_root(spark, f"{tmp_dir}/raw", [ev("", "log_data/2018/11/2018-11-04-03-n000-events.json")])
    with pytest.raises(DataQualityError) as err:
        jobs.refresh_music_periodic(spark, root, out=f"{tmp_dir}/wh", hour="2018-11-04T03")
    assert [f["table_name"] for f in err.value.failures] == ["users"]
    assert read_table(spark, f"{tmp_dir}/wh/songplays").count() == 1


def test_refresh_appends_plays_with_their_time_and_replaces_the_rest(spark, tmp_dir):
    hours = {"2018-11-04T03": 3, "2018-11-04T04": 4}
    events = [ev(str(h[-1]), f"log_data/2018/11/2018-11-04-{h[-2:]}-n000-events.json") for h, n in hours.items() for _ in range(n)]
    root = small_root(spark, f"{tmp_dir}/raw", events)
    reports = [
        {r["table_name"]: r["rows"] for r in jobs.refresh_music_periodic(spark, root, f"{tmp_dir}/wh", h).collect()} for h in hours
    ]
    assert reports[0] == {"songplays": 3, "users": 1, "songs": 1, "artists": 1, "time": 3}
    assert reports[1] == {"songplays": 7, "users": 1, "songs": 1, "artists": 1, "time": 7}
    assert [r["user_id"] for r in read_table(spark, f"{tmp_dir}/wh/users").collect()] == [4]


def test_refresh_reads_the_hour_from_an_event_tree(spark, tmp_dir):
    import json

    path = "log_data/2018/11/2018-11-04-03-n000-events.json"
    root = small_root(spark, f"{tmp_dir}/raw", [ev("7", path)])
    os.makedirs(f"{tmp_dir}/tree/log_data/2018/11")
    names = [f.name for f in LOG_EVENTS.fields if f.name != "file_path"]
    for name, user in [("2018-11-04-03-n000-events.json", "7"), ("2018-11-04-04-n000-events.json", "8")]:
        with open(f"{tmp_dir}/tree/log_data/2018/11/{name}", "w") as f:
            f.write(json.dumps(dict(zip(names, ev(user, "")[:-1]))) + "\n")
    got = jobs.refresh_music_periodic(spark, root, f"{tmp_dir}/wh", "2018-11-04T03", events_root=f"{tmp_dir}/tree")
    assert {r["table_name"]: r["rows"] for r in got.collect()}["users"] == 1
    assert read_table(spark, f"{tmp_dir}/wh/users").first()["user_id"] == 7


def test_plays_without_a_song_are_spread_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(M, "MATCH_BROADCAST_ROWS", 0)
    confs = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in confs}
    try:
        for name, value in confs.items():
            spark.conf.set(name, value)
        wide = PM.songplays_wide(spark, os.path.join(data_dir(), "sf0.001"))
        unmatched = wide.where("song_id IS NULL").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert len(unmatched) > 1


def test_songplays_wide_numbers_only_the_columns_it_returns(spark):
    wide = PM.songplays_wide(spark, os.path.join(data_dir(), "sf0.001"))
    assert "user_agent" not in wide._jdf.queryExecution().analyzed().toString()


def test_songplays_wide_of_odd_rows(spark, tmp_dir):
    # Made-up plays: one twice, then without a user, a song's name and a time; made-up songs: one id twice, one without.
    played = dict(zip(LOG_EVENTS.names, ev("7", "log_data/a.json")))
    events = [played, played, played | {"userId": " "}, played | {"song": None}, played | {"userId": "8", "firstName": None, "ts": None}]
    songs = [("A1", "S1", "T"), ("A1", "S1", "Later"), (None, "S0", "T"), ("A1", None, "T")]
    records = [(1, artist, None, None, "", "Art", song, title, 200.0, 2000, "song_data/a.json", n) for n, (artist, song, title) in enumerate(songs)]
    spark.createDataFrame(records, SONG_DATA).write.parquet(f"{tmp_dir}/song_data.parquet")
    spark.createDataFrame([tuple(e.values()) for e in events], LOG_EVENTS).write.parquet(f"{tmp_dir}/log_events.parquet")
    wide = PM.songplays_wide(spark, tmp_dir).orderBy("songplay_id").collect()
    assert [r["songplay_id"] for r in wide] == [1, 2, 3, 4, 5]
    assert (wide[0]["user_id"], wide[0]["start_time"], wide[0]["hour"], wide[0]["session_id"]) == (8, None, None, 1)
    rest = [(r["user_id"], r["first_name"], r["song_id"], r["title"], r["artist_name"]) for r in wide[1:]]
    assert sorted(rest, key=str) == [
        (7, "A", "S1", "T", "Art"), (7, "A", "S1", "T", "Art"), (7, "A", None, None, None), (None, None, "S1", "T", "Art"),
    ]


def test_numbering_plays_stores_no_time_or_session_twice(spark):
    fact = PM.songplays_keyed(spark, os.path.join(data_dir(), "sf0.001"))
    stored = [line for line in fact._jdf.queryExecution().analyzed().toString().splitlines() if "LogicalRDD" in line]
    assert any("sessionId" in line for line in stored)
    assert not any("session_id" in line or "start_time" in line for line in stored)
