"""Star builders and reports on rows built by the tests, including ties and NULLs."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from starforge.models import music as M
from starforge.plans import arrivals as PA
from starforge.plans import music as PM
from starforge.specs import ARRIVALS, LOG_EVENTS, SONG_DATA


def song(song_id, title, artist_id, artist, duration, path="f1", line=1, year=2000):
    # A made-up song record.
    return (1, artist_id, None, None, "", artist, song_id, title, duration, year, path, line)


def play(song_title, artist, length, ts=1_541_000_000_000, user="7", session=1, item=0, level="free", path="p1"):
    # A made-up listening event.
    return (artist, "Logged In", "A", "F", item, "B", length, level, "X", "PUT", "NextSong",
            None, session, song_title, 200, ts, "agent", user, path)


def test_matching_rules_differ(spark):
    songs = spark.createDataFrame(
        [song("S1", "T", "A1", "Art", 218.1), song("S2", "T", "A1", "Art", 219.0, "f2")], SONG_DATA
    )
    log = spark.createDataFrame([play("T", "Art", 218.9)], LOG_EVENTS)
    keyed = M.songplays_keyed(log, M.songs_keyed(songs), M.artists_keyed(songs)).collect()
    assert [(r["song_id"], r["songplay_id"]) for r in keyed] == [(None, 1)]
    periodic = M.songplays_periodic(M.stage_events_periodic(log), M.stage_songs_periodic(songs)).collect()
    assert [r["song_id"] for r in periodic] == ["S1"]
    staged_events, _ = M.stage_events(log)
    staged = M.songplays_staged(staged_events, M.stage_songs(songs)).collect()
    assert sorted(r["song_id"] for r in staged) == ["S1", "S2"]


def test_same_title_artist_duration_and_null_title(spark):
    songs = spark.createDataFrame(
        [song("S2", "T", "A1", "Art", 200.0), song("S1", "T", "A1", "Art", 200.0, "f2")], SONG_DATA
    )
    log = spark.createDataFrame([play("T", "Art", 200.0), play(None, "Art", 200.0, item=1)], LOG_EVENTS)
    keyed = M.songplays_keyed(log, M.songs_keyed(songs), M.artists_keyed(songs)).orderBy("songplay_id").collect()
    assert [r["song_id"] for r in keyed] == ["S1", None]
    periodic = M.songplays_periodic(M.stage_events_periodic(log), M.stage_songs_periodic(songs)).collect()
    assert sorted(str(r["song_id"]) for r in periodic) == ["None", "S1", "S2"]


def test_users_keyed_names_first_level_last(spark):
    log = spark.createDataFrame(
        [
            play("T", "A", 1.0, ts=3, user=" 7 ", level=None),
            play("T", "A", 1.0, ts=1, user="7", level="free"),
            play("T", "A", 1.0, ts=2, user="x", level="paid"),
            play("T", "A", 1.0, ts=2, user="", level="paid"),
        ],
        LOG_EVENTS,
    )
    assert [tuple(r) for r in M.users_keyed(log).collect()] == [(7, "A", "B", "F", None)]


def brute_level_history(rows):
    """Level changes computed row by row in pandas, for comparison."""
    pdf = pd.DataFrame(rows, columns=["user_id", "ts", "sessionId", "itemInSession", "level"])
    pdf = pdf.sort_values(["user_id", "ts", "sessionId", "itemInSession"], kind="stable")
    out = []
    for uid, g in pdf.groupby("user_id", sort=False):
        prev, first = None, True
        for r in g.itertuples():
            if first or r.level != prev and not (pd.isna(r.level) and pd.isna(prev)):
                out.append((uid, r.ts, None if pd.isna(r.level) else r.level, None if first or pd.isna(prev) else prev))
            prev, first = (None if pd.isna(r.level) else r.level), False
    return sorted(out, key=str)


def test_user_level_history_matches_brute_force(spark, tmp_dir):
    rnd = random.Random(7)
    rows, events = [], []
    for i in range(400):
        uid = rnd.choice([1, 1, 1, 2, 3])
        ts = 1_541_000_000_000 + rnd.randrange(0, 6) * 3_600_000 + rnd.randrange(0, 3_600_000, 600_000)
        level = rnd.choice(["free", "paid", None])
        rows.append((uid, ts, i, 0, level))
        events.append(play("T", "A", 1.0, ts=ts, user=str(uid), session=i, item=0, level=level))
    spark.createDataFrame(events, LOG_EVENTS).write.parquet(f"{tmp_dir}/log_events.parquet")
    got = PM.user_level_history(spark, tmp_dir).collect()
    epoch = dt.datetime(1970, 1, 1)
    got = sorted(
        ((r["user_id"], int((r["changed_at"] - epoch).total_seconds() * 1000), r["level"], r["previous_level"]) for r in got),
        key=str,
    )
    assert got == brute_level_history(rows)


def arrival(cicid, port, yr=2016.0, cit=100.0):
    # A made-up arrival record.
    values = {f.name: None for f in ARRIVALS.fields}
    values.update(cicid=cicid, i94yr=yr, i94mon=4.0, i94port=port, i94cit=cit, arrdate=20545.0, source_file="s1")
    return tuple(values[f.name] for f in ARRIVALS.fields)


def test_top_ports_ties_take_lower_code(spark, tmp_dir):
    rows = [arrival(float(i), p) for i, p in enumerate(["B", "B", "A", "A", "C", None, None])]
    spark.createDataFrame(rows, ARRIVALS).write.parquet(f"{tmp_dir}/arrivals.parquet")
    got = [tuple(r) for r in PA.top_ports(spark, tmp_dir, k=3).collect()]
    assert got == [(1, "A", 2), (2, "B", 2), (3, None, 2)]


def test_arrivals_fact_keeps_distinct_raw_records(spark):
    raw = spark.createDataFrame([arrival(1.0, "A"), arrival(1.0, "A"), arrival(1.0, "B")], ARRIVALS)
    from starforge.models.arrivals import arrivals_fact

    fact = arrivals_fact(raw).collect()
    assert len(fact) == 2
    assert len({r["case_id"] for r in fact}) == 2
    assert {r["arrival_date"] for r in fact} == {dt.date(2016, 4, 1)}


def test_stage_events_rejects_and_reports(spark):
    log = spark.createDataFrame(
        [play("T", "A", 1.0, user="x"), play("T", "A", 1.0, user=""), play("T", "A", 1.0, session=2**40)], LOG_EVENTS
    )
    accepted, rejects = M.stage_events(log)
    assert accepted.count() == 1
    assert accepted.first()["userId"] is None
    assert sorted(r["bad_columns"] for r in rejects.collect()) == ["sessionId", "userId"]
