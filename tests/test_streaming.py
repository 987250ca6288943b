"""Incremental loads: a rerun adds nothing, a new file adds exactly its rows."""

import json
import os

from pyspark.sql import functions as F

from starforge.models import music as M
from starforge.operators.tables import read_table
from starforge.specs import ARRIVALS, SONG_DATA
from starforge.streaming import incremental as inc


def write_events(folder, name, events):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for e in events:
            f.write(json.dumps(e) + "\n")


def event(ts, user, level, song="T", artist="Art", length=200.0, path="log_data/2018/11/x.json"):
    # A made-up listening event.
    return {
        "artist": artist, "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
        "lastName": "Lee", "length": length, "level": level, "location": "X", "method": "PUT", "page": "NextSong",
        "registration": 1.0, "sessionId": 1, "song": song, "status": 200, "ts": ts, "userAgent": "ua",
        "userId": user, "file_path": path,
    }


def catalog(spark):
    songs = spark.createDataFrame(
        [(1, "A1", None, None, "", "Art", "S1", "T", 200.0, 2000, "f", 1)], SONG_DATA
    )
    return M.songs_keyed(songs), M.artists_keyed(songs)


def test_songplays_rerun_and_new_file(spark, tmp_dir):
    src, out, chk = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/chk"
    write_events(src, "a.json", [event(1000, "7", "free"), event(1000, "7", "free"), event(2000, "8", "paid", song="U")])
    songs, artists = catalog(spark)
    inc.load_songplays_incremental(spark, src, songs, artists, out, chk)
    assert spark.read.parquet(out).count() == 3
    inc.load_songplays_incremental(spark, src, songs, artists, out, chk)
    assert spark.read.parquet(out).count() == 3
    write_events(src, "b.json", [event(3000, "7", "paid")])
    inc.load_songplays_incremental(spark, src, songs, artists, out, chk)
    back = spark.read.parquet(out)
    assert back.count() == 4
    assert back.where(F.col("song_id") == "S1").count() == 3


def test_users_merge_across_batches(spark, tmp_dir):
    src, out, chk = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/chk"
    write_events(src, "b.json", [event(5000, "7", "paid")])
    inc.load_users_incremental(spark, src, out, chk)
    write_events(src, "a.json", [dict(event(1000, "7", "free"), firstName="First")])
    inc.load_users_incremental(spark, src, out, chk)
    inc.load_users_incremental(spark, src, out, chk)
    rows = [tuple(r) for r in read_table(spark, out).collect()]
    assert rows == [(7, "First", "Lee", "F", "paid")]


def test_arrivals_collapse_within_file_only(spark, tmp_dir):
    src, out, chk = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/chk"

    def rec(cicid, source):
        values = {f.name: None for f in ARRIVALS.fields}
        values.update(cicid=cicid, i94yr=2016.0, i94mon=4.0, i94port="P", arrdate=20545.0, source_file=source)
        return tuple(values[f.name] for f in ARRIVALS.fields)

    first = spark.createDataFrame([rec(1.0, "m1"), rec(1.0, "m1"), rec(2.0, "m1")], ARRIVALS)
    first.write.partitionBy("source_file").parquet(src)
    inc.load_arrivals_incremental(spark, src, out, chk)
    assert inc.read_arrivals_increments(spark, out).count() == 2
    inc.load_arrivals_incremental(spark, src, out, chk)
    assert inc.read_arrivals_increments(spark, out).count() == 2
    spark.createDataFrame([rec(1.0, "m2")], ARRIVALS).write.mode("append").partitionBy("source_file").parquet(src)
    inc.load_arrivals_incremental(spark, src, out, chk)
    back = inc.read_arrivals_increments(spark, out)
    assert back.count() == 3
    assert sorted(r["source_file"] for r in back.where(F.col("cic_id") == 1).collect()) == ["m1", "m2"]


def write_songs(folder, name, records):
    # Made-up song records, one JSON object per line.
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for line_no, (song_id, title) in enumerate(records, start=1):
            f.write(json.dumps({
                "num_songs": 1, "artist_id": "A1", "artist_name": "Art", "artist_location": "",
                "song_id": song_id, "title": title, "duration": 200.0, "year": 2000,
                "file_path": f"song_data/{name}", "line_no": line_no,
            }) + "\n")


def test_song_dimension_insert_if_absent(spark, tmp_dir):
    src, out, chk = f"{tmp_dir}/in", f"{tmp_dir}/songs", f"{tmp_dir}/chk"
    order = [F.col("file_path").asc_nulls_last(), F.col("line_no").asc_nulls_last()]

    def run():
        inc.load_dimension_incremental(
            spark, src, SONG_DATA, inc.song_rows, ["song_id"], order, out, chk, store=inc.SONG_COLUMNS
        )
        back = spark.read.parquet(out)
        assert back.columns == inc.SONG_COLUMNS
        return {r["song_id"]: r["title"] for r in back.collect()}

    write_songs(src, "b.json", [("S1", "first"), ("S1", "second"), ("S2", "two")])
    assert run() == {"S1": "first", "S2": "two"}
    assert run() == {"S1": "first", "S2": "two"}
    write_songs(src, "a.json", [("S1", "earlier file"), ("S3", "three")])
    assert run() == {"S1": "first", "S2": "two", "S3": "three"}
