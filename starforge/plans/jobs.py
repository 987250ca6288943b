"""End-to-end jobs: read raw inputs, build and write star tables, check them.

Each job takes the raw-table root and an output root, writes its tables there
and returns a small report DataFrame (one row per table or check).  Reports
are collected to the driver only after the data work is done; their size is
bounded by the number of tables and checks.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starforge import specs
from starforge.models import arrivals as A
from starforge.models import music as M
from starforge.operators.dedupe import insert_ignore, upsert_columns
from starforge.operators.fills import fill_report
from starforge.operators.quality import DataQualityError, quality_gate, row_checks, union_all
from starforge.operators.sinks import (
    append_parquet,
    read_parquet,
    replace_bucketed,
    replace_parquet,
    replace_sorted,
    reset_database,
    reset_tables,
)
from starforge.operators.tables import append_table, load_staging, read_table, replace_table, table_exists
from starforge.plans import arrivals as PA
from starforge.plans import music as PM
from starforge.session import default_parallelism, run_dir, table_path
from starforge.sources.files import rows_for_prefix, run_prefix, scan_run_prefix
from starforge.sources.tables import read_raw
from starforge.streaming import lake


def _try_read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        df = read_parquet(spark, path, schema)
        df.schema  # resolves the path
        return df
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _count_rows(spark: SparkSession, tables: dict[str, str | DataFrame], schemas: dict | None = None) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, given as folders or as read, counted in one job."""
    frames = {
        name: table if isinstance(table, DataFrame) else read_parquet(spark, table, (schemas or {}).get(name))
        for name, table in tables.items()
    }
    counts = union_all(
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in frames.items()
    )
    return spark.createDataFrame(counts.collect(), "table_name string, row_count bigint")


# ------------------------------------------------------------------ music, keyed


def load_music_keyed(spark: SparkSession, song_raw: DataFrame, log_raw: DataFrame, out: str) -> dict[str, str]:
    """Load songs, then plays, into the keyed star under ``out`` with merge semantics.

    songs, artists, time: insert-if-absent (stored rows win, then the first new
    row per key); users: upsert (names kept from the first play, level from the
    latest); songplays: appended with serial ids after the largest stored id.
    ``users`` changes in one step; read it with :func:`starforge.operators.tables.read_table`.
    """
    paths = {t: f"{out}/{t}" for t in specs.MUSIC_KEYED_TABLES}
    state_path = f"{out}/_state/users"

    songs_old = _try_read(spark, paths["songs"], specs.SONGS)
    new_songs = insert_ignore(songs_old, song_raw, ["song_id"], [F.col("file_path").asc_nulls_last(), F.col("line_no").asc_nulls_last()])
    append_parquet(M.songs_keyed(new_songs), paths["songs"])

    artists_old = _try_read(spark, paths["artists"], specs.ARTISTS)
    new_artists = insert_ignore(
        artists_old, song_raw, ["artist_id"],
        [F.col("song_id").asc_nulls_last(), F.col("file_path").asc_nulls_last(), F.col("line_no").asc_nulls_last()],
    )
    append_parquet(M.artists_keyed(new_artists), paths["artists"])

    # Plays are matched against the stored dimensions, so songs load first.
    songs = read_parquet(spark, paths["songs"], specs.SONGS)
    artists = read_parquet(spark, paths["artists"], specs.ARTISTS)

    state_old = read_table(spark, state_path) if table_exists(spark, state_path) else None
    state = upsert_columns(
        state_old, M.user_state(log_raw), "user_id", ["first_name", "last_name", "gender"], ["level"],
        "first_order", "last_order",
    )
    replace_table(state, state_path)
    replace_table(read_table(spark, state_path).select(*specs.USERS.fieldNames()), paths["users"])

    time_old = _try_read(spark, paths["time"], specs.TIME)
    new_time = M.time_keyed(log_raw)
    if time_old is not None:
        new_time = new_time.join(time_old.select("start_time"), "start_time", "left_anti")
    append_parquet(new_time, paths["time"])

    plays_old = _try_read(spark, paths["songplays"], specs.SONGPLAYS)
    first_id = 1
    if plays_old is not None:
        first_id = (plays_old.agg(F.max("songplay_id")).first()[0] or 0) + 1
    append_parquet(M.songplays_keyed(log_raw, songs, artists, first_id=first_id), paths["songplays"])
    return paths


def build_music_keyed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole keyed load: song files, then event logs, into five keyed tables; row counts."""
    out = out or run_dir(spark, "music_keyed")
    paths = load_music_keyed(spark, read_raw(spark, root, "song_data"), read_raw(spark, root, "log_events"), out)
    return _count_rows(spark, paths | {"users": read_table(spark, paths["users"])}, specs.MUSIC_KEYED_TABLES)


# ------------------------------------------------------------------ music, lake


def build_music_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keyed star written as a Parquet lake, partitioned for pruning; row counts read back.

    songs by (year, artist_id), time by (year, month), songplays by the year
    and month of ``start_time``; users and artists unpartitioned.  A rerun
    replaces every folder.
    """
    out = out or run_dir(spark, "music_lake")
    song_raw = read_raw(spark, root, "song_data")
    log_raw = read_raw(spark, root, "log_events")
    songs, artists = M.songs_keyed(song_raw), M.artists_keyed(song_raw)
    plays = M.songplays_keyed(log_raw, songs, artists).withColumns(
        {"year": F.year("start_time").cast("int"), "month": F.month("start_time").cast("int")}
    )
    layout = {
        "songs": (songs, ["year", "artist_id"]),
        "artists": (artists, []),
        "users": (M.users_keyed(log_raw), []),
        "time": (M.time_keyed(log_raw), ["year", "month"]),
        "songplays": (plays, ["year", "month"]),
    }
    paths = {}
    for name, (df, parts) in layout.items():
        paths[name] = f"{out}/{name}"
        # Nearly every song has a folder of its own.
        replace_parquet(df, paths[name], parts, default_parallelism(spark) if name == "songs" else None)
    schemas = dict(specs.MUSIC_KEYED_TABLES)
    schemas["songplays"] = StructType(
        [*specs.SONGPLAYS.fields, StructField("year", IntegerType()), StructField("month", IntegerType())]
    )
    return _count_rows(spark, paths, schemas)


# ------------------------------------------------------------------ music, staged


def build_music_staged(
    spark: SparkSession, root: str, out: str | None = None, allow_rejects: bool = False, database: str | None = None
) -> DataFrame:
    """Bulk-staged load: stage both inputs, then insert five tables; row counts.

    Rejected events are stored beside the staging table
    and fail the load unless ``allow_rejects``.  songplays and users are
    bucketed on ``user_id`` with equal bucket counts (co-located join); the
    fact, songs, artists and time are stored sorted by their first column.
    """
    out = out or run_dir(spark, "music_staged")
    db = database or "music_staged_" + re.sub(r"[^0-9a-z]", "", out.lower())[-12:]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{out}/{db}.db'")
    song_raw = read_raw(spark, root, "song_data")
    log_raw = read_raw(spark, root, "log_events")

    load_staging(*M.stage_events(log_raw), f"{out}/staging_events", allow_rejects=allow_rejects)
    replace_table(M.stage_songs(song_raw), f"{out}/staging_songs")
    events = read_table(spark, f"{out}/staging_events", specs.STAGING_EVENTS)
    staged_songs = read_table(spark, f"{out}/staging_songs", specs.STAGING_SONGS)

    paths = {}
    buckets = default_parallelism(spark)
    paths["songplays"] = f"{out}/songplays"
    replace_bucketed(M.songplays_staged(events, staged_songs), f"{db}.songplays", paths["songplays"], "user_id", "songplay_id", buckets)
    paths["users"] = f"{out}/users"
    replace_bucketed(M.users_staged(events), f"{db}.users", paths["users"], "user_id", "user_id", buckets)
    for name, df, first in [
        ("songs", M.songs_staged(staged_songs), "song_id"),
        ("artists", M.artists_staged(staged_songs), "artist_id"),
        ("time", M.time_staged(events), "start_time"),
    ]:
        paths[name] = f"{out}/{name}"
        replace_sorted(df, paths[name], first)
    return _count_rows(spark, {"staging_events": events, "staging_songs": staged_songs} | paths)


# ------------------------------------------------------------------ music, periodic


def refresh_music_periodic(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    hour: str = PM.DEFAULT_RUN_HOUR,
    events_root: str | None = None,
) -> DataFrame:
    """One hourly refresh: restage the hour's events and all songs, append the fact with its time rows,
    replace the other three dimensions, then check the five tables.

    Events come from the ``log_events`` table under ``root`` filtered to the
    hour's file prefix, or, with ``events_root``, from that hour's JSON files
    under an event-file tree (only those files are listed and read).
    Arguments are validated before any table is emptied.  Returns
    ``(table_name, rows, null_keys, passed)``; raises after writing when a
    table is empty or has NULL keys in its first column.

    Every table changes in one step, so a stopped run leaves the tables it did not reach as they were; read
    them with :func:`starforge.operators.tables.read_table`. The time dimension has one row per stored
    play. Its rows belong to the fact's loads (``part="time"`` of ``songplays``), so that neither is
    stored without the other and no earlier play is read again. Users without an id are set aside as
    rejects of ``users``; their plays stay in the fact.
    """
    prefix = run_prefix(hour)
    out = out or run_dir(spark, "music_periodic")
    if events_root:
        log_raw = scan_run_prefix(spark, events_root, hour, specs.LOG_EVENTS)
    else:
        log_raw = rows_for_prefix(read_raw(spark, root, "log_events"), prefix)
    song_raw = read_raw(spark, root, "song_data")

    paths = {t: f"{out}/{t}" for t in ["staging_events", "staging_songs", "songplays", "users", "songs", "artists"]}
    replace_table(M.stage_events_periodic(log_raw), paths["staging_events"])
    replace_table(M.stage_songs_periodic(song_raw), paths["staging_songs"])
    events, songs = read_table(spark, paths["staging_events"]), read_table(spark, paths["staging_songs"])

    plays = M.songplays_periodic(events, songs).persist()
    append_table(plays, paths["songplays"], beside={"time": M.time_periodic(plays)})
    plays.unpersist()
    users = M.users_periodic(events)
    load_staging(users.where("user_id IS NOT NULL"), users.where("user_id IS NULL"), paths["users"], allow_rejects=True)
    replace_table(M.songs_periodic(songs), paths["songs"])
    replace_table(M.artists_periodic(songs), paths["artists"])

    stored = {t: read_table(spark, paths[t]) for t in ["songplays", "users", "songs", "artists"]}
    stored["time"] = read_table(spark, paths["songplays"], part="time")
    checks = []
    for name, df in stored.items():
        first = df.columns[0]
        checks.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(first).isNull()).alias("null_keys")).select(
                F.lit(name).alias("table_name"), "rows", F.col("null_keys").cast("long").alias("null_keys"),
                ((F.col("rows") > 0) & (F.col("null_keys") == 0)).alias("passed"),
            )
        )
    report = union_all(checks).collect()
    failed = [r.asDict() for r in report if not r["passed"]]
    if failed:
        raise DataQualityError(failed, [r.asDict() for r in report])
    return spark.createDataFrame(report, "table_name string, rows bigint, null_keys bigint, passed boolean")


def reset_music_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Drop and recreate the music namespace with empty staging, fact and dimension tables."""
    reset_database(spark, database, location)
    tables = dict(specs.MUSIC_KEYED_TABLES)
    tables["staging_events"] = specs.STAGING_EVENTS
    tables["staging_songs"] = specs.STAGING_SONGS
    return reset_tables(spark, database, location, tables)


# ------------------------------------------------------------------ arrivals


def build_arrivals_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ten arrivals tables written as Parquet (fact partitioned by state), read
    back and checked for emptiness and duplicate rows (surrogate keys ignored).

    Returns ``(table_name, row_count, duplicate_rows, passed)``; raises after
    reporting when a table fails.  A rerun replaces every table.
    """
    out = out or run_dir(spark, "arrivals_lake")
    return write_arrivals_lake(spark, PA.star_tables(spark, root), out)


def build_arrivals_lake_from(
    spark: SparkSession, raw: DataFrame, label_lines: DataFrame, temps: DataFrame, demo: DataFrame, out: str
) -> DataFrame:
    """The arrivals lake from raw DataFrames (for example SAS records, the label
    text file and the two CSV files read with ``starforge.sources``)."""
    return write_arrivals_lake(spark, PA.star_tables_from(raw, label_lines, temps, demo), out)


def write_arrivals_lake(spark: SparkSession, tables: dict, out: str) -> DataFrame:
    """Write, read back and check the ten lake tables; see :func:`build_arrivals_lake`."""
    checks = []
    for name, (df, parts, surrogate) in tables.items():
        path = f"{out}/{name}"
        replace_parquet(df, path, parts)
        back = read_parquet(spark, path, df.schema if not parts else specs.F_IMMI)
        checks.append(row_checks(back, name, [surrogate] if surrogate else []))
    report = union_all(checks).collect()
    per_table: dict[str, dict] = {}
    for r in report:
        t = per_table.setdefault(r["table_name"], {})
        t[r["check_name"]] = r["observed"]
    rows = [
        (name, v["not_empty"], v["unique_rows"], v["not_empty"] > 0 and v["unique_rows"] == 0)
        for name, v in per_table.items()
    ]
    failed = [{"table_name": n, "check_name": "not_empty/unique_rows"} for n, _, _, ok in rows if not ok]
    if failed:
        raise DataQualityError(failed, [r.asDict() for r in report])
    return spark.createDataFrame(rows, "table_name string, row_count bigint, duplicate_rows bigint, passed boolean")


def clean_arrivals_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the arrivals, temperature and demographics inputs without repeats, missing values dropped or filled.

    Returns ``(table_name, column_name, rows, filled, missing)``. Each stored row names the columns that
    were filled in it.
    """
    out = out or run_dir(spark, "clean_inputs")
    states = PA.state_codes(spark, root)
    cleaned = {
        "arrivals": A.clean_records(read_raw(spark, root, "arrivals"), states),
        "temperatures": A.clean_temperatures(read_raw(spark, root, "temperatures")),
        "demographics": A.clean_demographics(read_raw(spark, root, "demographics")),
    }
    for name, df in cleaned.items():
        replace_table(df, f"{out}/{name}")
    return union_all(fill_report(read_table(spark, f"{out}/{name}"), name) for name in cleaned)


def refresh_arrivals_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append what is new in the arrivals, temperature and demographics files under ``root`` to the lake at ``out``.

    Returns ``(table_name, period, rows_added)``; see :func:`starforge.streaming.lake.refresh_arrivals_lake`. The
    loaded files are tracked in ``out`` itself, so that a later call loads only what has come since.
    """
    out = out or run_dir(spark, "growing_lake")
    # The pattern also fits a table that is one file, which a stream can't take as its folder.
    paths = {name: f"{table_path(root, name)}*" for name in ("arrivals", "temperatures", "demographics")}
    return lake.refresh_arrivals_lake(spark, paths, out, f"{out}/_checkpoints")


def arrivals_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Emptiness and duplicate-row checks of the ten arrivals tables, without writing them."""
    tables = PA.star_tables(spark, root)
    return union_all(
        row_checks(df, name, [surrogate] if surrogate else []) for name, (df, _, surrogate) in tables.items()
    )


def arrivals_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Completeness and uniqueness of the ten arrivals tables; raises after reporting on failure."""
    return quality_gate(arrivals_quality_checks(spark, root))


def orphan_references_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact references without a row in the referenced dimension, for both stars."""
    return union_all([*PM.music_orphans(spark, root), *PA.arrivals_orphans(spark, root)])


# Generated keys of the arrivals lake tables, left out of duplicate-row checks.
ARRIVALS_SURROGATES = {
    "f_immi": "case_id",
    "dim_immi_person": "immi_person_id",
    "dim_immi_flight": "immi_flight_id",
    "dim_demo_pop": "demo_pop_id",
    "dim_demo_race": "demo_race_id",
    "dim_demo_stats": "demo_stats_id",
}


def check_lake(spark: SparkSession, lake: str, surrogates: dict[str, str] | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Emptiness and duplicate-row checks for every table folder under ``lake``.

    Tables are discovered from the folder (no list needed); each is scanned
    once.  Raises after reporting when a check fails, unless told not to.
    """
    from starforge.sources.files import read_tables

    surrogates = ARRIVALS_SURROGATES if surrogates is None else surrogates
    tables = read_tables(spark, lake)
    if not tables:
        raise ValueError(f"no tables under {lake}")
    checks = [row_checks(df, name, [surrogates[name]] if name in surrogates else []) for name, df in tables.items()]
    return quality_gate(union_all(checks), raise_on_failure)
