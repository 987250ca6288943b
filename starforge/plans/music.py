"""Queries over the music-streaming inputs (``song_data`` and ``log_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.calendar import from_epoch_millis, weekday_name
from starforge.functions.cleaning import stage_string, truncate_to_decimal0
from starforge.models import music as M
from starforge.operators.joins import broadcast_bounded, left_join_sparse
from starforge.operators.ordered import with_previous
from starforge.operators.quality import foreign_key_orphans, key_checks, quality_gate, union_all
from starforge.operators.tables import REJECTS, load_staging, read_table, replace_table
from starforge.session import computed, run_dir
from starforge.sources.files import file_record_counts, first_record_per_file, rows_for_prefix, run_prefix
from starforge.sources.tables import read_raw
from starforge.specs import STAGING_EVENTS, STAGING_SONGS

# The hour whose files one refresh stages when no hour is given (UTC, ``YYYY-MM-DDTHH``).
DEFAULT_RUN_HOUR = "2018-11-15T12"


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "song_data")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "log_events")


# ------------------------------------------------------------------ keyed profile


def songs_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension: one row per song id, its first record in file order."""
    return M.songs_keyed(_songs(spark, root))


def artists_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension: one row per artist id, from the song with the lowest id."""
    return M.artists_keyed(_songs(spark, root))


def users_keyed(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: names from the earliest play, level from the latest."""
    return M.users_keyed(_log(spark, root))


def time_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: one row per distinct play timestamp with calendar parts."""
    return M.time_keyed(_log(spark, root))


def song_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Songs joined to their artists: the lookup plays are matched against."""
    s = _songs(spark, root)
    return M.song_catalog(M.songs_keyed(s), M.artists_keyed(s))


def songplays_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Song-play fact: one row per play, matched to at most one song, numbered 1..N."""
    s = _songs(spark, root)
    return M.songplays_keyed(_log(spark, root), M.songs_keyed(s), M.artists_keyed(s))


def first_song_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Only the first record of each song file (the old one-record-per-file reader)."""
    first = first_record_per_file(_songs(spark, root))
    return first.select(
        "file_path", "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
        "artist_name", "song_id", "title", "duration", "year",
    )


# ------------------------------------------------------------------ staged profile


def stage_song_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the staging table of song records (text cut, blanks NULL, decimals truncated) and return it."""
    out = out or f"{run_dir(spark, 'staging')}/songs"
    replace_table(M.stage_songs(_songs(spark, root)), out)
    return read_table(spark, out, STAGING_SONGS)


def stage_log_events(spark: SparkSession, root: str, out: str | None = None, allow_rejects: bool = True) -> DataFrame:
    """Replace the staging table of events and return it; rows with unconvertible values are stored beside it."""
    out = out or f"{run_dir(spark, 'staging')}/events"
    load_staging(*M.stage_events(_log(spark, root)), out, allow_rejects=allow_rejects)
    return read_table(spark, out, STAGING_EVENTS)


def quarantine_log_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the staging table of events and return the rows it rejects, with the failing columns."""
    out = out or f"{run_dir(spark, 'staging')}/events"
    stage_log_events(spark, root, out)
    return read_table(spark, out, part=REJECTS)


def songs_staged(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension of the bulk-staged profile."""
    return M.songs_staged(M.stage_songs(_songs(spark, root)))


def artists_staged(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension of the bulk-staged profile."""
    return M.artists_staged(M.stage_songs(_songs(spark, root)))


def users_staged(spark: SparkSession, root: str) -> DataFrame:
    """User dimension of the bulk-staged profile (all pages, one row per level seen)."""
    accepted, _ = M.stage_events(_log(spark, root))
    return M.users_staged(accepted)


def time_staged(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of the bulk-staged profile, weekday numbered from Sunday = 0."""
    accepted, _ = M.stage_events(_log(spark, root))
    return M.time_staged(accepted)


def songplays_staged(spark: SparkSession, root: str) -> DataFrame:
    """Song-play fact of the bulk-staged profile: matched plays, de-duplicated, numbered from 0."""
    accepted, _ = M.stage_events(_log(spark, root))
    return M.songplays_staged(accepted, M.stage_songs(_songs(spark, root)))


# ------------------------------------------------------------------ periodic profile


def songs_periodic(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension of the hourly profile."""
    return M.songs_periodic(M.stage_songs_periodic(_songs(spark, root)))


def artists_periodic(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension of the hourly profile."""
    return M.artists_periodic(M.stage_songs_periodic(_songs(spark, root)))


def users_periodic(spark: SparkSession, root: str) -> DataFrame:
    """User dimension of the hourly profile."""
    return M.users_periodic(M.stage_events_periodic(_log(spark, root)))


def songplays_periodic(spark: SparkSession, root: str) -> DataFrame:
    """Song-play fact of the hourly profile: whole-second times, MD5 keys, whole-second duration match."""
    return M.songplays_periodic(
        M.stage_events_periodic(_log(spark, root)), M.stage_songs_periodic(_songs(spark, root))
    )


def time_periodic(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every hourly-profile fact row, month and weekday as text."""
    return M.time_periodic(songplays_periodic(spark, root))


def log_events_for_run(spark: SparkSession, root: str, hour: str = DEFAULT_RUN_HOUR) -> DataFrame:
    """Event rows of one hourly run: files under the run's ``log_data/YYYY/MM/YYYY-MM-DD-HH`` prefix."""
    return rows_for_prefix(_log(spark, root), run_prefix(hour))


# ------------------------------------------------------------------ checks and reports


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys that repeat or are NULL in the distinct-row dimensions."""
    staged_songs = M.stage_songs(_songs(spark, root))
    periodic_songs = M.stage_songs_periodic(_songs(spark, root))
    staged_events, _ = M.stage_events(_log(spark, root))
    periodic_events = M.stage_events_periodic(_log(spark, root))
    tables = [
        ("songs_staged", M.songs_staged(staged_songs), "song_id"),
        ("songs_periodic", M.songs_periodic(periodic_songs), "song_id"),
        ("artists_staged", M.artists_staged(staged_songs), "artist_id"),
        ("artists_periodic", M.artists_periodic(periodic_songs), "artist_id"),
        ("users_staged", M.users_staged(staged_events), "user_id"),
        ("users_periodic", M.users_periodic(periodic_events), "user_id"),
        ("time_staged", M.time_staged(staged_events), "start_time"),
    ]
    parts = [
        df.groupBy(F.col(key).alias("k"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | F.col("k").isNull())
        .select(F.lit(name).alias("table_name"), F.col("k").cast("string").alias("key_value"), "rows")
        for name, df, key in tables
    ]
    return union_all(parts)


def keyed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables of the keyed profile, by query name."""
    s = _songs(spark, root)
    log = _log(spark, root)
    songs, artists = M.songs_keyed(s), M.artists_keyed(s)
    return {
        "songs_keyed": songs,
        "artists_keyed": artists,
        "users_keyed": M.users_keyed(log),
        "time_keyed": M.time_keyed(log),
        "songplays_keyed": M.songplays_keyed(log, songs, artists),
    }


KEYED_KEYS = {
    "songs_keyed": "song_id",
    "artists_keyed": "artist_id",
    "users_keyed": "user_id",
    "time_keyed": "start_time",
    "songplays_keyed": "songplay_id",
}


def music_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """not_empty, not_null and unique_key of the five keyed tables (one pass each)."""
    tables = keyed_tables(spark, root)
    return union_all(key_checks(df, name, KEYED_KEYS[name]) for name, df in tables.items())


def music_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Quality gate over the keyed star; raises after reporting when a check fails."""
    return quality_gate(music_quality_checks(spark, root))


def music_orphans(spark: SparkSession, root: str) -> list[DataFrame]:
    """Orphan counts of the keyed fact's user, song, artist and time references."""
    s = _songs(spark, root)
    log = _log(spark, root)
    songs, artists = M.songs_keyed(s), M.artists_keyed(s)
    # The play id is not needed to test references, so the rows are not numbered.
    fact = M.songplay_rows(log, songs, artists)
    refs = [
        ("user_id", "users_keyed", M.users_keyed(log), "user_id"),
        ("song_id", "songs_keyed", songs, "song_id"),
        ("artist_id", "artists_keyed", artists, "artist_id"),
        ("start_time", "time_keyed", M.time_keyed(log), "start_time"),
    ]
    return [
        foreign_key_orphans(fact, col, dim, key).select(
            F.lit("songplays_keyed").alias("fact_table"),
            F.lit(col).alias("column_name"),
            F.lit(dim_name).alias("dim_table"),
            F.col("orphans").cast("long").alias("orphans"),
            (F.col("orphans") == 0).alias("passed"),
        )
        for col, dim_name, dim, key in refs
    ]


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every source file of the song and log inputs with the records loaded from it."""
    return file_record_counts(_songs(spark, root), "song").unionByName(file_record_counts(_log(spark, root), "log"))


def dedupe_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Each event once, with the first file that delivered it and its number of copies."""
    log = _log(spark, root)
    cols = [c for c in log.columns if c != "file_path"]
    return log.groupBy(*cols).agg(
        F.min("file_path").alias("file_path"), F.count(F.lit(1)).alias("copies")
    ).select(*cols, "file_path", "copies")


# Delivery hour of an hourly event file: log_data/YYYY/MM/YYYY-MM-DD-HH-...
_DELIVERY = r"^log_data/[0-9]{4}/[0-9]{2}/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-"


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day: rows, rows delivered in a later hour than their timestamp, largest delay."""
    log = _log(spark, root).select("ts", "file_path")
    day = F.try_to_date(F.regexp_extract("file_path", _DELIVERY, 1), "yyyy-MM-dd")
    hour = F.regexp_extract("file_path", _DELIVERY, 2).try_cast("int")
    rows = log.where(F.col("file_path").rlike(_DELIVERY)).select(
        "ts", day.alias("day"), (F.unix_date(day).cast("long") * 24 + hour).alias("delivery_hour")
    ).where(F.col("day").isNotNull() & (hour < 24))
    late = F.col("ts") < F.col("delivery_hour") * 3_600_000
    delay = F.col("delivery_hour") - F.floor(F.col("ts") / 3_600_000)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, delay)).cast("long").alias("max_delay_hours"),
    )


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Level changes per user over time, plus each user's first play.

    The previous play of the same user comes from :func:`with_previous`, which
    range-partitions on (user, time) so a very active user is split across
    balanced tasks instead of becoming one.
    """
    p = M.plays(_log(spark, root)).select(
        M.user_id().alias("user_id"), "ts", "sessionId", "itemInSession", "level"
    ).where(F.col("user_id").isNotNull())
    p = with_previous(p, ["user_id"], ["ts", "sessionId", "itemInSession"], ["level"])
    changed = ~F.col("has_prev") | ~F.col("level").eqNullSafe(F.col("prev_level"))
    return p.where(changed).select(
        "user_id", from_epoch_millis(F.col("ts")).alias("changed_at"), "level",
        F.col("prev_level").alias("previous_level"),
    )


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listening session: user, first and last play time, plays and distinct songs."""
    p = M.plays(_log(spark, root))
    return p.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(M.user_id()).alias("user_id"),
        from_epoch_millis(F.min("ts")).alias("first_ts"),
        from_epoch_millis(F.max("ts")).alias("last_ts"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song", "artist").alias("songs"),
    )


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most played songs with title and artist name (ties by song id)."""
    s = _songs(spark, root)
    songs, artists = M.songs_keyed(s), M.artists_keyed(s)
    counts = (
        M.songplay_rows(_log(spark, root), songs, artists)
        .where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = counts.orderBy(F.desc("plays"), F.asc("song_id")).limit(k)
    named = top.join(songs.select("song_id", "title", "artist_id"), "song_id", "left").join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    )
    rank = F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("song_id"))).cast("int")
    return named.select(rank.alias("rank"), "song_id", "title", "artist_name", "plays")


def songplays_wide(spark: SparkSession, root: str) -> DataFrame:
    """Song plays with user, song, artist and time attributes for reporting.

    Hour and weekday are computed from ``start_time`` instead of joining the
    time dimension: that dimension is one row per timestamp, as large as the
    fact, and its attributes are pure functions of the key, so the join would
    be a full shuffle that adds nothing.
    """
    s = _songs(spark, root)
    log = _log(spark, root)
    # Each is counted and joined, the first two also to match the plays.
    songs, artists = computed(M.songs_keyed(s)), computed(M.artists_keyed(s))
    users = computed(M.users_keyed(log).select("user_id", "first_name", "last_name"))
    columns = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id"]
    fact = M.songplays_keyed(log, songs, artists, columns=columns)
    # Dimensions with at most a million rows are broadcast so the fact is not shuffled.
    bound = M.MATCH_BROADCAST_ROWS
    titles = broadcast_bounded(songs.select("song_id", "title"), bound)
    names = broadcast_bounded(artists.select("artist_id", F.col("name").alias("artist_name")), bound)
    # Songs are the first to outgrow the bound, so names join after them and don't travel to their titles.
    # Plays without a matching song have neither id.
    out = left_join_sparse(fact, titles, "song_id", "songplay_id")
    out = left_join_sparse(out, names, "artist_id", "songplay_id")
    out = out.join(broadcast_bounded(users, bound), "user_id", "left")
    return out.select(
        "songplay_id", "start_time", "user_id", "level", "first_name", "last_name", "song_id", "title",
        "artist_id", "artist_name", "session_id",
        F.hour("start_time").cast("int").alias("hour"), weekday_name(F.col("start_time")).alias("weekday"),
    )


def _play_times(spark: SparkSession, root: str) -> DataFrame:
    """Every play (one row per songplays_keyed row) with its UTC start time and user id.

    Grouping reports need neither the song match nor the play id, so they read
    the plays directly; the row set equals the fact's.
    """
    return M.plays(_log(spark, root)).select(
        from_epoch_millis(F.col("ts")).alias("start_time"), M.user_id().alias("user_id"), "level"
    )


def plays_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per weekday name and hour (UTC)."""
    p = _play_times(spark, root)
    return p.groupBy(
        weekday_name(F.col("start_time")).alias("weekday"), F.hour("start_time").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def plays_by_level_month(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per month and subscription level."""
    p = _play_times(spark, root)
    return p.groupBy(
        F.year("start_time").cast("int").alias("year"), F.month("start_time").cast("int").alias("month"), "level"
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def song_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Plays linked to a song under each profile's matching rule.

    Each rule is a semi-join of the plays against the distinct match keys of
    its song table, so a play counts once however many songs it matches.
    """
    s = _songs(spark, root)
    log = _log(spark, root)
    songs, artists = M.songs_keyed(s), M.artists_keyed(s)
    plays = M.plays(log).select("song", "artist", "length")

    keyed = M.songplay_rows(log, songs, artists).agg(
        F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("matched")
    )

    per = M.stage_songs_periodic(s).select(
        F.col("title").alias("t"), F.col("artist_name").alias("a"), F.col("duration").alias("d")
    ).where(F.col("t").isNotNull() & F.col("a").isNotNull() & F.col("d").isNotNull()).distinct()
    per_matched = plays.join(
        broadcast_bounded(per, M.MATCH_BROADCAST_ROWS),
        (F.col("song") == F.col("t")) & (F.col("artist") == F.col("a")) & (truncate_to_decimal0(F.col("length")) == F.col("d")),
        "left_semi",
    ).agg(F.count(F.lit(1)).alias("matched"))

    st = M.stage_songs(s).select(F.col("title").alias("t"), F.col("artist_name").alias("a")).where(
        F.col("t").isNotNull() & F.col("a").isNotNull()
    ).distinct()
    staged_plays = plays.select(stage_string(F.col("song")).alias("song"), stage_string(F.col("artist")).alias("artist"))
    st_matched = staged_plays.join(
        broadcast_bounded(st, M.MATCH_BROADCAST_ROWS), (F.col("song") == F.col("t")) & (F.col("artist") == F.col("a")), "left_semi"
    ).agg(F.count(F.lit(1)).alias("matched"))

    total = plays.agg(F.count(F.lit(1)).alias("plays"))
    nothing = F.lit(None).cast("long")
    rows = [
        keyed.select(F.lit("keyed").alias("rule"), "plays", "matched"),
        total.select(F.lit("periodic").alias("rule"), "plays", nothing.alias("matched")),
        per_matched.select(F.lit("periodic").alias("rule"), nothing.alias("plays"), "matched"),
        total.select(F.lit("staged").alias("rule"), "plays", nothing.alias("matched")),
        st_matched.select(F.lit("staged").alias("rule"), nothing.alias("plays"), "matched"),
    ]
    out = union_all(rows).groupBy("rule").agg(F.max("plays").alias("plays"), F.max("matched").alias("matched"))
    return out.select(
        "rule", "plays", "matched",
        F.when(F.col("plays") > 0, F.col("matched") / F.col("plays")).cast("double").alias("rate"),
    )


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most played artists (plays matched under the keyed rule) with distinct listeners.

    Ties go to the lower artist id.  Counting happens per artist id with
    map-side partial aggregation; only the k winners meet the artist names.
    """
    s = _songs(spark, root)
    songs, artists = M.songs_keyed(s), M.artists_keyed(s)
    counts = (
        M.songplay_rows(_log(spark, root), songs, artists)
        .where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )
    order = [F.desc("plays"), F.asc("artist_id")]
    top = counts.orderBy(*order).limit(k)
    named = top.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return named.select(rank.alias("rank"), "artist_id", "artist_name", "plays", "listeners")


def daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: plays, distinct listeners and plays by paid subscribers."""
    p = _play_times(spark, root)
    return p.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
    )
