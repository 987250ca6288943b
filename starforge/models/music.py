"""Music-streaming star: songplays fact with users, songs, artists and time.

Three loading profiles give different answers on the same input, and all
three are kept:

* ``keyed``    - row-at-a-time style: one row per key, first record wins,
                 users keep their latest level, plays matched to at most one
                 song by title, artist name and exact duration, serial ids.
* ``staged``   - bulk staging: blanks become NULL, text is cut to 256 bytes,
                 decimals are truncated, dimensions are distinct rows, plays
                 matched by title and artist only and de-duplicated.
* ``periodic`` - hourly refresh: text kept as given (over-long rows are
                 rejected), whole-second times, hashed play keys, plays matched
                 by title, artist and whole-second duration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.calendar import (
    calendar_parts,
    from_epoch_millis,
    from_epoch_whole_seconds,
    weekday_name,
    weekday_number,
)
from starforge.functions.cleaning import (
    DEFAULT_WIDTH,
    decimal0_fails,
    double_text,
    int_range_fails,
    int_text_fails,
    parse_int_text,
    stage_string,
    to_int_checked,
    truncate_to_decimal0,
    utf8_bytes,
)
from starforge.functions.keys import dense_key, hash_key, sequence_key
from starforge.operators.dedupe import first_last_by_key, first_per_key
from starforge.operators.joins import broadcast_bounded
from starforge.session import computed

PLAY_PAGE = "NextSong"
# Song-side rows up to which a match join broadcasts the songs instead of
# shuffling the plays (about 150 MB at catalogue row widths).
MATCH_BROADCAST_ROWS = 1_000_000
# Order of events within the log: time, then session, then position in session.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]
# Order that numbers plays, the file breaking remaining ties.
PLAY_ORDER = ["ts", "sessionId", "itemInSession", "file_path"]

SONGPLAY_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def plays(log: DataFrame) -> DataFrame:
    """Song plays: events whose page is exactly ``NextSong``."""
    return log.where(F.col("page") == PLAY_PAGE)


def user_id(c: Column | str = "userId") -> Column:
    """The user id: text trimmed of white space as INT; blank or non-numeric gives NULL."""
    return parse_int_text(F.col(c) if isinstance(c, str) else c)


# --------------------------------------------------------------------------- keyed


def songs_keyed(song_raw: DataFrame) -> DataFrame:
    """One row per song id, values of its first record in (file_path, line_no) order."""
    first = first_per_key(
        song_raw.where(F.col("song_id").isNotNull()),
        ["song_id"],
        [F.col("file_path").asc_nulls_last(), F.col("line_no").asc_nulls_last()],
    )
    return first.select(
        "song_id", "title", "artist_id", F.col("year").try_cast("int").alias("year"), "duration"
    )


def artists_keyed(song_raw: DataFrame) -> DataFrame:
    """One row per artist id, from the artist's record with the smallest song id."""
    first = first_per_key(
        song_raw.where(F.col("artist_id").isNotNull()),
        ["artist_id"],
        [
            F.col("song_id").asc_nulls_last(),
            F.col("file_path").asc_nulls_last(),
            F.col("line_no").asc_nulls_last(),
        ],
    )
    return first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def user_state(log: DataFrame) -> DataFrame:
    """Users with the event order of their first and last play kept, for later merges."""
    p = plays(log).withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
    order = F.struct(*EVENT_ORDER)
    p = p.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        order.alias("first_order"),
        order.alias("last_order"),
    )
    return first_last_by_key(p, "user_id", ["first_name", "last_name", "gender"], ["level"], "first_order", "last_order")


def users_keyed(log: DataFrame) -> DataFrame:
    """One row per user: names and gender from the earliest play, level from the latest."""
    return user_state(log).select("user_id", "first_name", "last_name", "gender", "level")


def time_rows(start_time: Column, weekday: Column) -> list[Column]:
    """Columns of a time-dimension row for ``start_time``, with ``weekday`` given by the caller (name
    or number).
    """
    parts = calendar_parts(start_time)
    return [start_time.alias("start_time"), *[v.alias(k) for k, v in parts.items()], weekday.alias("weekday")]


def time_keyed(log: DataFrame) -> DataFrame:
    """One row per distinct play timestamp (milliseconds) with calendar parts and day name."""
    ts = plays(log).where(F.col("ts").isNotNull()).select("ts").distinct()
    st = from_epoch_millis(F.col("ts"))
    return ts.select(*time_rows(st, weekday_name(st)))


def song_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's name: the lookup that plays are matched against."""
    return songs.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "inner").select(
        "song_id", "title", "artist_id", "artist_name", "duration"
    )


def match_candidates(catalog: DataFrame) -> DataFrame:
    """One candidate song per (title, artist name, duration): the smallest song id.

    Rows with a NULL in any match column can never match and are left out.
    """
    return first_per_key(
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()),
        ["title", "artist_name", "duration"],
        [F.col("song_id").asc_nulls_last()],
    ).select(
        F.col("title").alias("__m_title"),
        F.col("artist_name").alias("__m_artist"),
        F.col("duration").alias("__m_duration"),
        "song_id",
        "artist_id",
    )


def match_keyed(play_rows: DataFrame, catalog: DataFrame | None = None, candidates: DataFrame | None = None) -> DataFrame:
    """Left-join plays to at most one song: same title, artist name and exact duration.

    The catalog is first reduced to one candidate per (title, artist, duration)
    (:func:`match_candidates`), so the join cannot fan out; pass ready
    ``candidates`` to reuse them across calls.  NULLs never match.
    """
    cand = candidates if candidates is not None else match_candidates(catalog)
    cand = broadcast_bounded(cand, MATCH_BROADCAST_ROWS)
    cond = (
        (F.col("song") == F.col("__m_title"))
        & (F.col("artist") == F.col("__m_artist"))
        & (F.col("length") == F.col("__m_duration"))
    )
    return play_rows.join(cand, cond, "left").drop("__m_title", "__m_artist", "__m_duration")


def _from_order() -> dict[str, Column]:
    """Columns of a play that follow from those of ``PLAY_ORDER``."""
    return {"start_time": from_epoch_millis(F.col("ts")), "session_id": to_int_checked(F.col("sessionId"))}


def songplay_rows(
    log: DataFrame, songs: DataFrame | None = None, artists: DataFrame | None = None, candidates: DataFrame | None = None
) -> DataFrame:
    """Every play with its matched song (keyed rule), before numbering.

    Matches against ``songs`` joined to ``artists``, or against ready
    ``candidates``.  Keeps ``ts``, ``sessionId``, ``itemInSession`` and
    ``file_path`` for ordering.
    """
    if candidates is None:
        # They are counted before they are joined.
        candidates = computed(match_candidates(song_catalog(songs, artists)))
    matched = match_keyed(plays(log), candidates=candidates)
    rows = matched.withColumns(_from_order() | {"user_id": user_id(), "user_agent": F.col("userAgent")})
    return rows.select(*PLAY_ORDER, *SONGPLAY_COLUMNS)


def songplays_keyed(
    log: DataFrame, songs: DataFrame, artists: DataFrame, first_id: int = 1, columns: Sequence[str] = SONGPLAY_COLUMNS
) -> DataFrame:
    """One row per play, numbered ``first_id..`` in (ts, sessionId, itemInSession, file_path) order.

    Numbering moves and stores every play, so a caller that needs fewer ``columns`` should name them.
    """
    later = _from_order()
    rows = songplay_rows(log, songs, artists).select(*PLAY_ORDER, *(c for c in columns if c not in later))
    numbered = sequence_key(rows, PLAY_ORDER, "songplay_id", start=first_id)
    return numbered.withColumns(later).select("songplay_id", *columns)


# --------------------------------------------------------------------------- staged

# Event columns in staging order, and the conversion checks that can reject a row.
EVENT_STAGING_ORDER = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
]


def event_conversion_failures(log: DataFrame) -> Column:
    """Comma-joined names (staging order) of values that cannot take their staging type."""
    fails = {
        "itemInSession": int_range_fails(F.col("itemInSession")),
        "length": decimal0_fails(F.col("length")),
        "sessionId": int_range_fails(F.col("sessionId")),
        "status": int_range_fails(F.col("status")),
        "userId": int_text_fails(F.col("userId")),
    }
    return F.concat_ws(
        ",", *[F.when(fails[c], F.lit(c)) for c in EVENT_STAGING_ORDER if c in fails]
    )


def _staged_event_columns(width: int) -> list[Column]:
    def text(c: str) -> Column:
        return stage_string(F.col(c), width).alias(c)

    return [
        text("artist"),
        text("auth"),
        text("firstName"),
        text("gender"),
        to_int_checked(F.col("itemInSession")).alias("itemInSession"),
        text("lastName"),
        truncate_to_decimal0(F.col("length")).alias("length"),
        text("level"),
        text("location"),
        text("method"),
        text("page"),
        stage_string(double_text(F.col("registration")), width).alias("registration"),
        to_int_checked(F.col("sessionId")).alias("sessionId"),
        text("song"),
        to_int_checked(F.col("status")).alias("status"),
        from_epoch_millis(F.col("ts")).alias("ts"),
        text("userAgent"),
        user_id().alias("userId"),
    ]


def stage_events(log: DataFrame, width: int = DEFAULT_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Bulk-stage events: ``(accepted, rejects)``.

    Accepted rows carry the staging types (text blank-to-NULL and cut to
    ``width`` bytes).  A row is rejected when a non-blank value cannot take its
    type; rejects keep ``file_path``, ``ts``, the raw ``userId`` and the failing
    column names.
    """
    tagged = log.withColumn("__bad", event_conversion_failures(log))
    accepted = tagged.where(F.col("__bad") == "").select(*_staged_event_columns(width))
    rejects = tagged.where(F.col("__bad") != "").select(
        "file_path", "ts", "userId", F.col("__bad").alias("bad_columns")
    )
    return accepted, rejects


def stage_songs(song_raw: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Bulk-stage song records: text blank-to-NULL and cut, doubles truncated to DECIMAL(18,0)."""
    return song_raw.select(
        to_int_checked(F.col("num_songs")).alias("num_songs"),
        stage_string(F.col("artist_id"), width).alias("artist_id"),
        truncate_to_decimal0(F.col("artist_latitude")).alias("artist_latitude"),
        truncate_to_decimal0(F.col("artist_longitude")).alias("artist_longitude"),
        stage_string(F.col("artist_location"), width).alias("artist_location"),
        stage_string(F.col("artist_name"), width).alias("artist_name"),
        stage_string(F.col("song_id"), width).alias("song_id"),
        stage_string(F.col("title"), width).alias("title"),
        truncate_to_decimal0(F.col("duration")).alias("duration"),
        to_int_checked(F.col("year")).alias("year"),
    )


def songs_staged(staged_songs: DataFrame) -> DataFrame:
    """Distinct staged song rows that have a song id."""
    return (
        staged_songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def artists_staged(staged_songs: DataFrame) -> DataFrame:
    """Distinct staged artist rows that have an artist id (one per variant of location or coordinates)."""
    return (
        staged_songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def users_staged(staged_events: DataFrame) -> DataFrame:
    """Distinct user rows from all pages (a user who changed level appears per level)."""
    return (
        staged_events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def time_staged(staged_events: DataFrame) -> DataFrame:
    """Distinct play timestamps, weekday numbered from Sunday = 0."""
    st = plays(staged_events).where(F.col("ts").isNotNull()).select(F.col("ts").alias("start_time")).distinct()
    return st.select(*time_rows(F.col("start_time"), weekday_number(F.col("start_time"))))


def songplays_staged(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Plays matched by title and artist name, distinct over eight columns, numbered 0..N-1
    in no particular order.

    The song side is reduced to distinct (title, artist, song, artist id) first:
    only those columns reach the result, and the final ``distinct`` would
    collapse the copies anyway.
    """
    songs = (
        staged_songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select(
            F.col("title").alias("__s_title"),
            F.col("artist_name").alias("__s_artist"),
            "song_id",
            "artist_id",
        )
        .distinct()
    )
    songs = broadcast_bounded(songs, MATCH_BROADCAST_ROWS)
    matched = plays(staged_events).join(
        songs, (F.col("song") == F.col("__s_title")) & (F.col("artist") == F.col("__s_artist")), "inner"
    )
    rows = matched.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).distinct()
    # The numbering order is left open, so rows are numbered where they are.
    numbered = dense_key(rows, "songplay_id", start=0)
    return numbered.select("songplay_id", *SONGPLAY_COLUMNS)


# --------------------------------------------------------------------------- periodic


def _too_long(df: DataFrame, width: int) -> Column:
    """True when any text column of the row holds more than ``width`` UTF-8 bytes."""
    out = F.lit(False)
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            out = out | F.coalesce(utf8_bytes(F.col(f.name)) > width, F.lit(False))
    return out


def stage_songs_periodic(song_raw: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Hourly staging of songs: text as given, rows with over-long text rejected."""
    raw = song_raw.drop("file_path", "line_no")
    return raw.where(~_too_long(raw, width)).select(
        to_int_checked(F.col("num_songs")).alias("num_songs"),
        "artist_id",
        truncate_to_decimal0(F.col("artist_latitude")).alias("artist_latitude"),
        truncate_to_decimal0(F.col("artist_longitude")).alias("artist_longitude"),
        "artist_location",
        "artist_name",
        "song_id",
        "title",
        truncate_to_decimal0(F.col("duration")).alias("duration"),
        to_int_checked(F.col("year")).alias("year"),
    )


def stage_events_periodic(log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Hourly staging of events: text as given; rows with over-long text or an
    unconvertible value rejected; blank user ids become NULL."""
    raw = log.drop("file_path")
    ok = ~_too_long(raw, width) & (event_conversion_failures(raw) == "")
    return raw.where(ok).select(
        "artist", "auth", "firstName", "gender",
        to_int_checked(F.col("itemInSession")).alias("itemInSession"),
        "lastName",
        truncate_to_decimal0(F.col("length")).alias("length"),
        "level", "location", "method", "page",
        truncate_to_decimal0(F.col("registration")).alias("registration"),
        to_int_checked(F.col("sessionId")).alias("sessionId"),
        "song",
        to_int_checked(F.col("status")).alias("status"),
        "ts", "userAgent",
        user_id().alias("userId"),
    )


def songs_periodic(staged_songs: DataFrame) -> DataFrame:
    """Distinct song rows of the hourly staging, NULL ids kept."""
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists_periodic(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist rows of the hourly staging, NULL ids kept."""
    return staged_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def users_periodic(staged_events: DataFrame) -> DataFrame:
    """Distinct user rows of the hourly staging's plays, NULL ids kept."""
    return (
        plays(staged_events)
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def songplays_periodic(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every accepted play, left-joined to staged song rows on title, artist and
    whole-second duration (several matches give several rows), keyed by MD5."""
    songs = staged_songs.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).select(
        F.col("title").alias("__s_title"),
        F.col("artist_name").alias("__s_artist"),
        F.col("duration").alias("__s_duration"),
        "song_id",
        "artist_id",
    )
    cond = (
        (F.col("song") == F.col("__s_title"))
        & (F.col("artist") == F.col("__s_artist"))
        & (F.col("length") == F.col("__s_duration"))
    )
    matched = plays(staged_events).join(broadcast_bounded(songs, MATCH_BROADCAST_ROWS), cond, "left")
    start = from_epoch_whole_seconds(F.col("ts"))
    return matched.select(
        hash_key(F.col("sessionId"), start).alias("songplay_id"),
        start.alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def time_periodic(songplays: DataFrame) -> DataFrame:
    """Calendar parts of every fact row (not de-duplicated); month and weekday as text."""
    st = F.col("start_time")
    parts = calendar_parts(st)
    return songplays.select(
        st.alias("start_time"),
        parts["hour"].alias("hour"),
        parts["day"].alias("day"),
        parts["week"].alias("week"),
        parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"),
        weekday_number(st).cast("string").alias("weekday"),
    )
