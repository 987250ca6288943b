"""Incremental loads: songplays (append), users (keyed merge), arrivals (append).

Exactly-once comes from Spark: the file source logs the files of each
micro-batch in the checkpoint, the Parquet file sink commits each batch once,
and ``foreachBatch`` writers are idempotent per batch id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starforge.models import arrivals as A
from starforge.models import music as M
from starforge.operators.tables import replace_table
from starforge.session import shared_dir
from starforge.specs import ARRIVALS, LOG_EVENTS


def file_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "json", max_files: int | None = None
) -> DataFrame:
    """A stream over the files of ``path`` (partition folders included), read with ``schema``; a malformed line fails it."""
    reader = spark.readStream.schema(schema).format(fmt).option("mode", "FAILFAST")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def load_songplays_incremental(
    spark: SparkSession,
    events_path: str,
    songs: DataFrame,
    artists: DataFrame,
    out: str,
    checkpoint: str,
    fmt: str = "json",
    max_files: int | None = None,
) -> StreamingQuery:
    """Append the plays of event files not loaded before to the fact at ``out``.

    Plays are matched (keyed rule) against a static song catalog in a
    stream-static left join; every play of every file becomes one row, repeats
    included.  The match candidates (one song per title, artist and duration)
    are computed and checkpointed once, so micro-batches join against a
    materialized table instead of re-reducing the catalog.  The play id is
    left out: serial numbering needs the whole table, and the file-and-event
    columns identify a play.
    """
    shared_dir(spark)
    candidates = M.match_candidates(M.song_catalog(songs, artists)).checkpoint(eager=True)
    events = file_stream(spark, events_path, LOG_EVENTS, fmt, max_files)
    rows = M.songplay_rows(events, candidates=candidates).select(*M.SONGPLAY_COLUMNS, "file_path")
    return run_available(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def load_users_incremental(
    spark: SparkSession,
    events_path: str,
    out: str,
    checkpoint: str,
    fmt: str = "json",
    max_files: int | None = None,
) -> StreamingQuery:
    """Merge every new batch of event files into the user dimension at ``out``.

    The merge is a streaming aggregation keyed by ``user_id`` (earliest play
    for names, latest for level) whose state lives in the checkpoint, so
    batches arriving out of order, a replayed batch or a restart all converge
    to the same users.  Each batch publishes the merged table in one step, for
    :func:`starforge.operators.tables.read_table`; after a stop the old one stays readable.
    """
    events = file_stream(spark, events_path, LOG_EVENTS, fmt, max_files)
    state = M.user_state(events).select("user_id", "first_name", "last_name", "gender", "level")

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, out)

    return run_available(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def load_arrivals_incremental(
    spark: SparkSession,
    records_path: str,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> StreamingQuery:
    """Append arrival records of record files not loaded before.

    A file is never split across micro-batches, so de-duplicating within a
    batch on (source file, record columns) collapses repeats inside a file
    while a record re-issued in another file stays.  Each batch writes its own
    folder, named after the checkpoint's own id and the batch number. A replayed
    batch overwrites its folder; other loads into ``out`` are never touched.
    """
    records = file_stream(spark, records_path, ARRIVALS, fmt, max_files)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("source_file", *A.FACT_SOURCE).distinct()
        facts = A.fact_columns(rows, keep=("source_file",))
        load = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
        facts.write.mode("overwrite").parquet(f"{out}/batch={load}-{batch_id}")

    return run_available(records.writeStream.foreachBatch(append_batch), checkpoint)


def read_arrivals_increments(spark: SparkSession, out: str) -> DataFrame:
    """All fact rows appended so far by :func:`load_arrivals_incremental`."""
    return spark.read.parquet(out).drop("batch")


def load_dimension_incremental(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    build,
    keys: list[str],
    order: list,
    out: str,
    checkpoint: str,
    fmt: str = "json",
    max_files: int | None = None,
    store: list[str] | None = None,
) -> StreamingQuery:
    """Insert-if-absent loading of a dimension from files not loaded before.

    ``build`` turns a batch of raw rows into candidate dimension rows carrying
    the ``order`` columns; per key the first candidate by ``order`` is appended
    unless the key is already stored (stored rows win).  A replayed batch finds
    its keys stored and appends nothing, so the load is idempotent per batch.
    ``store`` names the columns kept in the table (default: all of ``build``'s).
    """
    from starforge.operators.dedupe import insert_ignore

    source = file_stream(spark, source_path, schema, fmt, max_files)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            stored = spark.read.parquet(out)
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            stored = None
        fresh = insert_ignore(stored, build(batch), keys, order)
        fresh.select(*(store or fresh.columns)).write.mode("append").parquet(out)

    return run_available(source.writeStream.foreachBatch(merge_batch), checkpoint)


def song_rows(batch: DataFrame) -> DataFrame:
    """Song dimension candidates with their file order (for :func:`load_dimension_incremental`)."""
    return batch.select("song_id", "title", "artist_id", batch["year"].try_cast("int").alias("year"), "duration",
                        "file_path", "line_no")


def artist_rows(batch: DataFrame) -> DataFrame:
    """Artist dimension candidates with their song and file order."""
    return batch.select(
        "artist_id",
        batch["artist_name"].alias("name"),
        batch["artist_location"].alias("location"),
        batch["artist_latitude"].alias("latitude"),
        batch["artist_longitude"].alias("longitude"),
        "song_id",
        "file_path",
        "line_no",
    )


SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
