"""Readers for raw file trees: JSON lines, delimited text, run prefixes, manifests."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_json_tree(spark: SparkSession, root: str, schema: StructType, with_file: bool = True) -> DataFrame:
    """Every ``*.json`` file at any depth under ``root``, one JSON object per line.

    Read with a declared schema; ``file_path`` (the full path of the source file)
    is added from the scan's metadata when ``with_file`` is set. A malformed line
    fails the read; ``stage_json_auto`` reports such lines as rejects instead.
    """
    fields = [f for f in schema.fields if f.name != "file_path"]
    df = (
        spark.read.schema(StructType(fields))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("mode", "FAILFAST")
        .json(root)
    )
    if with_file:
        df = df.withColumn("file_path", F.col("_metadata.file_path"))
    return df


def scan_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text with a header line, every field read as declared (usually text).

    A value that does not convert to its declared type fails the read.
    """
    return spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", "FAILFAST").csv(path)


def stage_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", skip: int = 1) -> DataFrame:
    """Delimited text loaded by position, skipping ``skip`` leading lines of every file.

    A value that does not convert to its declared type fails the read.

    One or zero skipped lines use the CSV reader's header option.  More lines
    are handled by numbering the lines of each file (whole-file read, so each
    file must fit in one task) and parsing the kept lines with ``from_csv``.
    """
    if skip <= 1:
        reader = spark.read.schema(schema).option("header", skip == 1).option("sep", sep)
        return reader.option("mode", "FAILFAST").csv(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line"))
    kept = lines.where((F.col("pos") >= skip) & (F.length("line") > 0))
    return kept.select(F.from_csv("line", ddl, {"sep": sep, "mode": "FAILFAST"}).alias("r")).select("r.*")


def run_prefix(hour_iso: str, template: str = "log_data/{Y}/{m}/{Y}-{m}-{d}-{H}") -> str:
    """Render the file prefix of one hourly run from its UTC hour ``YYYY-MM-DDTHH``; other text is an error."""
    from datetime import datetime

    h = datetime.strptime(hour_iso, "%Y-%m-%dT%H")
    return template.format(Y=f"{h.year:04d}", m=f"{h.month:02d}", d=f"{h.day:02d}", H=f"{h.hour:02d}")


def rows_for_prefix(df: DataFrame, prefix: str, path_col: str = "file_path") -> DataFrame:
    """Rows whose source file path starts with ``prefix`` (case-sensitive)."""
    return df.where(F.col(path_col).startswith(prefix))


def first_record_per_file(df: DataFrame, path_col: str = "file_path", line_col: str = "line_no") -> DataFrame:
    """The record on the smallest line of each file (the old one-record-per-file reader)."""
    from starforge.operators.dedupe import first_per_key

    return first_per_key(df, [path_col], [F.col(line_col).asc_nulls_last()])


def file_record_counts(df: DataFrame, dataset: str, path_col: str = "file_path") -> DataFrame:
    """Records loaded per source file: ``(dataset, file_path, records)``."""
    return df.groupBy(F.col(path_col).alias("file_path")).agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(dataset).alias("dataset"), "file_path", "records"
    )


def ingest_manifest(df: DataFrame, dataset: str) -> DataFrame:
    """Every file a file-based DataFrame read, with the records loaded from it.

    Files listed by the scan but yielding no record (empty files) appear with 0.
    The file list is the one Spark's driver already holds to plan the scan
    (``inputFiles``); the ``binaryFile`` source would list files in a scan but
    skips empty ones.  Record counts are a distributed aggregation.
    """
    spark = df.sparkSession
    files = spark.createDataFrame([(p,) for p in df.inputFiles()], "file_path string")
    counts = df.groupBy(F.col("_metadata.file_path").alias("file_path")).count()
    norm = F.regexp_replace(F.col("file_path"), "^file:///", "file:/")
    return (
        files.withColumn("file_path", norm)
        .join(counts.withColumn("file_path", norm), "file_path", "left")
        .select(F.lit(dataset).alias("dataset"), "file_path", F.coalesce("count", F.lit(0)).alias("records"))
    )


CORRUPT = "_corrupt_record"


def _with_malformed(rows_rejects, malformed):
    rows, rejects = rows_rejects
    bad = malformed.withColumn("bad_columns", F.lit(CORRUPT))
    return rows, rejects.unionByName(bad, allowMissingColumns=True)


def stage_json_auto(
    spark: SparkSession, path: str, spec: StructType, width: int | None = 256, epoch_millis: tuple[str, ...] = ()
):
    """Bulk-load JSON lines whose keys match the column names: ``(rows, rejects)``.

    Every field is first read as text under its exact (case-sensitive) name,
    so a quoted ``"7"`` and a bare ``7`` both survive, then conformed to
    ``spec``.  A line that is not valid JSON is a reject with ``bad_columns``
    set to ``_corrupt_record`` (the line is kept in that column).
    """
    from starforge.operators.conform import conform

    text_schema = StructType([StructField(f.name, StringType()) for f in spec.fields] + [StructField(CORRUPT, StringType())])
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(F.col("value").rlike(r"\S"))
    raw = lines.select(
        F.from_json("value", text_schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}).alias("r")
    ).select("r.*")
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rows_rejects = conform(good, spec, width=width, epoch_millis=epoch_millis)
    return _with_malformed(rows_rejects, raw.where(F.col(CORRUPT).isNotNull()))


def stage_json_paths(spark: SparkSession, path: str, json_paths: list[str], spec: StructType, width: int | None = 256):
    """Bulk-load JSON lines where the i-th JSONPath fills the i-th column: ``(rows, rejects)``.

    Lines are read as text and each path is evaluated in the JVM with
    ``get_json_object``; a missing path gives NULL, and a line that is not
    valid JSON is a reject (``_corrupt_record``).
    """
    from starforge.operators.conform import conform

    if len(json_paths) != len(spec.fields):
        raise ValueError(f"{len(json_paths)} JSON paths for {len(spec.fields)} columns")
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    valid = F.get_json_object("value", "$").isNotNull()
    raw = lines.where(valid).select(
        *[F.get_json_object("value", p).alias(f.name) for p, f in zip(json_paths, spec.fields)]
    )
    malformed = lines.where(~valid).select(F.col("value").alias(CORRUPT))
    return _with_malformed(conform(raw, spec, width=width), malformed)


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the table folders directly under ``root`` that hold Parquet files.

    The listing is a ``binaryFile`` scan that reads no file content; only the
    distinct first-level folder names (one per table) reach the driver.
    """
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(base)
        .select("path")
    )
    name = F.regexp_extract("path", r"^(?:.*?)" + re.escape(base.split(":", 1)[-1].lstrip("/")) + r"/([^/]+)/", 1)
    return sorted(r[0] for r in files.select(name.alias("t")).where(F.col("t") != "").distinct().collect())


def read_tables(spark: SparkSession, root: str, names: list[str] | None = None, schemas: dict | None = None) -> dict:
    """Open table folders under ``root`` (Parquet): the named ones, or every one found.

    Declared schemas are used where given (text partition values stay text).
    """
    out = {}
    for name in names if names is not None else list_tables(spark, root):
        reader = spark.read
        if schemas and name in schemas:
            reader = reader.schema(schemas[name])
        out[name] = reader.parquet(f"{root.rstrip('/')}/{name}")
    return out


def scan_run_prefix(
    spark: SparkSession,
    root: str,
    hour_iso: str,
    schema: StructType,
    template: str = "log_data/{Y}/{m}/{Y}-{m}-{d}-{H}",
    fmt: str = "json",
) -> DataFrame:
    """Read only the files of one run: ``<root>/<rendered prefix>*`` with a declared schema.

    The prefix is rendered from the run's UTC hour, so the listing itself is
    restricted (no scan of other hours); ``file_path`` comes from the scan's
    metadata.
    """
    fields = [f for f in schema.fields if f.name != "file_path"]
    glob = f"{root.rstrip('/')}/{run_prefix(hour_iso, template)}*"
    df = spark.read.schema(StructType(fields)).format(fmt).load(glob)
    return df.withColumn("file_path", F.col("_metadata.file_path"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of every text file under ``path``.

    Each file is read whole by one task (line numbers need the file's order),
    so this suits description files, not large logs.  Line ends other than
    ``\\n`` (a trailing carriage return) stay in ``line``.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), "value"
    )
    lines = files.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    last = F.max("pos").over(Window.partitionBy("file_name"))
    return (
        lines.withColumn("__last", last)
        .where(~((F.col("pos") == F.col("__last")) & (F.col("line") == "")))
        .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
    )


def read_delimited_as(spark: SparkSession, path: str, target: StructType, sep: str = ",") -> DataFrame:
    """Delimited text with a header, every field as text, renamed by position to ``target``.

    Source headers (``AverageTemperature``, ``Median Age``, ...) need not match
    the target names; target columns beyond the file's are NULL.
    """
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    if len(raw.columns) > len(target.fields):
        raise ValueError(f"{path} has {len(raw.columns)} columns, {len(target.fields)} are declared")
    names = [f.name for f in target.fields]
    cols = [F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(raw.columns, names)]
    cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields[len(raw.columns):]]
    return raw.select(*cols)


def first_json_record_per_file(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The first JSON record of every ``*.json`` file under ``root`` (any depth).

    Each file is read whole by one task and only its first line is parsed, so
    later records of a file are never decoded.  ``file_path`` names the file.
    """
    fields = [f for f in schema.fields if f.name not in ("file_path", "line_no")]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )
    first = F.substring_index(F.regexp_replace("value", "^\\s+", ""), "\n", 1)
    return files.select("file_path", F.from_json(first, ddl).alias("r")).where(F.col("r").isNotNull()).select(
        "file_path", "r.*"
    )
