"""Recurring refresh of the arrivals lake: seven tables that only ever grow.

Each input is a stream of files. A run takes all files that no run has loaded and appends, for every
table, the distinct source rows that are not stored yet; each counts for the earliest period it occurs in. Stored
rows carry a digest of their source columns, so that one write adds the rows and the record of them. A load
has a folder of its own, named after the stream's checkpoint and batch: when a stopped batch runs again,
it overwrites that folder and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleaning import double_to_int, text_to_date, text_to_int
from starforge.models import arrivals as A
from starforge.operators.quality import union_all
from starforge.session import find_files
from starforge.specs import ARRIVALS, DEMOGRAPHICS, TEMPERATURES
from starforge.streaming.incremental import file_stream, run_available

SOURCE_DIGEST, PERIOD = "_source", "_period"


class LakeTable(NamedTuple):
    """How a table comes from its raw rows: the columns that tell rows apart, and their model."""

    name: str
    source: list[str]
    build: Callable[..., DataFrame]
    key: str | None


class LakeInput(NamedTuple):
    """An input stream, the period (year * 100 + month, or year) of its rows, and the tables it feeds."""

    name: str
    schema: object
    period: Column
    accepted: Column
    tables: list[LakeTable]


def lake_inputs() -> list[LakeInput]:
    """The lake's three inputs with their tables."""
    day = text_to_date(F.col("dt"))
    return [
        LakeInput(
            "arrivals", ARRIVALS, double_to_int(F.col("i94yr")) * 100 + double_to_int(F.col("i94mon")), F.lit(True),
            [
                LakeTable("f_immi", A.FACT_SOURCE, A.fact_columns, "case_id"),
                LakeTable("dim_immi_person", A.PERSON_SOURCE, A.person_columns, "immi_person_id"),
                LakeTable("dim_immi_flight", A.FLIGHT_SOURCE, A.flight_columns, "immi_flight_id"),
            ],
        ),
        LakeInput(
            "temperatures", TEMPERATURES, F.year(day) * 100 + F.month(day), F.col("country") == A.US,
            [LakeTable("dim_temp", A.TEMPERATURE_SOURCE, A.temperature_columns, None)],
        ),
        LakeInput(
            "demographics", DEMOGRAPHICS, text_to_int(F.col("survey_year")), F.lit(True),
            [
                LakeTable("dim_demo_pop", A.POPULATION_SOURCE, A.population_columns, "demo_pop_id"),
                LakeTable("dim_demo_race", A.RACE_SOURCE, A.race_columns, "demo_race_id"),
                LakeTable("dim_demo_stats", A.CITY_STATS_SOURCE, A.city_stats_columns, "demo_stats_id"),
            ],
        ),
    ]


def source_digest(columns: list[str]) -> Column:
    """A digest that is equal exactly for rows equal in ``columns``, NULLs included."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def _finished_loads(spark: SparkSession, path: str, skip: str = "") -> list[str]:
    folders = [mark.rsplit("/", 1)[0] for mark, _ in find_files(spark, f"{path}/load=*/_SUCCESS")]
    return [f for f in folders if not f.endswith(f"/load={skip}")]


def read_lake_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """All rows that the refreshes have appended to a table so far."""
    loads = _finished_loads(spark, f"{out}/{name}")
    if not loads:
        raise ValueError(f"no table {name} under {out}")
    return spark.read.parquet(*loads).drop(SOURCE_DIGEST, PERIOD)


def append_new_rows(batch: DataFrame, table: LakeTable, period: Column, out: str, load: str) -> DataFrame:
    """Append the batch's rows that no other load has stored; gives ``(table_name, period, rows_added)``.

    Running the same load again replaces what it wrote before.
    """
    spark = batch.sparkSession
    rows = batch.withColumn(PERIOD, period)
    # NULL periods come last: the least struct is that of the first period.
    first = F.min(F.struct(F.col(PERIOD).isNull(), F.col(PERIOD)))[PERIOD]
    fresh = rows.groupBy(*table.source).agg(first.alias(PERIOD)).withColumn(SOURCE_DIGEST, source_digest(table.source))
    stored, highest = _finished_loads(spark, f"{out}/{table.name}", load), None
    if stored:
        old = spark.read.parquet(*stored)
        fresh = fresh.join(old.select(SOURCE_DIGEST), SOURCE_DIGEST, "left_anti")
        if table.key:
            highest = old.agg(F.max(table.key)).first()[0]
    built = table.build(fresh, keep=(SOURCE_DIGEST, PERIOD))
    if table.key:
        start = 0 if highest is None else highest + 1
        built = built.select((F.monotonically_increasing_id() + start).alias(table.key), *built.columns)
    path = f"{out}/{table.name}/load={load}"
    built.write.mode("overwrite").parquet(path)
    added = spark.read.parquet(path).groupBy(F.col(PERIOD).alias("period")).agg(F.count("*").alias("n"))
    found = rows.select(F.col(PERIOD).alias("period"), F.lit(0).alias("n")).distinct()
    counts = found.unionByName(added).groupBy("period").agg(F.sum("n").alias("rows_added"))
    return counts.select(F.lit(table.name).alias("table_name"), F.col("period").cast("int"), "rows_added")


def refresh_arrivals_lake(
    spark: SparkSession, paths: dict[str, str], out: str, checkpoint: str, fmt: str = "parquet"
) -> DataFrame:
    """Load the files under ``paths`` (``arrivals``, ``temperatures``, ``demographics``) that are new to the lake ``out``.

    Nothing stored is rewritten. Returns one row per table and period in the loaded files, also where
    ``rows_added`` is 0, and none without new files. A period that can't be told is NULL. After a stop, the next
    run with the same ``checkpoint`` folder finishes what was begun; it loses and doubles nothing.
    """
    reports: list[str] = []
    for source in lake_inputs():

        def append_batch(batch: DataFrame, batch_id: int, source=source) -> None:
            own = batch.sparkSession
            load = f"{own.read.json(f'{checkpoint}/{source.name}/metadata').first()['id']}-{batch_id}"
            rows = batch.where(source.accepted)
            counts = [append_new_rows(rows, table, source.period, out, load) for table in source.tables]
            report = f"{out}/_loads/{source.name}/load={load}"
            union_all(counts).write.mode("overwrite").parquet(report)
            reports.append(report)

        stream = file_stream(spark, paths[source.name], source.schema, fmt)
        run_available(stream.writeStream.foreachBatch(append_batch), f"{checkpoint}/{source.name}")
    columns = "table_name string, period int, rows_added bigint"
    return spark.read.schema(columns).parquet(*reports) if reports else spark.createDataFrame([], columns)
