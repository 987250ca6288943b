"""Data-quality checks and profiling.

Every check yields rows ``(table_name, check_name, column_name, observed,
passed)`` so reports can be stored, unioned and compared.  Each table is
scanned once per report: all its checks are fused into one aggregation.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from starforge.functions.cleaning import is_blank
from starforge.specs import schema

log = logging.getLogger(__name__)

CHECK_SCHEMA = schema(
    "table_name STRING, check_name STRING, column_name STRING, observed BIGINT, passed BOOLEAN"
)


class DataQualityError(ValueError):
    """Raised after a report was produced when at least one check failed."""

    def __init__(self, failures: list, report: list):
        self.failures = failures
        self.report = report
        names = ", ".join(f"{r.get('table_name')}.{r.get('check_name', 'checks')}" for r in failures)
        super().__init__(f"data quality checks failed: {names}")


def _check_row(table: str, check: str, column: str | None, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("long").alias("observed"),
        passed.alias("passed"),
    )


def _explode_checks(agg: DataFrame, rows: list[Column]) -> DataFrame:
    return agg.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def key_checks(df: DataFrame, table: str, key: str) -> DataFrame:
    """not_empty, not_null and unique_key checks of one table in one pass.

    ``unique_key`` observes rows minus distinct non-NULL keys minus NULL-key
    rows, i.e. the number of surplus rows that repeat a key.
    """
    per_key = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    agg = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).alias("nulls"),
        F.count("__k").alias("keys"),
    )
    dup = F.col("rows") - F.col("keys") - F.col("nulls")
    return _explode_checks(
        agg,
        [
            _check_row(table, "not_empty", None, F.col("rows"), F.col("rows") > 0),
            _check_row(table, "not_null", key, F.col("nulls"), F.col("nulls") == 0),
            _check_row(table, "unique_key", key, dup, dup == 0),
        ],
    )


def row_checks(df: DataFrame, table: str, surrogate: Sequence[str] = ()) -> DataFrame:
    """not_empty and unique_rows checks of one table in one pass.

    Rows are compared on every column except the generated ``surrogate`` keys,
    with NULLs comparing equal (grouping semantics).
    """
    cols = [c for c in df.columns if c not in set(surrogate)]
    agg = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    dup = F.col("rows") - F.col("distinct_rows")
    return _explode_checks(
        agg,
        [
            _check_row(table, "not_empty", None, F.col("rows"), F.col("rows") > 0),
            _check_row(table, "unique_rows", None, dup, dup == 0),
        ],
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, matched by name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_gate(report: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Evaluate a check report, log it, and raise if any check failed.

    The report has one row per table and check, so collecting it is bounded by
    the number of checks, not by the data.  Returns the evaluated report.
    """
    rows = report.collect()
    for r in rows:
        log.info("check %s.%s(%s): observed=%s passed=%s", *r)
    failures = [r.asDict() for r in rows if not r["passed"]]
    if failures and raise_on_failure:
        raise DataQualityError(failures, [r.asDict() for r in rows])
    return report.sparkSession.createDataFrame(rows, report.schema)


def foreign_key_orphans(fact: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """Count fact rows whose non-NULL ``column`` has no ``key`` in ``dim`` (NULLs pass).

    The fact is reduced to its distinct values with their counts before the
    join, so the shuffle carries one row per value, not per fact row.
    """
    values = fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).count()
    keys = dim.select(F.col(key).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    return values.join(keys, "__v", "left_anti").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("orphans"))


STATISTICS = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns.

    One row per statistic, one column per input column, all DOUBLE.  With
    ``exact`` the quartiles interpolate linearly between closest ranks
    (``percentile``); otherwise ``percentile_approx`` keeps bounded memory per
    task for very large inputs, with rank error at most ``1/accuracy``.  NaN is
    treated as missing.
    """
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c)).cast("double")
        q = (
            F.percentile(v, [0.25, 0.5, 0.75])
            if exact
            else F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>")
        )
        aggs += [
            F.count(v).cast("double").alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            q.alias(f"{c}__q"),
            F.max(v).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = []
    for stat in STATISTICS:
        vals = []
        for c in cols:
            if stat in ("25%", "50%", "75%"):
                vals.append(F.col(f"{c}__q")[["25%", "50%", "75%"].index(stat)].alias(c))
            else:
                vals.append(F.col(f"{c}__{stat}").alias(c))
        rows.append(F.struct(F.lit(stat).alias("statistic"), *vals))
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def missing_values(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, blank strings and NaN doubles, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"{f.name}__blanks"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__blanks"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"{f.name}__nans"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__nans"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"`{f.name}__nulls`").cast("long").alias("nulls"),
            F.col(f"`{f.name}__blanks`").cast("long").alias("blanks"),
            F.col(f"`{f.name}__nans`").cast("long").alias("nans"),
        )
        for f in df.schema.fields
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def null_checks(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One ``not_null`` check per named column, all in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _explode_checks(
        agg, [_check_row(table, "not_null", c, F.col(c), F.col(c) == 0) for c in columns]
    )


def schema_checks(df: DataFrame, table: str, spec) -> DataFrame:
    """Compare a table's columns with its declared spec: one ``schema`` row per spec column.

    ``observed`` is 0 when the column exists with the declared type, 1 when
    its type differs and 2 when it is missing.  Needs no data scan.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for f in spec.fields:
        code = 0 if have.get(f.name) == f.dataType else (2 if f.name not in have else 1)
        rows.append((table, "schema", f.name, code, code == 0))
    return df.sparkSession.createDataFrame(rows, CHECK_SCHEMA)


def paired_null_checks(tables: dict[str, DataFrame], names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """not_empty and not_null checks for paired lists: ``names[i]`` is checked on ``columns[i]``.

    Raises ``ValueError`` before any work when the lists differ in length.
    """
    if len(names) != len(columns):
        raise ValueError(f"{len(names)} tables but {len(columns)} columns")
    parts = []
    for name, col in zip(names, columns):
        df = tables[name]
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(col).isNull()).alias("nulls"))
        parts.append(
            _explode_checks(
                agg,
                [
                    _check_row(name, "not_empty", None, F.col("rows"), F.col("rows") > 0),
                    _check_row(name, "not_null", col, F.col("nulls"), F.col("nulls") == 0),
                ],
            )
        )
    return union_all(parts)
