"""Policies for missing values: drop rows, or fill a value from the row's other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from starforge.operators.quality import missing_values

FILLED = "filled_columns"


def is_missing(df: DataFrame, column: str) -> Column:
    """True for NULL, NaN and empty or white-space-only text; never NULL."""
    kind, c = df.schema[column].dataType, F.col(f"`{column}`")
    if isinstance(kind, StringType):
        return c.isNull() | ~c.rlike(r"\S")
    return c.isNull() | F.isnan(c) if isinstance(kind, (DoubleType, FloatType)) else c.isNull()


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Rows in which none of the columns is missing."""
    for column in columns:
        df = df.where(~is_missing(df, column))
    return df


def fill(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Replace values where ``values`` gives another one, and name the columns this changed in ``filled_columns``.

    All expressions see the row as it was; NULL leaves a value alone. The order of the fills makes no
    difference.
    """
    kinds = {c: df.schema[c].dataType for c in values}
    new = {c: F.coalesce(value.cast(kinds[c]), F.col(f"`{c}`")) for c, value in values.items()}
    changed = [F.when(~new[c].eqNullSafe(F.col(f"`{c}`")), F.lit(c)) for c in values]
    named = F.array_compact(F.array(*changed)) if values else F.array().cast("array<string>")
    columns = [new[c].alias(c) if c in new else F.col(f"`{c}`") for c in df.columns]
    return df.select(*columns, named.alias(FILLED))


def missing_part(df: DataFrame, first: str, second: str, total: str) -> dict[str, Column]:
    """Fills for a total and its two parts, held as numbers or digits: one missing value follows from the others."""
    value = {
        c: F.when(~is_missing(df, c), F.regexp_replace(F.col(c).cast("string"), r"^\s+|\s+$", "").try_cast("long"))
        for c in (first, second, total)
    }
    known = {first: value[total] - value[second], second: value[total] - value[first], total: value[first] + value[second]}
    return {c: F.when(is_missing(df, c), sum_or_rest) for c, sum_or_rest in known.items()}


def fill_report(cleaned: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, rows, filled, missing)`` for each column of a table that :func:`fill` gave."""
    filled = cleaned.select(F.explode(FILLED).alias("column_name")).groupBy("column_name").agg(F.count("*").alias("filled"))
    found = missing_values(cleaned.drop(FILLED), table)
    return found.join(F.broadcast(filled), "column_name", "left").select(
        "table_name", "column_name", "rows", F.coalesce("filled", F.lit(0)).alias("filled"),
        (F.col("nulls") + F.col("blanks") + F.col("nans")).alias("missing"),
    )
