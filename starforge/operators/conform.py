"""Conforming loosely typed rows to a declared table spec.

``conform`` casts every column to its declared type with the ``try_`` forms
and reports, per row, the columns whose non-blank value did not convert.  It
is the common step behind bulk staging from text (JSON read as strings, CSV)
into typed tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructType

from starforge.functions.calendar import from_epoch_millis
from starforge.functions.cleaning import blanks_to_null, strip_ws, truncate_utf8


def _convert(c: Column, source_is_text: bool, target, truncate_decimals: bool) -> Column:
    if isinstance(target, StringType):
        return c.cast("string")
    if source_is_text:
        c = blanks_to_null(c)
        if isinstance(target, IntegralType):
            return F.when(strip_ws(c).rlike(r"^[+-]?[0-9]+$"), strip_ws(c).try_cast(target))
        c = strip_ws(c)
    if isinstance(target, DecimalType) and truncate_decimals:
        exact, scale = c.try_cast(DecimalType(38, max(18, target.scale))), F.lit(target.scale)
        cut = F.when(exact < 0, F.ceil(exact, scale)).otherwise(F.floor(exact, scale)).try_cast(target)
        if source_is_text:
            # Plain digits are cut as text, since a number of 38 digits leaves no room for a fraction.
            kept = F.regexp_extract(c, rf"^([+-]?[0-9]+(\.[0-9]{{0,{target.scale}}})?)[0-9]*$", 1)
            return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"), kept.try_cast(target)).otherwise(cut)
        # Beyond 20 digits a double has no fraction.
        return F.coalesce(cut, c.try_cast(target))
    return c.try_cast(target)


def conform(
    df: DataFrame,
    spec: StructType,
    truncate_decimals: bool = True,
    blank_to_null: bool = True,
    width: int | None = None,
    epoch_millis: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to ``spec`` (columns matched by name): ``(rows, rejects)``.

    A value is a reject when it is non-NULL and non-blank but converts to NULL.
    ``rows`` holds the rows without rejects, in ``spec`` order; ``rejects``
    holds the failing rows as given plus ``bad_columns`` (comma-joined names in
    spec order).  Text targets may be blank-to-NULL'd and cut to ``width``
    UTF-8 bytes; decimals are cut to their
    scale when ``truncate_decimals`` (the bulk loader's rule) instead of rounded.
    Columns named in ``epoch_millis`` hold epoch milliseconds and become
    UTC timestamps (``TIMESTAMP_NTZ``, milliseconds kept).
    """
    types = dict(df.dtypes)
    converted, fails = [], []
    for f in spec.fields:
        src = F.col(f"`{f.name}`")
        text = types.get(f.name) == "string"
        if f.name in epoch_millis:
            millis = F.when(strip_ws(src.cast("string")).rlike(r"^[+-]?[0-9]+$"), strip_ws(src.cast("string")).try_cast("long"))
            value = from_epoch_millis(millis).cast(f.dataType)
        else:
            value = _convert(src, text, f.dataType, truncate_decimals)
        if isinstance(f.dataType, StringType):
            if blank_to_null:
                value = blanks_to_null(value)
            if width:
                value = truncate_utf8(value, width)
        present = src.isNotNull() & (src.cast("string").rlike(r"\S") if text else F.lit(True))
        fails.append(F.when(present & value.isNull(), F.lit(f.name)))
        converted.append(value.alias(f.name))
    tagged = df.withColumn("__bad", F.concat_ws(",", *fails))
    rows = tagged.where(F.col("__bad") == "").select(*converted)
    rejects = tagged.where(F.col("__bad") != "").withColumnRenamed("__bad", "bad_columns")
    return rows, rejects


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the first ``len(names)`` columns by position; the rest keep their names."""
    if len(names) > len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names, *df.columns[len(names) :])
