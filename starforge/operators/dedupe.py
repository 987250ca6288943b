"""First-row-per-key selection and key-based merges (insert-if-absent, upsert)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key under ``order`` (ties broken by the order given).

    Planned as ``row_number() = 1``, which Spark turns into a per-partition
    group limit before the shuffle, so a hot key is reduced to one row per map
    task before it moves.
    """
    rn = "__sf_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Rows of ``batch`` to append under ``ON CONFLICT DO NOTHING`` semantics.

    Stored rows win; among new rows the first per key (by ``order``) is taken.
    Returns only the new rows, so the caller can append them without rewriting
    the stored table.  Rows with a NULL key are never inserted.
    """
    keyed = batch
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    fresh = first_per_key(keyed, keys, order)
    if target is None:
        return fresh
    return fresh.join(target.select(*keys), list(keys), "left_anti")


def first_last_by_key(
    df: DataFrame,
    key: str,
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    first_order: str,
    last_order: str,
) -> DataFrame:
    """One row per key: ``first_cols`` from the row with the smallest ``first_order``,
    ``last_cols`` from the row with the largest ``last_order`` (a final NULL is kept).

    ``first_order`` and ``last_order`` name orderable (usually struct) columns and
    are carried into the output, so the result can be merged again with a later
    batch: the merge is associative and idempotent, which makes it safe for
    replayed micro-batches.  Aggregation is partial (map-side) per key, so a hot
    key is pre-reduced before the shuffle.
    """
    first = F.min_by(F.struct(*first_cols, F.col(first_order).alias("__o")), F.col(first_order))
    last = F.max_by(F.struct(*last_cols, F.col(last_order).alias("__o")), F.col(last_order))
    agg = df.groupBy(key).agg(first.alias("__first"), last.alias("__last"))
    return agg.select(
        key,
        *[F.col(f"__first.{c}").alias(c) for c in first_cols],
        *[F.col(f"__last.{c}").alias(c) for c in last_cols],
        F.col("__first.__o").alias(first_order),
        F.col("__last.__o").alias(last_order),
    )


def upsert_columns(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    keep_first: Sequence[str],
    take_last: Sequence[str],
    first_order: str,
    last_order: str,
) -> DataFrame:
    """``ON CONFLICT DO UPDATE``: ``take_last`` columns take the latest value, even NULL;
    ``keep_first`` columns keep the earliest.  Returns the whole merged table."""
    cols = [key, *keep_first, *take_last, first_order, last_order]
    merged = batch.select(*cols) if target is None else target.select(*cols).unionByName(batch.select(*cols))
    return first_last_by_key(merged, key, keep_first, take_last, first_order, last_order)
