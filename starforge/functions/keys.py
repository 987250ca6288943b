"""Key generation: hashed keys, dense serial keys and sparse unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import default_parallelism, shared_dir

_PARTITION_BITS = 33
_ROW_MASK = (1 << _PARTITION_BITS) - 1


def hash_key(session: Column, start_time: Column) -> Column:
    """Lower-case hex MD5 of the session id text followed by the whole-second time.

    ``concat`` (not ``concat_ws``) keeps the key NULL when either part is NULL.
    """
    return F.md5(F.concat(session.cast("string"), F.date_format(start_time, "yyyy-MM-dd HH:mm:ss")))


def unique_key(df: DataFrame, name: str) -> DataFrame:
    """Add a unique, sparse BIGINT key; cheap, no shuffle, values depend on partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def dense_key(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add a dense key ``start, start+1, ...`` in no particular order, without a shuffle.

    Rows are numbered inside their current partitions and shifted by the row
    counts of the partitions before them (a table with one row per partition).
    The numbered rows are checkpointed first so the counts and the rows come
    from the same materialization.
    """
    shared_dir(df.sparkSession)
    local_id = "__sf_local_id"
    part_col = "__sf_part"
    numbered = (
        df.withColumn(local_id, F.monotonically_increasing_id())
        .withColumn(part_col, F.shiftright(F.col(local_id), _PARTITION_BITS))
        .checkpoint(eager=True)
    )
    return _add_offsets(numbered, name, start, local_id, part_col)


def _add_offsets(numbered: DataFrame, name: str, start: int, local_id: str, part_col: str) -> DataFrame:
    counts = numbered.groupBy(part_col).count()
    offsets = counts.select(
        part_col,
        (F.sum("count").over(Window.orderBy(part_col)) - F.col("count")).alias("__sf_offset"),
    )
    out = numbered.join(F.broadcast(offsets), part_col).withColumn(
        name,
        F.col("__sf_offset") + F.col(local_id).bitwiseAND(F.lit(_ROW_MASK)) + F.lit(start),
    )
    return out.drop(local_id, part_col, "__sf_offset")


def sequence_key(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a dense serial key ``start, start+1, ...`` following ``order``.

    No single-partition window: rows are range-partitioned on the full order,
    sorted within each partition and numbered locally; a tiny table of
    per-partition counts (one row per partition, so its size is bounded by the
    partition count) supplies the offsets.  The numbered rows are checkpointed
    first so that a recomputed partition cannot renumber rows.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or default_parallelism(spark)
    local_id = "__sf_local_id"
    part_col = "__sf_part"
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(local_id, F.monotonically_increasing_id())
        .withColumn(part_col, F.shiftright(F.col(local_id), _PARTITION_BITS))
        .checkpoint(eager=True)
    )
    return _add_offsets(numbered, name, start, local_id, part_col)
