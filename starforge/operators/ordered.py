"""Previous-row lookups over a total order, without one task per key.

A window ``lag(...) OVER (PARTITION BY key ORDER BY ...)`` sends every row of
a key to one task; a key holding a large share of the data then becomes one
huge task.  Here rows are range-partitioned on ``(key, order)`` instead, so a
hot key is split across several balanced partitions.  Inside each partition
the previous row is a plain ``lag``; the first row of a partition takes the
last row of the nearest non-empty partition before it, from a summary with
one row per partition (bounded by the partition count, broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import default_parallelism, shared_dir


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value on the previous row of
    the same key under ``order``, plus ``has_prev`` (False on a key's first row).

    The partitioned rows are checkpointed so that the partition summary and
    the rows it patches come from the same materialization.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or default_parallelism(spark)
    sort = [*keys, *order]
    part = "__sf_part"
    ranged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(part, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    row = F.struct(*[F.col(k) for k in keys], *[F.col(v) for v in values])
    w = Window.partitionBy(part).orderBy(*sort)
    local = ranged.withColumn("__prev", F.lag(row).over(w))

    last = ranged.groupBy(part).agg(F.max_by(row, F.struct(*sort)).alias("__last"))
    carry = last.select(part, F.lag("__last").over(Window.orderBy(part)).alias("__carry"))
    joined = local.join(F.broadcast(carry), part, "left")

    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & prev[k].eqNullSafe(F.col(k))
    has_prev = prev.isNotNull() & same_key
    out = joined.withColumn("has_prev", has_prev)
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("has_prev"), prev[v]))
    return out.drop(part, "__prev", "__carry")
