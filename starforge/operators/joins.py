"""Join helpers: bounded broadcasts and code decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A code table is a list of codes of a few characters; far below this.
MAX_BROADCAST_CODES = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_CODES) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_CODES) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Above the bound the plain DataFrame is returned and Spark plans a shuffle
    join (or AQE converts it at run time from measured sizes).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def left_join_sparse(df: DataFrame, other: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join on ``key`` where many rows of ``df`` have none.

    Spark sends all rows without a key to one task.  Here they are dealt by
    ``spread_by`` instead, a column of ``df`` with many values.
    """
    dealt = "__sf_dealt"
    own = F.xxhash64(key)
    left = df.withColumn(dealt, F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(own))
    return left.join(other.withColumn(dealt, own), [key, dealt], "left").drop(dealt)


def decode(
    df: DataFrame,
    value: Column,
    codes: DataFrame,
    out: str,
    fallback_code: str | None = None,
    size_checked: bool = False,
) -> DataFrame:
    """Add label column ``out`` for ``value`` from a two-column (code, label) table.

    Matching is exact.  With ``fallback_code``, a non-NULL value that is not
    listed takes the label of that code (the catch-all entry of a list).
    ``size_checked`` says the caller already bounded ``codes`` (for example by
    checking a table it was filtered from), so no extra counting job runs.
    """
    code_col, label_col = codes.columns[:2]
    tag = f"__sf_{out}"
    pairs = codes.select(F.col(code_col).alias(f"{tag}_code"), F.col(label_col).alias(f"{tag}_label"))
    lookup = F.broadcast(pairs) if size_checked else broadcast_bounded(pairs)
    joined = df.join(lookup, value == F.col(f"{tag}_code"), "left").drop(f"{tag}_code")
    if fallback_code is None:
        return joined.withColumnRenamed(f"{tag}_label", out)
    # Second equi-join on the catch-all code, only for listed-but-missing values.
    fb = lookup.select(F.col(f"{tag}_code").alias(f"{tag}_fb_code"), F.col(f"{tag}_label").alias(f"{tag}_fb"))
    miss_key = F.when(F.col(f"{tag}_label").isNull() & value.isNotNull(), F.lit(fallback_code))
    joined = joined.join(fb, miss_key == F.col(f"{tag}_fb_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col(f"{tag}_label"), F.col(f"{tag}_fb"))).drop(
        f"{tag}_label", f"{tag}_fb", f"{tag}_fb_code"
    )
