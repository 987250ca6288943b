"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Groups of equal texts are put in the order of a hash and cut into contiguous shards. The smallest
capacity that every shard can keep to is found by binary search; a greedy walk over the ordered
group sizes tells whether a capacity is enough. The walk needs exact sizes only near the cuts:
sizes are first summed over 65,536 ranges of the hash, and only ranges that may hold a cut are
split further, so the driver sees a bounded summary at any input size.

* A NULL text weighs as much as an empty one and shares its group.
* Rows are never dropped or merged; repeated ids keep their own slots.
* An empty table gives no rows. With fewer groups than shards, some shards stay empty.
* A group larger than a fair share has a shard to itself, after those of the others, which share the rest evenly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.keys import sequence_key

ROW_OVERHEAD = 8
FIRST_BITS, MORE_BITS = 16, 8


class Range(NamedTuple):
    """Groups whose hash begins with the same ``bits`` bits: their first hash, total size, and if there is just one."""

    start: int
    size: int
    single: bool
    bits: int


def walk(ends: list[int], capacity: int, shards: int, singles: list[bool] | None = None) -> list[int]:
    """Where greedy shards of ``capacity`` end, as bytes from the start; ``ends`` are the ranges' ends.

    Without ``singles`` shards end at range ends. With it they may end anywhere inside a range of
    several groups, which bounds from below what exact group sizes could give.
    """
    stops, at = [], 0
    for _ in range(shards):
        reach = at + capacity
        k = bisect_right(ends, reach)
        whole = ends[k - 1] if k else 0
        at = reach if singles and k < len(ends) and not singles[k] else max(whole, at)
        stops.append(min(at, ends[-1]))
    return stops


def least_capacity(ends: list[int], shards: int, singles: list[bool] | None = None) -> int:
    """Smallest capacity with which ``shards`` greedy shards hold everything."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if walk(ends, middle, shards, singles)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def oversized(sizes: list[int], total: int, shards: int) -> int:
    """How many of the largest groups (``sizes``, falling) exceed a fair share of what they leave to the others."""
    for n, size in enumerate(sizes[: shards - 1]):
        if size * (shards - n) <= total:
            return n
        total -= size
    return min(len(sizes), shards - 1)


def even_cuts(ends: list[int], capacity: int, shards: int, share: float) -> list[int]:
    """Range ends to cut at: each shard as near to ``share`` as ``capacity`` and the shards after it allow."""
    least = [ends[-1]]
    for _ in range(shards - 1):  # from the back: the earliest end that leaves a feasible rest
        least.append(ends[bisect_left(ends, least[-1] - capacity)] if least[-1] > capacity else 0)
    cuts, at = [], 0
    for earliest in reversed(least):
        k = bisect_left(ends, at + share)
        near = [e for e in ends[max(0, k - 1) : k + 1] if at < e <= at + capacity] or [at]
        best = min(near, key=lambda e: abs(e - at - share))
        at = max(best, earliest)
        cuts.append(at)
    return cuts


def _ranges(groups: DataFrame, bits: int) -> list[Range]:
    """Sizes summed over ranges of the hash's first ``bits`` bits."""
    rows = (
        groups.groupBy(F.shiftright("grp", 64 - bits).alias("part"))
        .agg(F.sum("size").alias("size"), F.min("grp").alias("first"), F.max("grp").alias("last"))
        .collect()
    )
    return [Range(r["first"], r["size"], r["first"] == r["last"], bits) for r in rows]


def plan_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First hash of every shard after the first, so that the largest shard is as small as can be."""
    ranges = sorted(_ranges(groups, FIRST_BITS))
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        singles = [r.single for r in ranges]
        high, low = least_capacity(ends, shards), least_capacity(ends, shards, singles)
        if low == high:
            break
        split = set()
        for a, b in zip(walk(ends, low, shards), walk(ends, high, shards, singles)):
            split.update(k for k in range(bisect_right(ends, a), min(bisect_left(ends, b) + 1, len(ends))) if not singles[k])
        if not split:
            break
        for bits in {ranges[k].bits for k in split}:
            parts = [ranges[k].start >> (64 - bits) for k in split if ranges[k].bits == bits]
            inside = groups.where(F.shiftright("grp", 64 - bits).isin(parts))
            ranges += _ranges(inside, min(64, bits + MORE_BITS))
        ranges = sorted(r for k, r in enumerate(ranges) if k not in split)
    if not ranges:
        return []
    ends = list(accumulate(r.size for r in ranges))
    cuts = even_cuts(ends, least_capacity(ends, shards), shards, ends[-1] / shards)
    after = [bisect_right(ends, c) for c in cuts[: shards - 1]]
    return [ranges[k].start for k in after if k < len(ranges)]


def into_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and gapless ``slot`` (both from 0) of every row."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("grp"),
    )
    groups = rows.groupBy("grp").agg(F.sum("size").alias("size"))
    largest = groups.orderBy(F.desc("size"), "grp").limit(shards).collect()
    total = rows.agg(F.sum("size")).first()[0] or 0
    alone = [r["grp"] for r in largest[: oversized([r["size"] for r in largest], total, shards)]]
    shared = shards - len(alone)
    own_shard = F.coalesce(*(F.when(F.col("grp") == g, F.lit(shared + i)) for i, g in enumerate(alone)), F.lit(0))
    rows = sequence_key(rows.withColumn("own_shard", own_shard), ["own_shard", "grp", "doc_id"], "row", start=0).checkpoint()
    cuts = plan_cuts(rows.where("own_shard = 0").select("grp", "size"), shared)
    shard = sum((F.when(F.col("grp") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    placed = rows.withColumn("shard", F.when(F.col("own_shard") > 0, F.col("own_shard")).otherwise(shard).cast("int"))
    firsts = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("row").alias("first")).collect()}
    first = F.coalesce(*(F.when(F.col("shard") == s, F.lit(n)) for s, n in firsts.items()), F.lit(0))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("row") - first).cast("long").alias("slot"))
