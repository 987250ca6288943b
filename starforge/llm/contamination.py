"""Find benchmark items inside documents, allowing for edits.

An item of ``m`` characters may differ by up to ``k = floor(error_rate * m)`` edits (inserted,
deleted or replaced characters). Cut into ``k + 1`` pieces, at least one piece must then stand
unchanged in the document. One automaton looks for the pieces of all items at once; around each
hit, Myers' bit-parallel algorithm gives the smallest edit distance of ever larger parts of the
item and at last of the whole item.

Upper and lower case count as equal, and so do all runs of white space.

* NULL or empty texts and items match nothing.
* Repeated document rows repeat their matches; items with equal text all match.
* Items are searched in blocks of bounded size, so a growing benchmark adds passes, not memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.rows import numbered

ERROR_RATE = 0.08
#: Characters of items that one pass over the documents searches for.
BLOCK_CHARS = 4_000_000

MATCHES = "doc_id long, item_id long, distance int, passage string"


def plain(text: str | None) -> str:
    """Lower-cased text with single blanks between words."""
    return " ".join((text or "").lower().split())


def cuts(item: str, error_rate: float) -> list[int]:
    """Where an item is cut to give one piece more than it may have edits."""
    n = int(error_rate * len(item)) + 1
    return [len(item) * i // n for i in range(n + 1)]


@lru_cache(maxsize=65_536)
def _positions(item: str) -> dict[str, int]:
    """For each character, a bit for every place in ``item`` that has it."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    return where


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where that part ends."""
    m, where = len(item), _positions(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text):
        eq = where.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        raised, lowered = down | ~(diagonal | up) & full, up & diagonal
        if raised & top:
            distance += 1
        elif lowered & top:
            distance -= 1
            if distance < best:
                best, end = distance, j + 1
        raised, lowered = raised << 1 & full, lowered << 1 & full
        up, down = lowered | ~(diagonal | raised) & full, raised & diagonal
    return best, end


def _halves(n: int, piece: int) -> list[tuple[int, int]]:
    """The ever larger runs of pieces around ``piece`` that halving all ``n`` pieces gives, whole item last."""
    runs, lo, hi = [], 0, n
    while hi - lo > 1:
        runs.append((lo, hi))
        middle = (lo + hi) // 2
        lo, hi = (lo, middle) if piece < middle else (middle, hi)
    return runs[::-1]


def match_at(item: str, at: list[int], piece: int, start: int, text: str) -> tuple[int, str] | None:
    """Distance and passage of the item whose ``piece`` stands unchanged at ``start`` of ``text``, if within budget.

    A run of ``r`` pieces has a budget of ``r - 1`` edits. If the item is within its budget, so is
    one half of it, and one half of that, down to an unchanged piece; chance hits fail early.
    """
    best, end, a = 0, start + at[piece + 1] - at[piece], start
    for lo, hi in _halves(len(at) - 1, piece):
        budget = hi - lo - 1
        a = max(0, start - (at[piece] - at[lo]) - budget)
        best, end = best_match(item[at[lo] : at[hi]], text[a : start + at[hi] - at[piece] + budget])
        if best > budget:
            return None
    if len(at) == 2:
        return 0, text[a:end]
    _, size = best_match(item[::-1], text[a : a + end][::-1])
    return best, text[a + end - size : a + end]


def find_items(text: str, items: list[tuple[int, str, list[int]]], automaton: ahocorasick.Automaton):
    """Yield (item id, distance, passage) for the first place of each item that ``text`` holds."""
    found: set[int] = set()
    for last, uses in automaton.iter(text):
        for k, piece in uses:
            if k in found:
                continue
            item_id, item, at = items[k]
            start = last + 1 - (at[piece + 1] - at[piece])
            if text.startswith(item, start - at[piece]) and start >= at[piece]:
                match = 0, item
            else:
                match = match_at(item, at, piece, start, text)
            if match:
                found.add(k)
                yield item_id, *match


def piece_automaton(items: list[tuple[int, str, list[int]]]) -> ahocorasick.Automaton:
    """One automaton for the pieces of all items; each piece leads to the items that use it."""
    uses: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for k, (_, item, at) in enumerate(items):
        for piece in range(len(at) - 1):
            uses[item[at[piece] : at[piece + 1]]].append((k, piece))
    automaton = ahocorasick.Automaton()
    for text, own in uses.items():
        automaton.add_word(text, own)
    automaton.make_automaton()
    return automaton


def _search(docs: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = [(i, text, cuts(text, error_rate)) for i, text in items]
        automaton = piece_automaton(cut)
        for batch in batches:
            rows = [
                (doc, *found)
                for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                for found in find_items(plain(text.as_py()), cut, automaton)
            ]
            names = ["doc_id", "item_id", "distance", "passage"]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names)

    return docs.mapInArrow(search, MATCHES)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row for each document and benchmark item found in it: ``distance`` and the ``passage``."""
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if item := plain(row["text"]):
            if size + len(item) > block_chars and blocks[-1]:
                blocks.append([])
                size = 0
            blocks[-1].append((row["item_id"], item))
            size += len(item)
    found = [_search(texts, items, error_rate) for items in blocks if items]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], MATCHES)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item; missing and repeated ids do no harm."""
    rows, row = numbered(docs)
    found = contaminated(rows.select(F.col(row).alias("doc_id"), "text"), benchmark, error_rate)
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)
