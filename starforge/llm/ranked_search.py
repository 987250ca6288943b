"""Ranked search of documents by the words of a query, over an index of compressed quadtrees.

The index cuts the corpus into blocks of documents. A block is a grid with a row for each term and a
column for each document; a cell holds the term's impact on the document's score. The grid is stored as a K2-treap: a
quadtree without its empty quarters, in which every node knows the largest impact below it. A query
follows the paths of all its terms' rows at once, down from the whole block to ever shorter ranges
of documents. The sum of the terms' largest impacts bounds the score within a range, so ranges are opened best
first, and those that can't reach the best documents found so far are never opened.

Scores are whole numbers: a term's weight falls with the number of documents that have it, and its
impact grows with its occurrences and falls with the document's length against the mean.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.words import Words, word_hashes
from starforge.session import shared_dir

#: A block is closed once it has this many cells or documents.
BLOCK_CELLS = 1 << 18
BLOCK_DOCUMENTS = 1 << 13
#: Queries are searched together until they have this many terms; further ones take another pass.
QUERY_TERMS = 200_000
#: Document ranges of one level that are opened at a time.
RANGES = 64

INDEX = "documents long, doc_ids array<long>, terms binary, holders binary, height int, nodes long, quarters binary, drops binary"
FOUND = "query long, item_id long, doc_id long, score long"

_codes = np.arange(256)
_IS_TERM = np.isin(_codes, [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_TERM_BYTES = np.where(_IS_TERM, _codes, 32).astype(np.uint8)
_BITS = np.array([b.bit_count() for b in range(16)], np.int64)
_NO_ID = np.iinfo(np.int64).max
_PACKING = pa.Codec("zstd")


def term_hashes(texts: pa.Array) -> Iterator[Words]:
    """Hashes of each text's terms: runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    spaced = pa.py_buffer(_TERM_BYTES[data])
    return word_hashes(pa.LargeStringArray.from_buffers(len(texts), texts.buffers()[1], spaced, offset=texts.offset))


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """The number of documents with a term, and the number of all their terms, repeats included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for batch in batches:
            for words in term_hashes(batch["text"]):
                documents += np.count_nonzero(np.diff(words.bounds))
                terms += len(words.hashes)
        yield pa.RecordBatch.from_pydict({"documents": [int(documents)], "terms": [terms]})

    found = docs.select("text").mapInArrow(run, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


class Treap(NamedTuple):
    """Nodes from the root down, level by level: which quarters each has, its first child, its largest impact.

    The last node stands for all empty quarters.
    """

    height: int
    quarters: np.ndarray
    children: np.ndarray
    maxima: np.ndarray


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero between all bits of numbers below 2^32."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x.astype(np.int64)


def compress(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """The treap of distinct cells, packed.

    Gives its height, the number of nodes, each node's quarters, and how far its maximum is below its parent's.
    """
    height = max(1, int(max(rows.max(), columns.max())).bit_length())
    cells = _spread(rows) << 1 | _spread(columns)
    order = np.argsort(cells)
    cells, top = cells[order], impacts[order].astype(np.int32)
    quarters, maxima = [np.zeros(len(cells), np.uint8)], [top]
    for _ in range(height):
        parents = cells >> 2
        starts = np.concatenate(([0], np.flatnonzero(np.diff(parents)) + 1))
        quarters.append(np.bitwise_or.reduceat((1 << (cells & 3)).astype(np.uint8), starts))
        top = np.maximum.reduceat(top, starts)
        maxima.append(top)
        cells = parents[starts]
    every, tops = np.concatenate(quarters[::-1]), np.concatenate(maxima[::-1])
    drops = tops.copy()
    drops[1:] = np.repeat(tops, _BITS[every]) - tops[1:]
    return height, len(every), *(_PACKING.compress(a.tobytes(), asbytes=True) for a in (every, drops))


def restore(height: int, nodes: int, quarters: bytes, drops: bytes) -> Treap:
    """The inverse of :func:`compress`, with an empty node added."""
    own = np.frombuffer(_PACKING.decompress(quarters, nodes), np.uint8)
    tops = np.frombuffer(_PACKING.decompress(drops, 4 * nodes), np.int32).copy()
    counts = _BITS[own]
    children = np.concatenate(([0], np.cumsum(counts))) + 1
    start, end = 0, 1
    for _ in range(height):
        below = slice(children[start], children[end])
        tops[below] = np.repeat(tops[start:end], counts[start:end]) - tops[below]
        start, end = below.start, below.stop
    return Treap(height, np.append(own, np.uint8(0)), children, np.append(tops, np.int32(0)))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For runs of documents: ids, lengths, and each distinct cell's term, document number and occurrences."""
    for batch in batches:
        ids = batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        for words in term_hashes(batch["text"]):
            lengths = np.diff(words.bounds)
            of = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((words.hashes, of))
            terms, of = words.hashes[order], of[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (of[1:] != of[:-1])
            starts = np.flatnonzero(new)
            times = np.diff(starts, append=len(terms))
            yield ids[words.first : words.first + len(lengths)], lengths, terms[starts], of[starts], times


def build_index(docs: DataFrame, path: str) -> None:
    """Write the index of all documents (columns ``doc_id``, ``text``) as a Parquet table to the new folder ``path``.

    Impacts depend on the mean length over the corpus, so new documents need a new index. Documents
    without terms are in no block.
    """
    n_documents, n_terms = corpus_size(docs)

    def block(parts: list[tuple]) -> pa.RecordBatch:
        firsts = np.cumsum([0, *(len(p[0]) for p in parts)])
        ids, lengths, terms, times = (np.concatenate([p[i] for p in parts]) for i in (0, 1, 2, 4))
        of = np.concatenate([p[3] + first for p, first in zip(parts, firsts)])
        names, rows, holders = np.unique(terms, return_inverse=True, return_counts=True)
        # Common terms side by side share their upper nodes.
        order = np.argsort(-holders, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        size = 10 + np.array([90 * int(n) * n_documents // n_terms for n in lengths], np.int64)
        treap = compress(place[rows], of, 1_000_000_000 * times // (1000 * times + 8 * size[of]))
        values = [n_documents, ids, names[order].tobytes(), holders[order].astype(np.int64).tobytes(), *treap]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        columns = ["documents", "doc_ids", "terms", "holders", "height", "nodes", "quarters", "drops"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, cells, documents = [], 0, 0
        for part in _cells(batches):
            if not len(part[2]):
                continue
            parts.append(part)
            cells, documents = cells + len(part[2]), documents + len(part[0])
            if cells >= BLOCK_CELLS or documents >= BLOCK_DOCUMENTS:
                yield block(parts)
                parts, cells, documents = [], 0, 0
        if parts:
            yield block(parts)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts.mapInArrow(run, INDEX).write.option("compression", "zstd").parquet(path)


class Best:
    """The best documents of one query so far: highest score first, equal ones by id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores = self.ids = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def search_block(treap: Treap, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` the block's documents that are among them for the terms in ``rows``."""
    nowhere, turn = len(treap.quarters) - 1, 0
    waiting = [(-math.inf, turn, 0, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64))]
    while waiting:
        bound, _, level, ranges, nodes = heapq.heappop(waiting)
        if -bound < best.least:
            return
        have, first = treap.quarters[nodes], treap.children[nodes]
        upper = (rows >> (treap.height - 1 - level) & 1) * 2
        halves = []
        for half in (0, 1):
            quarter = upper + half
            before = _BITS[have & ((1 << quarter) - 1)]
            halves.append(np.where(have >> quarter & 1, first + before, nowhere))
        nodes, ranges = np.concatenate(halves), np.concatenate((2 * ranges, 2 * ranges + 1))
        bounds = treap.maxima[nodes].astype(np.int64) @ weights
        kept = np.flatnonzero(bounds >= best.least)
        if level + 1 == treap.height:
            best.add(bounds[kept], ids[ranges[kept]])
            continue
        kept = kept[np.argsort(-bounds[kept], kind="stable")]
        for at in range(0, len(kept), RANGES):
            own, turn = kept[at : at + RANGES], turn + 1
            heapq.heappush(waiting, (-int(bounds[own[0]]), turn, level + 1, ranges[own], nodes[own]))


class Queries(NamedTuple):
    """Numbered queries with their ids and the distinct terms of each, as places in ``terms`` (sorted)."""

    first: int
    ids: list[int | None]
    terms: np.ndarray
    places: list[np.ndarray]


def _read_queries(items: DataFrame) -> Iterator[Queries]:
    """The queries in groups of bounded size; only one group is on the driver at a time."""

    def group(first: int, ids: list, own: list[np.ndarray]) -> Queries:
        terms = np.unique(np.concatenate(own))
        return Queries(first, ids, terms, [np.searchsorted(terms, t) for t in own])

    first, ids, own, size = 0, [], [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        found = [np.unique(words.hashes) for words in term_hashes(pa.array([row["text"]], pa.string()))][0]
        ids.append(row["item_id"])
        own.append(found)
        size += len(found) + 1
        if size >= QUERY_TERMS:
            yield group(first, ids, own)
            first, ids, own, size = first + len(ids), [], [], 0
    if ids:
        yield group(first, ids, own)


def _rows_of(terms: np.ndarray, block: dict) -> np.ndarray:
    """The block's row of each term, or -1."""
    names = np.frombuffer(block["terms"], np.uint64)
    order = np.argsort(names)
    at = np.minimum(np.searchsorted(names, terms, sorter=order), len(names) - 1)
    return np.where(names[order[at]] == terms, order[at], -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].as_py() for name in batch.schema.names if name != "doc_ids"} | (
                {"doc_ids": batch["doc_ids"][i].values.to_numpy(zero_copy_only=False)} if "doc_ids" in batch.schema.names else {}
            )


def term_weights(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The weight of each term; a term of few documents has a high one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents = np.zeros(len(terms), np.int64), 0
        for block in _blocks(batches):
            rows, documents = _rows_of(terms, block), block["documents"]
            having += np.where(rows >= 0, np.frombuffer(block["holders"], np.int64)[rows], 0)
        held = np.flatnonzero(having)
        columns = {"term": held, "having": having[held], "documents": np.full(len(held), documents, np.int64)}
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

    counted = index.select("documents", "terms", "holders").mapInArrow(run, "term long, having long, documents long")
    weights = np.zeros(len(terms), np.int64)
    for r in counted.groupBy("term").agg(F.sum("having").alias("having"), F.max("documents").alias("n")).collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * r["n"] + 2) / (2 * r["having"] + 1)))
    return weights


def _search(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast((queries, term_weights(index, queries.terms)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [Best(k) for _ in queries.ids]
        for block in _blocks(batches):
            treap = restore(block["height"], block["nodes"], block["quarters"], block["drops"])
            rows = _rows_of(queries.terms, block)
            for own, places in zip(best, queries.places):
                places = places[(rows[places] >= 0) & (weights[places] > 0)]
                if len(places):
                    search_block(treap, rows[places], weights[places], block["doc_ids"], own)
        each = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids = np.concatenate([b.ids for b in best])
        columns = [
            pa.array(each + queries.first),
            pa.array(queries.ids, pa.int64()).take(pa.array(each)),
            pa.array(ids, mask=ids == _NO_ID),
            pa.array(np.concatenate([b.scores for b in best])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    return index.drop("holders").mapInArrow(run, FOUND)


def search(spark: SparkSession, path: str, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of the index at ``path`` for each row of ``items`` (columns ``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores rank by id, a missing id last.
    Only scores above 0 count, so a query without terms, or with none that the index knows, finds nothing.
    Repeated rows are documents and queries of their own.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shared_dir(spark)
    index = spark.read.schema(INDEX).parquet(path)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = [
        _search(index, queries, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).checkpoint()
        for queries in _read_queries(items)
    ]
    columns = ["item_id", "rank", "doc_id", "score"]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found).select(*columns)
