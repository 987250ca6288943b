"""Score texts by the labels of their nearest neighbours in a latent-semantic space.

A text's terms are its three-byte sequences, hashed into columns, and its words that repeat one of
the few words before them, once or twice at the same distance. Terms are weighted by how few of all documents have them. The singular vectors of the
labelled texts' weighted counts span the latent space. Every document is compared there with every
labelled text, block by block, and the most similar ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import word_hashes

#: At most this many labelled documents are learned from; any more are left out by hash of their id.
SAMPLE = 8000
NEIGHBOURS = 15
DIMENSIONS = 64
SEQUENCE_COLUMNS = 2048
#: A word equal to the one this many words before it is a term, and one equal to the next such word too another.
REPEATED_AFTER = (1, 2, 3, 4)
COLUMNS = SEQUENCE_COLUMNS + 2 * len(REPEATED_AFTER)
#: Rows of the blocks that are counted and compared at once.
BLOCK = 256


def _sequences(data: np.ndarray) -> np.ndarray:
    """The column of each three-byte sequence."""
    a, b, c = (data[i : len(data) - 2 + i].astype(np.uint32) for i in range(3))
    mixed = ((a << 16 | b << 8 | c) + np.uint32(1)) * np.uint32(2_654_435_761)
    return mixed >> np.uint32(32 - SEQUENCE_COLUMNS.bit_length() + 1)


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each text has each term, in order, for up to ``BLOCK`` texts at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for run in word_hashes(texts):
        for at in range(0, len(run.bounds) - 1, BLOCK):
            bounds = run.bounds[at : at + BLOCK + 1]
            own = texts.slice(run.first + at, len(bounds) - 1)
            counts = np.zeros((len(own), COLUMNS), np.float32)
            for row, text in zip(counts, own):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) > 2:
                    row[:SEQUENCE_COLUMNS] = np.bincount(_sequences(data), minlength=SEQUENCE_COLUMNS)
            words = run.hashes[bounds[0] : bounds[-1]]
            text_of = np.repeat(np.arange(len(own)), np.diff(bounds))
            for column, gap in zip(range(SEQUENCE_COLUMNS, COLUMNS, 2), REPEATED_AFTER):
                same = (words[gap:] == words[:-gap]) & (text_of[gap:] == text_of[:-gap])
                counts[:, column] = np.bincount(text_of[gap:][same], minlength=len(own))
                again = same[gap:] & same[:-gap]
                counts[:, column + 1] = np.bincount(text_of[2 * gap :][again], minlength=len(own))
            yield counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class Voters(NamedTuple):
    """Term weights, the latent space's directions, and the labelled texts in it with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts' votes; without terms, among all labelled texts."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        latent = _unit(_unit(np.sqrt(counts) * self.weights) @ self.directions)
        similar = latent @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(similar, len(self.labels) - k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(float) + 1e-9
        found = (votes * self.labels[nearest]).sum(1) / votes.sum(1)
        return np.where(counts.any(axis=1), np.clip(found, 0, 1), self.labels.mean())


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each term over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(COLUMNS + 1, np.int64)
        for batch in batches:
            for counts in term_counts(batch["text"]):
                having[:-1] += np.count_nonzero(counts, axis=0)
                having[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array([having.tobytes()], pa.binary())], ["having"])

    parts = docs.select("text").mapInArrow(run, "having binary").collect()
    having = sum((np.frombuffer(r["having"], np.int64) for r in parts), np.zeros(COLUMNS + 1, np.int64))
    return np.log((having[-1] + 1) / (having[:-1] + 0.5)).astype(np.float32)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters:
    """Place labelled documents (``labels``: ``doc_id``, ``label`` 0 or 1) in the latent space of their terms.

    Labels without an id or value are left out; an id with several has the largest.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for counts in term_counts(batch["text"]):
                roots = [row.tobytes() for row in np.sqrt(counts).astype(np.float16)]
                columns = [batch["doc_id"], batch["label"]]
                own = [c.slice(at, len(roots)) for c in columns]
                yield pa.RecordBatch.from_arrays([*own, pa.array(roots, pa.binary())], ["doc_id", "label", "roots"])
                at += len(roots)

    known = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    rows = known.mapInArrow(run, "doc_id long, label int, roots binary").toArrow().sort_by("doc_id")
    weights = term_weights(docs)
    if not len(rows):
        return Voters(weights, np.zeros((COLUMNS, 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(0))
    roots = np.frombuffer(b"".join(rows["roots"].to_pylist()), np.float16).reshape(-1, COLUMNS)
    terms = _unit(roots.astype(np.float32) * weights)
    directions = np.linalg.eigh(terms.T @ terms)[1][:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return Voters(weights, directions, _unit(terms @ directions), rows["label"].to_numpy().astype(float))


def score_texts(docs: DataFrame, voters: Voters, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every document, also of NULL, empty and very long texts.

    Texts without terms get the mean label, and every text gets 0.5 when nothing was learned.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(counts, neighbours) for counts in term_counts(batch["text"])]
            scores = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
