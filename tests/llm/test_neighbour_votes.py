"""Quality votes on held-out texts and odd rows, all made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import neighbour_votes

SCHEMA = "doc_id long, text string, label int, score double"


def text_of(rng, good):
    words = ["".join(rng.choices("abcdeoé", k=rng.randint(2, 6))) for _ in range(40)]
    return " ".join(words) if good else " | ".join(w + "$$" for w in words)


def test_held_out_texts_get_their_label(spark):
    rng = random.Random(3)
    rows = [(i, text_of(rng, i % 4 > 0), 7, 7.0) for i in range(400)]
    odd = [(400, None), (401, ""), (402, "a"), (None, rows[1][1]), (1, rows[1][1]), (403, rows[0][1] * 500)]
    docs = spark.createDataFrame([*rows, *((i, t, 7, 7.0) for i, t in odd)], SCHEMA).repartition(3)
    labels = [(i, int(i % 4 > 0)) for i in range(300)] + [(300, None), (None, 1), (5000, 1), (1, 0)]
    voters = neighbour_votes.learn(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    got = neighbour_votes.score_texts(docs, voters).collect()
    assert len(got) == 406 and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    assert all((score[i] > 0.5) == (i % 4 > 0) for i in range(300, 400))
    assert score[403] < 0.5 < score[None] and score[400] == score[401] == pytest.approx(voters.labels.mean())


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    nothing = neighbour_votes.learn(docs, labels.limit(0))
    assert [r.score for r in neighbour_votes.score_texts(docs, nothing).collect()] == [0.5, 0.5]
    assert neighbour_votes.score_texts(docs.limit(0), neighbour_votes.learn(docs.limit(0), labels)).count() == 0


def test_votes_equal_a_plain_search_of_all_labelled_texts():
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((50, 6)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = rng.standard_normal((neighbour_votes.COLUMNS, 6)).astype(np.float32)
    labels = rng.integers(0, 2, 50).astype(float)
    voters = neighbour_votes.Voters(np.ones(neighbour_votes.COLUMNS, np.float32), directions, vectors, labels)
    counts = next(neighbour_votes.term_counts(pa.array(["one two two three", "one one one one"])))
    for row, score in zip(counts, voters.scores(counts, 5)):
        own = np.sqrt(row) @ directions
        similar = vectors @ own / np.linalg.norm(own)
        nearest = np.argsort(-similar)[:5]
        votes = np.maximum(similar[nearest], 0)
        assert score == pytest.approx((votes * labels[nearest]).sum() / votes.sum(), abs=1e-4)


def test_repeated_words_are_terms():
    counts = next(neighbour_votes.term_counts(pa.array(["a a a b", "x y x y x y", None])))
    # Columns in pairs for distances 1 to 4: equal to the word that far back, and to the one as far again.
    assert counts[:, neighbour_votes.SEQUENCE_COLUMNS :].tolist() == [
        [2, 1, 1, 0, 0, 0, 0, 0], [0, 0, 4, 2, 0, 0, 2, 0], [0] * 8,
    ]
