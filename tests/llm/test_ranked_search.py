"""Ranked search against a plain Python version of the same score, on small rows made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    """Score every document for every item."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    found = {}
    for item, text in items:
        scores = []
        for i, c in counted:
            size = 10 + 90 * sum(c.values()) * n // total
            parts = (
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                for t in set(terms(text))
                if t in c
            )
            scores.append((-sum(parts), math.inf if i is None else i))
        found[item] = sorted(s for s in scores if s[0] < 0)[:k]
    return found


@pytest.mark.parametrize("block", [7, 1 << 13])
def test_search_equals_scoring_every_document(spark, tmp_dir, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 40)
    rng = random.Random(11)
    words = ["".join(rng.choices("abcXYZé9", k=rng.randint(1, 5))) for _ in range(150)]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    docs = [*enumerate(texts), (200, texts[3]), (201, texts[3]), (3, texts[3]), (None, texts[3])]
    docs += [(202, None), (203, ""), (204, " .\x7f-"), (205, "日本 " * 9), (206, "long " * 50_000 + words[0])]
    items = [(i, " ".join(rng.choices(words, k=9))) for i in range(20)]
    items += [(20, texts[3]), (21, None), (22, "?"), (23, "unheard"), (24, "日本 long")]
    schema = "text string, extra int, rank int, score int"
    frame = spark.createDataFrame([(i, t, 1, 1, 1) for i, t in docs], f"doc_id long, {schema}").repartition(3)
    ranked_search.build_index(frame, f"{tmp_dir}/index")
    asked = spark.createDataFrame([(i, t, 1, 1, 1) for i, t in items], f"item_id long, {schema}")
    got = defaultdict(list)
    for r in sorted(ranked_search.search(spark, f"{tmp_dir}/index", asked, 5).collect(), key=lambda r: (r.item_id, r.rank)):
        got[r.item_id].append((-r.score, math.inf if r.doc_id is None else r.doc_id))
        assert r.rank == len(got[r.item_id])
    assert dict(got) == {i: found for i, found in ranked(docs, items, 5).items() if found}


def test_empty_tables_find_nothing(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for name, own, asked in (("a", docs.limit(0), items), ("b", docs, items.limit(0))):
        ranked_search.build_index(own, f"{tmp_dir}/{name}")
        assert ranked_search.search(spark, f"{tmp_dir}/{name}", asked).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.tuples(st.integers(0, 40), st.integers(0, 9)), st.integers(1, 10**6), min_size=1))
def test_treap_keeps_every_cell(cells):
    rows, columns = (np.array([c[i] for c in cells], np.int64) for i in (0, 1))
    treap = ranked_search.restore(*ranked_search.compress(rows, columns, np.array(list(cells.values()))))
    assert treap.maxima[0] == max(cells.values())
    for row in {r for r, _ in cells}:
        best = ranked_search.Best(20)
        ranked_search.search_block(treap, np.array([row]), np.array([1]), np.arange(64), best)
        assert dict(zip(best.ids.tolist(), best.scores.tolist())) == {c: v for (r, c), v in cells.items() if r == row}
