"""Each corpus operator against a plain Python version, on small rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate, combinations_with_replacement

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import (
    byte_bpe,
    class_model,
    contamination,
    line_dedup,
    ngram_join,
    privacy,
    quality_rules,
    shards,
    toxicity,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, key string, n int"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdeoñé", k=rng.randint(2, 7))) for _ in range(400)]


@pytest.fixture(autouse=True)
def own_seed(request):
    """Each test draws the same texts, whichever others ran before it."""
    rng.seed(request.node.name)


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


BASE = [prose(60) for _ in range(6)]
SHARED_LINE = prose(30)
TEXTS = [
    *BASE,
    BASE[0],
    BASE[1].replace(" ", "\t").upper().lower(),
    BASE[2] + " " + prose(3),
    SHARED_LINE + "\n" + prose(40),
    prose(25) + "\n\n" + SHARED_LINE + "\n" + SHARED_LINE + " x",
    "one two three",
    "One  two\nthree",
    "",
    " \n\t",
    None,
    "x " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", "own", 1) for i, t in enumerate(TEXTS)]
    rows += [(None, BASE[3], None, None, None), (3, BASE[3], "own", "own", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def alike(x, y):
    return bool(x and y) and 100 * len(x & y) >= 75 * len(x | y)


def test_similar_groups_equal_all_pairs(docs, nothing):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    name = {k: rows[k][0] for k in range(len(rows))}
    for _ in rows:
        for i, (_, x) in enumerate(rows):
            for j, (_, y) in enumerate(rows):
                if alike(x, y):
                    ids = [v for v in (name[i], name[j]) if v is not None]
                    name[i] = name[j] = min(ids, default=None)
    assert got == {(d, len(s), name[k]) for k, (d, s) in enumerate(rows)}
    assert ngram_join.similar_groups(nothing).count() == 0
    assert ngram_join.one_per_group(docs).columns == docs.columns


def test_links_lead_through_texts_without_an_id(spark):
    words = prose(76).split(" ")
    chain = [(None if i == 1 else i, " ".join(words[8 * i : 8 * i + 60])) for i in range(3)]
    assert alike(shingles(chain[0][1]), shingles(chain[1][1])) and not alike(shingles(chain[0][1]), shingles(chain[2][1]))
    frame = spark.createDataFrame([*chain, (7, BASE[0]), (7, BASE[0]), (None, BASE[1]), (None, BASE[1])], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in ngram_join.similar_groups(frame).collect()}
    assert got == {(0, 0), (None, 0), (2, 0), (7, 7), (None, None)}
    left = Counter(tuple(r) for r in ngram_join.one_per_group(frame).collect())
    assert left == Counter([chain[0], (7, BASE[0]), (None, BASE[1])])


def test_texts_with_only_a_common_passage_are_no_pair(spark):
    # Made-up texts: all share one passage, and one repeats another but for its last word.
    passage = " ".join(f"common{k}" for k in range(20))
    texts = [passage + " " + " ".join(f"w{i}x{k}" for k in range(30)) for i in range(40)]
    texts.append(texts[7] + "new")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = ngram_join.token_sets(frame, ngram_join.frequent_tokens(frame.limit(0)))
    posts = sets.select("key", "n", "mark", F.col("key").alias("root"), F.posexplode("prefix").alias("place", "token"))
    assert ngram_join._pairs_between_groups(posts, 75).count() == 1
    got = {r.doc_id: r.component_id for r in ngram_join.similar_groups(frame).collect()}
    assert got == {i: i for i in range(40)} | {40: 7}


def test_groups_of_many_variants_equal_all_pairs(spark):
    # Made-up texts: variants of three texts, about as far from each other as linked texts can be.
    texts = []
    for i in range(90):
        words = BASE[i % 3].split(" ")
        for at in rng.sample(range(60), rng.randrange(4)):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    name = list(range(90))
    for i, x in enumerate(sets):
        for j in range(i):
            if name[i] != name[j] and alike(x, sets[j]):
                low, high = sorted((name[i], name[j]))
                name = [low if n == high else n for n in name]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_groups(frame).collect()}
    assert got == dict(enumerate(name)) and 3 < len(set(name)) < 90


def test_texts_of_a_large_group_can_be_split_among_tasks(docs):
    # Spark splits a large group in a join, but not when one side of the join is summed up in the same step.
    plan = ngram_join.similar_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan


def test_group_names_of_odd_rows(spark):
    # Made-up rows: repeated ids, rows without an id and rows without a text.
    alone, twice, unnamed = prose(60), prose(60), prose(60)
    rows = [(1, alone), (2, twice), (2, twice), (None, twice), (None, unnamed), (None, unnamed), (3, None), (3, ""), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in ngram_join.similar_groups(frame).collect())
    assert got == Counter([(1, 1), (2, 2), (2, 2), (None, 2), (None, None), (None, None), (3, 3), (3, 3), (None, None)])


def test_repeated_lines_go(docs, nothing):
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    seen, want = [], Counter()
    for r in rows:
        kept = []
        for line in (r.text or "").split("\n"):
            own = shingles(line)
            if not any(alike(own, s) for s in seen):
                kept.append(line)
            seen.append(own)
        want[r.doc_id, None if r.text is None else "\n".join(kept)] += 1
    assert Counter((r.doc_id, r.text) for r in line_dedup.without_repeated_lines(docs).collect()) == want
    assert line_dedup.without_repeated_lines(nothing).columns == docs.columns


def test_lines_at_equal_places_of_rows_without_a_place_of_their_own(spark):
    # Rows without an id, or with a repeated one, share a line at the same position.
    texts = [(None, "a b c d e f\nown one"), (None, "a b c d e f\nown two"), (5, "g h i j k l\nx"), (5, "g h i j k l\ny")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sum("a b c d e f" in r.text for r in got) == 1 and sum("g h i j k l" in r.text for r in got) == 1
    assert len(got) == 4 and all(r.text for r in got)


def test_lines_with_only_a_common_phrase_are_no_pair(spark):
    # Made-up lines: all share one phrase, and one repeats another but for its last word.
    lines = ["one common phrase of words " + " ".join(f"w{i}x{k}" for k in range(30)) for i in range(40)]
    lines.append(lines[7][:-2] + "new")
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    split = line_dedup.with_tokens(line_dedup.lines_of(docs, "doc_id"), [])
    halves = [F.expr(f"marks.m{i} ^ marks.m{i + 2}").alias(f"half_{i}") for i in range(2)]
    sets = split.select("*", F.size("tokens").alias("n"), F.struct("id", "line_no", "line").alias("at"), line_dedup._marks().alias("marks"))
    posts = sets.select("line", "n", "at", *halves, F.lit(0).alias("place"), F.explode("tokens").alias("token"))
    assert line_dedup._candidates(posts, posts).count() == 1
    left = line_dedup.without_repeated_lines(docs).where("text != ''").collect()
    assert {r.doc_id for r in left} == set(range(40))


def test_many_variants_of_one_line(spark):
    # Made-up lines: each differs from the next in one word at its start, so that the last is like its neighbours but not like the first.
    words = [f"w{k}" for k in range(160)]
    lines = [" ".join(words[i // 4 : i // 4 + 60] + [f"end{i}"]) for i in range(160)]
    lines += lines[:30] + [lines[0]] * 30
    rng.shuffle(lines)
    sets = [shingles(line) for line in lines]
    want = {i for i, own in enumerate(sets) if not any(alike(own, s) for s in sets[:i])}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    assert {r.doc_id for r in line_dedup.without_repeated_lines(docs).where("text != ''").collect()} == want


def test_contamination_allows_edits(spark, docs):
    item = prose(20)
    edited = item[:30] + "zz" + item[34:90] + item[91:]
    other = spark.createDataFrame([(100, "a b " + edited + " c"), (101, item[: len(item) // 2]), (102, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, ""), (9, None)], "item_id long, text string")
    found = contamination.contaminated(docs.select("doc_id", "text").union(other), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(100, 7)] and 0 < found[0].distance <= 5
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert contamination.without_contaminated(docs, benchmark).count() == docs.count()


@settings(max_examples=60, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=25))
def test_best_match_is_the_least_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        last, row = row, [i + 1]
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
    assert contamination.best_match(item, text)[0] == min(row)


def test_contaminated_rows_go_whatever_their_id(spark):
    rows = [(None, BASE[0]), (None, BASE[1]), (7, BASE[0]), (7, BASE[2])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(0, BASE[0])], "item_id long, text string")
    left = contamination.without_contaminated(frame, items).collect()
    assert {tuple(r) for r in left} == {(None, BASE[1]), (7, BASE[2])}


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered),
        )
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert got[0].kept


def test_class_model_beats_word_frequencies(spark):
    halves = VOCABULARY[:200], VOCABULARY[200:]
    texts = [(i, " ".join(rng.choices(halves[i % 2], k=80))) for i in range(300)] + [(300, None), (None, "new")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    got = class_model.score_texts(frame, frame.where("doc_id < 250")).collect()
    held = [r for r in got if r.doc_id and 250 <= r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.n_tokens for r in held} == {81} and {r.train_tokens for r in got} == {250 * 81}
    assert class_model.score_texts(frame, frame.limit(0)).count() == len(texts)


def test_rarer_words_get_classes_by_their_neighbours(spark, monkeypatch):
    # Words of two groups alternate. All end alike, and most are too rare for a kind of their own.
    groups = [[f"{a}{i}end" for i in range(600)] for a in "xy"]
    texts = [(i, " ".join(rng.choice(groups[k % 2]) for k in range(100))) for i in range(300)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    score = class_model.score_texts(frame, frame).agg({"score": "sum", "base_score": "sum"}).first()
    # Knowing the group of each next word is worth one bit for nearly every word.
    assert score["sum(score)"] - score["sum(base_score)"] > 0.9 * 300 * 100 * 0.301
    monkeypatch.setattr(class_model, "HELD_WORDS", 50)
    joined = class_model.score_texts(frame, frame).agg({"score": "sum"}).first()[0]
    assert joined == pytest.approx(score["sum(score)"])


def test_shards_are_even_and_keep_copies_together(spark, docs):
    rows = [(i, prose(rng.randint(1, 60))) for i in range(400)] + [(i, "copy " * 400) for i in range(400, 420)]
    got = shards.into_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    by = {s: [r for r in got if r.shard == s] for s in range(5)}
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by.values())
    assert len({r.shard for r in got if r.doc_id >= 400}) == 1
    sizes = sorted(sum(r.size for r in own) for own in by.values())
    assert sizes[-1] >= 20 * 2008 and sizes[3] - sizes[0] < 1500
    assert shards.into_shards(docs, 3).count() == docs.count() and shards.into_shards(docs.limit(0), 3).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9), st.integers(1, 5))
def test_the_least_capacity_is_the_least_of_all_cuts(sizes, n):
    ends = list(accumulate(sizes))
    ways = combinations_with_replacement([0, *ends], n - 1)
    best = min(max(b - a for a, b in zip((0, *cuts), (*cuts, ends[-1]))) for cuts in ways)
    assert shards.least_capacity(ends, n) == best


def test_larger_groups_have_shards_of_their_own(spark):
    # Shares of 1,000 bytes: two groups exceed them, the second only once the first is gone.
    sizes = [2500, 900, *[50] * 32]
    rows = [(i, f"{i:02}" + "x" * (size - 10)) for i, size in enumerate(sizes)]
    got = shards.into_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    total = Counter()
    for r in got:
        total[r.shard] += r.size
    assert sorted(total.values())[-2:] == [900, 2500] and max(sorted(total.values())[:3]) <= 550
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got))) for s in total)


# Made-up addresses and numbers.
PERSONAL = "mail a.b@c.example.org or @x@y.z_q@r.st, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, +1 (689) 555-4072, " + "9" * 5000


def test_personal_spans(spark):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert privacy.emails(PERSONAL) == [m.span() for m in email.finditer(PERSONAL)]
    found = privacy.find_personal(PERSONAL)
    assert [PERSONAL[a:b] for k, a, b in found if k != "email"] == ["10.0.0.25", "4111 1111 1111 1111", "+1 (689) 555-4072"]
    # "Quillon" stands beside one address only, in several passages.
    rows = [(i, f"{prose(8)} Quillon wrote to q@mail.example.org about {prose(8)}") for i in range(6)]
    rows += [(i, prose(30)) for i in range(6, 900)] + [(900, None)]
    got = privacy.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    text = dict(rows)
    terms = {text[r.doc_id][t.start : t.end] for r in got.collect() for t in r.terms}
    assert got.count() == len(rows) and "Quillon" in terms


def test_a_word_far_from_a_value_held_once_is_revealing(spark):
    # Made-up names and addresses. "Zebulon" is in one text only, the other words also in texts without the address.
    alone = f"Zebulon Marisol {prose(40)} wrote from z@mail.example.org, Zebulon"
    rows = [(0, alone), (1, alone), (None, alone)] + [(i, f"Marisol wrote from {prose(30)}") for i in range(2, 300)]
    got = privacy.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = [[alone[t.start : t.end] for t in r.terms] for r in got if r.terms]
    assert len(got) == len(rows) and found == [["Zebulon", "Zebulon"]] * 3


def test_byte_bpe_equals_tiktoken(spark, docs):
    bpe = byte_bpe.byte_bpe(byte_bpe.read_ranks())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for r in byte_bpe.digest_round_trip(docs, byte_bpe.read_ranks()).collect():
        text = BASE[3] if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.n_tokens == len(known.encode_ordinary(text))
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    odd = "日本 <|endoftext|>  a‍é"
    ids = bpe.encode([odd])[0]
    starts, ends = bpe.spans(odd, ids)
    assert ids.tolist() == known.encode_ordinary(odd) and ends[-1] == len(odd) and (starts < ends).all()
    encoded = byte_bpe.encode(docs, byte_bpe.read_ranks())
    texts = encoded.select("doc_id", byte_bpe.decoder(byte_bpe.read_ranks())("token_ids").alias("text")).collect()
    assert {(r.doc_id, r.text) for r in texts} == {(r.doc_id, r.text or "") for r in docs.collect()}


def test_addresses(spark):
    rules = {"org/": "allow", "bad.org/x": "block"}
    urls = ["http://A.bad.org/x1?q", "https://bad.org/y", "http://free-bets.net/", "http://alphabets.net/free", "casino.net", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_addresses(pages, rules).collect()}
    assert got[0] == ("a.bad.org", "/x1", "bad.org/x", "block") and got[1][2:] == ("org/", "allow")
    assert [got[i][3] for i in (2, 3, 4, 5)] == ["block", "allow", "block", "allow"] and got[5][:2] == ("", "")


def test_toxicity_generalises(spark):
    # "grulk" and "snarf" are made-up insults.
    rows = [(i, f"{prose(9)} {rng.choice(['grulker', 'snarfing'])} {prose(9)}" if i % 5 == 0 else prose(20)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    model = toxicity.learn(frame, labels)
    got = {r.doc_id: r.s for r in frame.select("doc_id", toxicity.scores(model)("text").alias("s")).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400)) and got[400] < 0.5
    stem = next(iter(model.stems))
    assert model.clause(["not", stem]) < model.clause([stem]) < model.clause(["you", stem])
    assert toxicity.learn(frame, labels.limit(0)) == toxicity.NOTHING_LEARNED


def test_pipeline_runs_on_odd_rows(spark, tmp_dir, docs):
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(0, BASE[4])], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, tmp_dir).collect()}
    assert {0, 2, 5} <= left and not left & {4}
    # Text 6 repeats text 0 and loses all its words; text 13 had none.
    assert 6 not in left and 13 in left
