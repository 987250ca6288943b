"""Exact self-join of documents on the Jaccard similarity of their word n-grams, as linked groups.

Two sets with similarity ``t`` must share a token among the first ``n - ceil(t * n) + 1`` of each,
in whatever global order the tokens are put. The first order puts frequent tokens last, and a join
on its prefixes gives candidates. Their marks, 512 bits for each set, must be close, and they must
agree under two more, independent orders, whose prefixes bound the overlap from above. Only pairs
that pass all this have their sets compared.

Equal sets count as one. Within the sharers of a token, all are first compared with one of them,
which differs from token to token; what that links needs no further pairs, so groups of copies never
expand into all their pairs. Afterwards only pairs between different groups remain. Each of them is
examined, and marks are compared where they meet, so that texts with only a common passage never
become a pair.

* A NULL or empty text has no tokens, similarity to nothing, and a group of its own.
* A text shorter than ``n`` words has one token, its whole word sequence.
* Rows without an id are grouped like others, but give no group its name.
* Repeated ids are separate rows; each is compared by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.components import components
from starforge.llm.rows import has_unique_ids, numbered
from starforge.llm.words import Ngrams, mix, ngram_hashes, word_hashes
from starforge.operators.joins import broadcast_bounded
from starforge.session import releasing_shuffles, run_dir, stored

N_WORDS, PERCENT = 5, 75
#: Tokens put last in the first order: the most frequent ones, at most so many.
MAX_FREQUENT = 262_144
#: A task reports a token as frequent when it sees it so often among so many.
MIN_SEEN, GATHER = 3, 4_000_000
FREQUENT = 1 << 62
#: A mark has so many 64-bit numbers.
MARK = 8

_U = np.uint64


def _tokens(ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct tokens (62-bit numbers, ascending) and the number of the text they are in."""
    tokens = ngrams.hashes >> _U(2)
    owner = np.repeat(np.arange(len(ngrams.bounds) - 1), np.diff(ngrams.bounds))
    order = _by_owner(tokens, owner)
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new], owner[new]


def _by_owner(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Order by owner, then key."""
    order = np.argsort(keys)
    small = owner[order].astype(np.uint16 if len(owner) == 0 or owner[-1] < 65_536 else np.int64)
    return order[np.argsort(small, kind="stable")]


def _prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    return n - -(-percent * n // 100) + 1


def _prefix(keys: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first tokens of every text in the order of ``keys`` (sorted by owner and key), and their bounds."""
    lengths = np.where(sizes > 0, _prefix_length(sizes, percent), 0)
    place = np.arange(len(keys)) - np.repeat(sizes.cumsum() - sizes, sizes)
    return keys[place < lengths[owner]], np.concatenate(([0], lengths.cumsum())).astype(np.int32)


def _set_keys(tokens: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each text's set; equal sets have equal numbers."""
    sums = np.concatenate(([_U(0)], mix(tokens).cumsum(dtype=np.uint64)))
    ends = sizes.cumsum()
    return mix(sums[ends] - sums[ends - sizes]).view(np.int64)


def _marks(tokens: np.ndarray, owner: np.ndarray, n_texts: int) -> pa.ListArray:
    """The mark of each text's set: every token flips one bit, so marks differ in no more bits than sets in tokens."""
    marks = np.zeros(n_texts * MARK, np.uint64)
    np.bitwise_xor.at(marks, owner * MARK + (tokens >> _U(6)).astype(np.int64) % MARK, _U(1) << (tokens & _U(63)))
    return pa.ListArray.from_arrays(np.arange(n_texts + 1, dtype=np.int32) * MARK, marks.view(np.int64))


def frequent_tokens(texts: DataFrame, n_words: int = N_WORDS) -> np.ndarray:
    """The most frequent tokens of the corpus, sorted."""

    def often(blocks: list[np.ndarray]) -> pa.RecordBatch:
        tokens, n = np.unique(np.concatenate(blocks), return_counts=True)
        seen = n >= MIN_SEEN
        return pa.RecordBatch.from_arrays([pa.array(tokens[seen].view(np.int64)), pa.array(n[seen])], ["token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = [], 0
        for batch in batches:
            for words in word_hashes(batch["text"]):
                blocks.append(ngram_hashes(words, n_words).hashes >> _U(2))
                size += len(blocks[-1])
                if size > GATHER:
                    yield often(blocks)
                    blocks, size = [], 0
        if blocks:
            yield often(blocks)

    counts = texts.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).select("token").toArrow()["token"]
    return np.sort(top.to_numpy().view(_U))


def token_sets(docs: DataFrame, frequent: np.ndarray, percent: int = PERCENT, n_words: int = N_WORDS) -> DataFrame:
    """``doc_id``, ``key`` of the token set (NULL if empty), its size ``n``, its ``prefix`` in the first order and its ``mark``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        maybe = np.zeros(1 << 20, bool)
        maybe[last & _U(0xFFFFF)] = True
        for batch in batches:
            for words in word_hashes(batch["text"]):
                ngrams = ngram_hashes(words, n_words)
                tokens, owner = _tokens(ngrams)
                sizes = np.bincount(owner, minlength=len(ngrams.bounds) - 1)
                check = np.flatnonzero(maybe[tokens & _U(0xFFFFF)])
                at = np.minimum(np.searchsorted(last, tokens[check]), max(0, len(last) - 1))
                keys = tokens.copy()
                if len(last):
                    keys[check[last[at] == tokens[check]]] |= _U(FREQUENT)
                order = np.argsort((owner * 2 + (keys >> _U(62)).astype(np.int64)), kind="stable")
                prefix, bounds = _prefix(keys[order], owner, sizes, percent)
                columns = [
                    batch["doc_id"].slice(words.first, len(sizes)),
                    pa.array(_set_keys(tokens, owner, sizes), mask=sizes == 0),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(bounds, prefix.view(np.int64)),
                    _marks(tokens, owner, len(sizes)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n", "prefix", "mark"])

    schema = "doc_id long, key long, n long, prefix array<long>, mark array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _least_overlap(percent: int) -> Column:
    """Tokens that sets of sizes ``n`` and ``other_n`` must share at the least: t / (1 + t) of both sizes."""
    return F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))


def _turned(key: str) -> Column:
    """``key`` with its top bits flipped by the token: eight orders of the keys, and from the result the key again."""
    return F.col(key).bitwiseXOR(F.shiftleft("token", 61))


def shared_tokens(sets: DataFrame) -> DataFrame:
    """Prefix tokens that different sets share: ``token``, ``key``, ``n``, ``place``, and ``first``, those three of one of the sharers.

    The first sharer has the least key in one of eight orders, so that large groups are compared with several of their members.
    """
    posts = sets.select("key", "n", F.posexplode("prefix").alias("place", "token"))
    posts = posts.select("token", F.struct(_turned("key").alias("key"), "n", "place").alias("post"))
    mine = Window.partitionBy("token")
    first, last = F.min("post"), F.max("post")
    few = posts.where(F.col("token") < FREQUENT).select("*", first.over(mine).alias("first"), last.over(mine).alias("last"))
    many = posts.where(F.col("token") >= FREQUENT).groupBy("token", F.col("post.key")).agg(first.alias("post")).drop("key")
    ends = many.groupBy("token").agg(first.alias("first"), last.alias("last"))
    both = few.union(many.join(ends, "token").select(few.columns)).where(F.col("first.key") != F.col("last.key"))
    own, other = ((_turned(f"{c}.key").alias("key"), f"{c}.n", f"{c}.place") for c in ("post", "first"))
    return both.select("token", *own, F.struct(*other).alias("first"))


def _possible(percent: int) -> Column:
    """True when a shared token comes early enough in both sets for the similarity to be possible."""
    return F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place")) >= _least_overlap(percent)


def _close(percent: int) -> Column:
    """True when the marks differ in no more bits than similar sets can differ in tokens."""
    bits = sum(F.bit_count(F.col("mark")[i].bitwiseXOR(F.col("other_mark")[i])) for i in range(MARK))
    return bits <= F.col("n") + F.col("other_n") - 2 * _least_overlap(percent)


def _close_pairs(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs whose marks are close enough for the similarity to be possible."""
    left = marks.select(F.col("key").alias("a"), "n", "mark")
    right = marks.select(F.col("key").alias("b"), F.col("n").alias("other_n"), F.col("mark").alias("other_mark"))
    return pairs.join(left, "a").join(right, "b").where(_close(percent)).select("a", "b")


def _pairs_with_first(tokens: DataFrame, percent: int) -> DataFrame:
    """Distinct candidates (``a`` < ``b``) of every set with the first sharer of each of its tokens; needs no join."""
    both = tokens.select("key", "n", "place", *(F.col(f"first.{c}").alias(f"other_{c}") for c in ("key", "n", "place")))
    both = both.where((F.col("key") != F.col("other_key")) & _possible(percent))
    return both.select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct()


def _pairs_between_groups(tokens: DataFrame, percent: int) -> DataFrame:
    """Distinct candidates (``a`` < ``b``) of sets that share a token, have close marks and differ in ``root``."""
    other = tokens.select("token", *(F.col(c).alias(f"other_{c}") for c in tokens.columns if c != "token"))
    apart = (F.col("root") != F.col("other_root")) & (F.col("key") < F.col("other_key"))
    return tokens.join(other, "token").where(apart & _possible(percent) & _close(percent)).select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct()


def _members(pairs: DataFrame) -> DataFrame:
    """``key`` of every set in ``pairs``."""
    return pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()


def _sets_in_full(docs: DataFrame, sets: DataFrame, keys: DataFrame, percent: int, n_words: int, unique_ids: bool) -> DataFrame:
    """``key``, all ``tokens`` and the prefixes in two more orders (``second``, ``third``) of the sets in ``keys``.

    With ``unique_ids``, the chosen ids give each set once, and the sets need no shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_hashes(batch["text"]):
                ngrams = ngram_hashes(words, n_words)
                tokens, owner = _tokens(ngrams)
                sizes = np.bincount(owner, minlength=len(ngrams.bounds) - 1)
                parts = [np.split(tokens, sizes.cumsum()[:-1])]
                for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
                    again = (tokens * _U(factor) >> _U(32)).astype(np.uint32)
                    prefix, bounds = _prefix(again[_by_owner(again, owner)], owner, sizes, percent)
                    parts.append(np.split(prefix, bounds[1:-1]))
                columns = [pa.array(_set_keys(tokens, owner, sizes)), pa.array(sizes)]
                columns += [pa.array([x.tobytes() for x in own], pa.binary()) for own in parts]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "tokens", "second", "third"])

    holders = sets.select("key", "doc_id").join(keys, "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    holders = broadcast_bounded(holders.select("doc_id").distinct().checkpoint())
    # Texts that only rows without an id hold are found among all such rows.
    held = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = held.join(holders, F.col("id").eqNullSafe(F.col("doc_id")), "left_semi").select("text")
    schema = "key long, n long, tokens binary, second binary, third binary"
    full = texts.mapInArrow(run, schema)
    return full if unique_ids else full.join(keys, "key", "left_semi").dropDuplicates(["key"])


def may_overlap(x: np.ndarray, y: np.ndarray, n_x: int, n_y: int) -> int:
    """Most tokens that two sets can share, given their sorted prefixes in one order.

    Up to the smaller of the two last prefix tokens, the shared ones are known; beyond it, at
    most the rest of the smaller remainder is shared.
    """
    end = min(x[-1], y[-1])
    x, y = x[: np.searchsorted(x, end, side="right")], y[: np.searchsorted(y, end, side="right")]
    return min(len(x), len(y), _common(x, y)) + min(n_x - len(x), n_y - len(y)) + _repeats(x) + _repeats(y)


def _repeats(x: np.ndarray) -> int:
    return int((x[1:] == x[:-1]).sum())


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many of the sorted ``x`` are in the sorted ``y``."""
    return int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(x) and len(y) else 0


def _verified(pairs: DataFrame, full: DataFrame, percent: int, path: str) -> DataFrame:
    """The pairs whose sets are similar enough; those that pass all orders are stored at ``path`` first."""

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(batch["n"].to_pylist(), batch["other_n"].to_pylist())
            orders = [[np.frombuffer(x.as_py(), np.uint32) for x in batch[c]] for c in ("second", "other_second", "third", "other_third")]
            keep = [
                (100 + percent) * min(may_overlap(p, q, n, m), may_overlap(r, s, n, m)) >= percent * (n + m)
                for (n, m), p, q, r, s in zip(sizes, *orders)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["tokens"], batch["other_tokens"]):
                x, y = np.frombuffer(x.as_py(), _U), np.frombuffer(y.as_py(), _U)
                both = _common(x, y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def with_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        left = full.select(F.col("key").alias("a"), *columns)
        right = full.select(F.col("key").alias("b"), *(F.col(c).alias(f"other_{c}") for c in columns))
        return pairs.join(left, "a").join(right, "b")

    possible = stored(with_columns(pairs, "n", "second", "third").mapInArrow(passes, "a long, b long"), path)
    return with_columns(possible, "tokens").mapInArrow(similar, "a long, b long")


def similar_groups(docs: DataFrame, percent: int = PERCENT, n_words: int = N_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when ``100 * shared >= percent * united`` holds for their token sets; a
    component is named by the smallest ``doc_id`` that links lead to.
    """
    with releasing_shuffles(docs.sparkSession):
        return _similar_groups(docs, run_dir(docs.sparkSession, "similar_groups"), percent, n_words)


def _similar_groups(docs: DataFrame, folder: str, percent: int, n_words: int) -> DataFrame:
    sets = stored(token_sets(docs, frequent_tokens(docs, n_words), percent, n_words), f"{folder}/sets")
    unique_ids = has_unique_ids(sets)
    tokens = stored(shared_tokens(sets), f"{folder}/tokens")
    marks = stored(sets.where(F.col("key").isNotNull()).select("key", "n", "mark").dropDuplicates(["key"]), f"{folder}/marks")
    pairs = stored(_close_pairs(_pairs_with_first(tokens, percent), marks, percent), f"{folder}/pairs")
    full = stored(_sets_in_full(docs, sets, _members(pairs), percent, n_words, unique_ids), f"{folder}/full")
    links = stored(_verified(pairs, full, percent, f"{folder}/possible"), f"{folder}/links")

    roots = components(links)
    # Every sharer of a token has met the first one; what is left are the others among themselves.
    others = tokens.where(F.col("key") != F.col("first.key")).drop("first")
    grouped = others.join(broadcast_bounded(roots), F.col("key") == F.col("node"), "left").select(
        "token", "key", "n", "place", F.coalesce("root", "key").alias("root")
    )
    mixed = grouped.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    mixed = broadcast_bounded(stored(mixed.select("token"), f"{folder}/mixed"))
    open_tokens = grouped.join(mixed, "token", "left_semi").join(marks.select("key", "mark"), "key")
    open_tokens = stored(open_tokens, f"{folder}/open")
    between = _pairs_between_groups(open_tokens, percent)
    more = stored(between.join(pairs, ["a", "b"], "left_anti"), f"{folder}/more")
    wanted = stored(_members(more), f"{folder}/wanted")
    missing = wanted.join(full.select("key"), "key", "left_anti")
    added = stored(_sets_in_full(docs, sets, missing, percent, n_words, unique_ids), f"{folder}/added")
    both = full.join(broadcast_bounded(wanted), "key", "left_semi").union(added)
    found = stored(_verified(more, both, percent, f"{folder}/more_possible"), f"{folder}/more_links")
    roots = components(links.union(found))

    owned = sets.select("doc_id", "n", "key").join(roots, F.col("key") == F.col("node"), "left")
    owned = stored(owned.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "key").alias("root")), f"{folder}/owned")
    # A text alone in its group names itself. The others' names are stored, since Spark can't split the
    # texts of a large group among tasks when it joins them to what it sums up in the same step.
    names = owned.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("name"), F.count("*").alias("texts"))
    names = stored(names.where("texts > 1").drop("texts"), f"{folder}/names")
    return owned.join(names, "root", "left").select("doc_id", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, percent: int = PERCENT, n_words: int = N_WORDS) -> DataFrame:
    """One document, with all its columns, of each group: the one with the smallest id, or any when none has an id."""
    rows, row = numbered(docs)
    groups = similar_groups(rows.select(F.col(row).alias("doc_id"), "text"), percent, n_words)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(row))
    return rows.join(others, row, "left_anti").select(*docs.columns)
