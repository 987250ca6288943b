"""Score texts with a Brown class-based bigram model, trained and applied on Spark.

The probability of a text is the product, over its words and one end marker, of

    P(class | previous class) * P(word | class).

Classes are learned in two steps. Exchange clustering first assigns *kinds* to classes such that a
class predicts the next one well. A kind is one frequent word, or all rarer words with the same
ending, or all others, so the matrix of neighbouring kinds has a fixed size. Then every rarer word
that is not too rare to judge moves to the class that makes its own neighbours in the corpus
likeliest. Very rare and unseen words keep the class of their ending.

The table of words with their counts and classes grows with the corpus. Its most frequent words
travel to every task, and the rest meet the texts in a join. All estimates are smoothed, with one
place in each class for unseen words, so every text has a finite score.

* A NULL or empty text consists of its end marker.
* Every row gives one row. Without training texts, all words are unseen and counts are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import mix, word_hashes
from starforge.session import shared_dir

#: Kinds that are one word, kinds that are an ending, and the two others: remaining words, end of text.
WORD_KINDS, ENDING_KINDS = 600, 422
OTHER, END = WORD_KINDS + ENDING_KINDS, WORD_KINDS + ENDING_KINDS + 1
KINDS = END + 1
#: Classes; the last one is the end marker's.
CLASSES = 64
#: A word seen so often gets a class by its own neighbours.
MIN_USES = 5
#: Words whose counts and classes every task holds; those of the rest are joined.
HELD_WORDS = 131_072
#: Word hashes gathered in a task before equal ones are counted.
GATHER = 4_000_000


class Vocabulary(NamedTuple):
    """The sorted hashes of the most frequent words, with their kinds and counts, and the endings with theirs."""

    word_kinds: np.ndarray
    word_kind_ids: np.ndarray
    word_counts: np.ndarray
    endings: np.ndarray
    ending_ids: np.ndarray

    def kinds(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The kind of each word."""
        found = _look_up(self.endings, self.ending_ids, endings, OTHER)
        return np.where((w := _look_up(self.word_kinds, self.word_kind_ids, hashes, -1)) >= 0, w, found)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int) -> np.ndarray:
    """``values`` at each wanted one of the sorted ``keys``, else ``default``."""
    if not len(keys):
        return np.full(len(wanted), default, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), ``ending`` and ``n`` of every distinct word in column ``text``."""

    def counted(hashes: list[np.ndarray], endings: list[np.ndarray]) -> pa.RecordBatch:
        words, at, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        columns = [pa.array(words.view(np.int64)), pa.array(np.concatenate(endings)[at]), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, endings, size = [], [], 0
        for batch in batches:
            for words in word_hashes(batch["text"]):
                hashes.append(words.hashes)
                endings.append(words.endings)
                size += len(words.hashes)
                if size > GATHER:
                    yield counted(hashes, endings)
                    hashes, endings, size = [], [], 0
        if size:
            yield counted(hashes, endings)

    counts = texts.select("text").mapInArrow(count, "word long, ending int, n long")
    return counts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Choose the kinds from all word counts."""
    top = counts.orderBy(F.desc("n"), "word").limit(WORD_KINDS).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    rare = counts.where(~F.col("word").isin(words.tolist()))
    chosen = rare.groupBy("ending").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(ENDING_KINDS).collect()
    endings = np.array([r["ending"] for r in chosen], np.int32)
    order, ending_order = np.argsort(words.view(np.uint64)), np.argsort(endings)
    return Vocabulary(words.view(np.uint64)[order], order, n[order], endings[ending_order], WORD_KINDS + ending_order)


def _sequence(words, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kinds of all tokens of a run of texts, each text closed by its end marker, and where texts begin."""
    ends = words.bounds[1:]
    return np.insert(kinds, ends, END), words.bounds[:-1] + np.arange(len(ends))


def count_neighbours(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each kind follows each kind, over all texts; a text begins after an end marker."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, size, total = [], 0, np.zeros(KINDS * KINDS, np.int64)
        for batch in batches:
            for words in word_hashes(batch["text"]):
                kinds, _ = _sequence(words, shared.value.kinds(words.hashes, words.endings))
                pairs.append(np.concatenate(([END], kinds[:-1])) * KINDS + kinds)
                size += len(kinds)
                if size > GATHER:
                    total += np.bincount(np.concatenate(pairs), minlength=KINDS * KINDS)
                    pairs, size = [], 0
        if pairs:
            total += np.bincount(np.concatenate(pairs), minlength=KINDS * KINDS)
        rows = [r.tobytes() for r in total.reshape(KINDS, KINDS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(KINDS), pa.int32()), pa.array(rows, pa.binary())], ["kind", "next"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(r.as_py(), np.int64) for b in batches for r in b["next"])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["kind", "next"])

    schema = "kind int, next binary"
    sums = texts.select("text").mapInArrow(count, schema).groupBy("kind").applyInArrow(add, schema)
    found = np.zeros((KINDS, KINDS))
    for row in sums.toLocalIterator():
        found[row["kind"]] = np.frombuffer(row["next"], np.int64)
    return found


def _weigh(x: np.ndarray) -> np.ndarray:
    """A count's share of the log-likelihood, x log x."""
    return x * np.log(np.maximum(x, 1))


def exchange_classes(follows: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """Class of each kind: kinds move one by one to the class that makes the corpus likeliest.

    The last kind, the end marker, keeps the last class for itself.
    """
    n, uses = len(follows), follows.sum(0)
    frequent = [v for v in np.argsort(-uses, kind="stable") if v != n - 1]
    own = np.full(n, classes - 1)
    own[frequent] = np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[own]
    table = member.T @ follows @ member
    out_total, in_total = follows.sum(1), uses
    for _ in range(rounds):
        moved = False
        for v in frequent:
            if not uses[v]:
                break
            member[v] = 0
            after, before, twice, old = follows[v] @ member, follows[:, v] @ member, follows[v, v], own[v]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            alone, diagonal = _weigh(table), np.diag(table)
            by_row, by_column = _weigh(table + after) - alone, _weigh(table + before[:, None]) - alone
            gain = by_row.sum(1) - np.diag(by_row) + by_column.sum(0) - np.diag(by_column)
            gain += _weigh(diagonal + after + before + twice) - _weigh(diagonal)
            for margin, more in ((table.sum(1), out_total[v]), (table.sum(0), in_total[v])):
                gain -= _weigh(margin + more) - _weigh(margin)
            new = int(np.argmax(gain[:-1]))
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            own[v], member[v, new] = new, 1
            moved |= new != old
        if not moved:
            break
    return own


def _next_class(table: np.ndarray) -> np.ndarray:
    """Smoothed log10 probability of each class (column) after each class (row)."""
    share = (table.sum(0) + 1) / (table.sum() + CLASSES)
    return np.log10((table + 10 * share) / (table.sum(1, keepdims=True) + 10))


def classify_words(texts: DataFrame, vocabulary: Vocabulary, follows: np.ndarray, start: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every distinct word; ``start`` has the class of each kind.

    A word's neighbours count by the classes of their kinds.
    """
    spark = texts.sparkSession
    member = np.eye(CLASSES)[start]
    table = member.T @ follows @ member
    shared = spark.sparkContext.broadcast((vocabulary, start, _next_class(table), np.log10(table.sum(0) + 1)))

    def counted(words: list[np.ndarray], contexts: list[np.ndarray]) -> pa.RecordBatch:
        word, context = np.concatenate(words), np.concatenate(contexts)
        _, at, n = np.unique(mix(word ^ mix(context.astype(np.uint64))), return_index=True, return_counts=True)
        columns = [pa.array(word[at].view(np.int64)), pa.array(context[at].astype(np.int32)), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["word", "context", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc, start, *_ = shared.value
        words, contexts, size = [], [], 0
        for batch in batches:
            for run in word_hashes(batch["text"]):
                kinds = voc.kinds(run.hashes, run.endings)
                rare = kinds >= WORD_KINDS
                kinds, _ = _sequence(run, kinds)
                own = start[kinds]
                context = (own * CLASSES + np.concatenate(([CLASSES - 1], own[:-1]))) * CLASSES + np.append(own[1:], 0)
                words.append(run.hashes[rare])
                contexts.append(context[kinds != END][rare])
                size += len(words[-1])
                if size > GATHER:
                    yield counted(words, contexts)
                    words, contexts, size = [], [], 0
        if size:
            yield counted(words, contexts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, next_class, sizes = shared.value
        for batch in batches:
            lengths, seen = batch["contexts"].value_lengths().to_numpy(), batch["contexts"].flatten()
            context, n = seen.field("context").to_numpy(), seen.field("n").to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths) * CLASSES
            before, after = (
                np.bincount(row + c, n, len(lengths) * CLASSES).reshape(-1, CLASSES)
                for c in (context // CLASSES % CLASSES, context % CLASSES)
            )
            uses = before.sum(1)
            fit = before @ next_class + after @ next_class.T - uses[:, None] * sizes
            kept = context[lengths.cumsum() - lengths] // CLASSES**2
            own = np.where(uses >= MIN_USES, fit[:, :-1].argmax(1), kept)
            columns = [batch["word"], pa.array(uses.astype(np.int64)), pa.array(own.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "class"])

    contexts = texts.select("text").mapInArrow(count, "word long, context int, n long").repartition("word")
    contexts = contexts.groupBy("word", "context").agg(F.sum("n").alias("n"))
    schema = "word long, n long, class int"
    rare = contexts.groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("contexts")).mapInArrow(choose, schema)
    columns = vocabulary.word_kinds.view(np.int64), vocabulary.word_counts, start[vocabulary.word_kind_ids]
    return rare.union(spark.createDataFrame(list(zip(*(c.tolist() for c in columns))), schema))


class Lexicon(NamedTuple):
    """The kinds with their first classes, and the sorted hashes of the held words with their counts and classes."""

    vocabulary: Vocabulary
    start: np.ndarray
    held: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


def hold_words(words: DataFrame, vocabulary: Vocabulary, start: np.ndarray) -> Lexicon:
    """Fetch the most frequent words of the table that :func:`classify_words` gives."""
    top = words.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(vocabulary, start, hashes[order], top["n"].to_numpy()[order], top["class"].to_numpy()[order])


def find_classes(texts: DataFrame, words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and the ``classes`` of all tokens of every row, one byte each.

    ``changes`` has the places whose class the joined words correct; ``found`` and ``logs`` count the
    known words and sum the logarithms of their counts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex = shared.value
        for batch in batches:
            for run in word_hashes(batch["text"]):
                at = _look_up(lex.held, np.arange(len(lex.held)), run.hashes, -1)
                held, size = at >= 0, len(run.bounds) - 1
                own = lex.start[lex.vocabulary.kinds(run.hashes, run.endings)]
                own[held] = lex.classes[at[held]]
                logs = np.zeros(len(own))
                logs[held] = np.log10(lex.counts[at[held]] + 1.0)
                ends, bounds = run.bounds[1:], (run.bounds + np.arange(size + 1)).astype(np.int32)
                classes = np.insert(own, ends, CLASSES - 1).astype(np.uint8)
                place = np.arange(len(own)) - np.repeat(run.bounds[:-1], np.diff(run.bounds))
                others = [pa.array(run.hashes[~held].view(np.int64)), pa.array(place[~held].astype(np.int32))]
                lost = np.concatenate(([0], (~held).cumsum()))[run.bounds].astype(np.int32)
                columns = [
                    batch["doc_id"].slice(run.first, size),
                    pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(bounds), pa.py_buffer(classes)]),
                    pa.array(np.add.reduceat(np.insert(held.astype(np.int64), ends, 0), bounds[:-1])),
                    pa.array(np.add.reduceat(np.insert(logs, ends, 0), bounds[:-1])),
                    pa.ListArray.from_arrays(lost, pa.StructArray.from_arrays(others, ["word", "place"])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "classes", "held", "held_logs", "others"])

    schema = "doc_id long, classes binary, held long, held_logs double, others array<struct<word:long,place:int>>"
    local = texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, schema)
    local = local.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    joined = (
        local.select("row", F.inline("others"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.collect_list(F.struct("place", "class")).alias("changes"))
    )
    found, logs = F.col("held") + F.coalesce("more", F.lit(0)), F.col("held_logs") + F.coalesce("more_logs", F.lit(0.0))
    return local.join(joined, "row", "left").select("doc_id", "classes", "changes", found.alias("found"), logs.alias("logs"))


def _corrected(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class before and class of every token in a batch of :func:`find_classes`, and where its texts begin."""
    texts, changes = batch["classes"].to_pylist(), batch["changes"]
    own = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = sizes.cumsum() - sizes
    changed = changes.flatten()
    row = np.repeat(starts, changes.value_lengths().fill_null(0).to_numpy())
    own[row + changed.field("place").to_numpy()] = changed.field("class").to_numpy()
    return np.concatenate(([CLASSES - 1], own[:-1])), own, starts


def count_class_pairs(classes: DataFrame) -> np.ndarray:
    """How often each class follows each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            if len(batch):
                before, own, _ = _corrected(batch)
                total += np.bincount(before * CLASSES + own, minlength=CLASSES**2)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["pair", "n"])

    table = np.zeros(CLASSES**2)
    for row in classes.select("classes", "changes").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[row["pair"]] = row["n"]
    return table.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from ``training`` and score every text of ``docs`` (log10 probabilities).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (the class model).
    """
    shared_dir(docs.sparkSession)
    n_texts = training.count()
    vocabulary = learn_vocabulary(count_words(training).checkpoint())
    follows = count_neighbours(training, vocabulary)
    start = exchange_classes(follows)
    words = classify_words(training, vocabulary, follows, start).checkpoint()
    lexicon = hold_words(words, vocabulary, start)
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[row["class"]], distinct[row["class"]] = row["n"], row["words"]
    n_tokens, n_distinct = int(tokens.sum()) + n_texts, int(distinct.sum()) + bool(n_texts)
    next_class = _next_class(count_class_pairs(find_classes(training, words, lexicon)))
    shared = docs.sparkSession.sparkContext.broadcast(next_class - np.log10(tokens + distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                before, own, starts = _corrected(batch)
                sizes = np.diff(np.append(starts, len(own)))
                columns = [pa.array(sizes), pa.array(np.add.reduceat(shared.value[before, own], starts))]
                names = ["doc_id", "found", "logs", "n_tokens", "classes_score"]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["found"], batch["logs"], *columns], names)

    schema = "doc_id long, found long, logs double, n_tokens long, classes_score double"
    each = float(np.log10(n_tokens + n_distinct + 1))
    return find_classes(docs, words, lexicon).mapInArrow(score, schema).select(
        "doc_id",
        "n_tokens",
        (F.col("found") + int(n_texts > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(n_texts + 1)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("logs") + F.col("classes_score")).alias("score"),
    )
