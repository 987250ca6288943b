"""Find personal data in texts, and the words around it that would still give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Masking these is not
enough when another word of the document occurs almost only together with one of them. Corpus
co-occurrence measures that: how likely a document with the word holds the protected value, and how
many bits the word tells about it. Both are smoothed by one document without any evidence, so that
values in a single document count too. Words above both thresholds become spans of their own, of
kind ``term``.

* A NULL text counts as empty: no spans.
* Every row gives one row. Copies of a text count once, so a repeated document does not make its own
  words look revealing.
* Spans are in code points, end exclusive. Spans of different kinds may overlap.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.joins import broadcast_bounded
from starforge.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: A document with a revealing word holds the value with at least this probability, and the word
#: tells at least so many bits about the value.
MIN_SHARE, MIN_BITS = 0.5, 6.0
#: Distinct words gathered in a task before their counts are passed on.
GATHER = 300_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]{2,}")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether a digit string ends in its right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses, found from their ``@`` so that long texts take linear time."""
    spans, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            after = domain.end()
            spans.append((start, after))
        at = text.find("@", max(after, at + 1))
    return spans


def find_personal(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end), by kind and then start."""
    found = [("email", *span) for span in emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def words_in(text: str) -> set[str]:
    """The distinct words of a text in lower case."""
    return {w.lower() for w in set(_WORD.findall(text))}


def find_terms(text: str, spans: list[dict], terms: set[str]) -> list[dict]:
    """Spans of the given words wherever they stand outside the other spans."""
    spans = sorted(spans, key=lambda s: s["start"])
    starts = [s["start"] for s in spans]
    ends = [0, *accumulate((s["end"] for s in spans), max)]
    return [
        {"kind": TERM, "start": m.start(), "end": m.end()}
        for m in _WORD.finditer(text)
        if m[0].lower() in terms and ends[bisect_left(starts, m.end())] <= m.start()
    ]


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def detect(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data of every row; where there are any, also their distinct ``values`` and the ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            spans = [find_personal(t) for t in texts]
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), x)) for x in own] for own in spans], _SPANS_ARROW),
                pa.array([sorted({t[a:b] for _, a, b in own}) for t, own in zip(texts, spans)], pa.list_(pa.string())),
                pa.array([t if own else None for t, own in zip(texts, spans)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "spans", "values", "text"])

    schema = f"doc_id long, spans {_SPANS}, values array<string>, text string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def count_uses(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """In how many different texts (``uses``) each ``term`` occurs; ``copies`` has the number ``n`` of rows of each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter[str] = Counter()
        for batch in batches:
            for text, n in zip(batch["text"], batch["n"].to_pylist()):
                words = words_in(text.as_py())
                uses.update(words if n == 1 else dict.fromkeys(words, 1 / n))
                if len(uses) > GATHER:
                    yield counted(uses)
                    uses.clear()
        yield counted(uses)

    def counted(uses: Counter[str]) -> pa.RecordBatch:
        columns = [pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.float64())]
        return pa.RecordBatch.from_arrays(columns, ["term", "uses"])

    repeated = broadcast_bounded(copies.where("n > 1"))
    texts = docs.where("text IS NOT NULL").select("text", F.xxhash64("text").alias("copy")).join(repeated, "copy", "left")
    counts = texts.select("text", F.coalesce("n", F.lit(1)).alias("n")).mapInArrow(count, "term string, uses double")
    return counts.groupBy("term").agg(F.round(F.sum("uses")).alias("uses"))


def revealing_terms(docs: DataFrame, private: DataFrame) -> DataFrame:
    """The ``terms`` that give a protected value away, for each different text (``copy``, its hash) that has any.

    ``private`` has ``copy``, ``text`` and ``values`` of the rows with protected values. Words are
    counted over the whole corpus. Values that the same texts hold are equally revealed by any word,
    so they count as one.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for copy, text in zip(batch["copy"].to_pylist(), batch["text"]):
                words = pa.array(words_in(text.as_py()), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([copy] * len(words), pa.int64()), words], ["copy", "term"])

    copies = docs.where("text IS NOT NULL").groupBy(F.xxhash64("text").alias("copy")).agg(F.count("*").alias("n")).checkpoint()
    n_texts = copies.count()
    held = private.select("copy", F.explode("values").alias("value")).distinct()
    values = held.groupBy("value").agg(F.count("*").alias("holders"), F.expr("bit_xor(copy)").alias("texts"))
    values = values.where(F.log2(n_texts / F.col("holders")) >= MIN_BITS)
    secrets = held.join(values, "value").select("copy", "holders", "texts").distinct()

    words = private.select("copy", "text").dropDuplicates(["copy"]).mapInArrow(split, "copy long, term string").checkpoint()
    uses = words.groupBy("term").agg(F.count("*").alias("most")).join(count_uses(docs, copies), "term")
    rare = uses.where(F.col("most") + 1 >= MIN_SHARE * (F.col("uses") + 1)).select("term", "uses")

    together = F.count("*").over(Window.partitionBy("holders", "texts", "term"))
    before = F.col("holders") / n_texts
    share = (F.col("together") + before) / (F.col("uses") + 1)
    return (
        words.join(rare, "term")
        .join(secrets, "copy")
        .withColumn("together", together)
        .where((share >= MIN_SHARE) & (F.log2(share / before) >= MIN_BITS))
        .groupBy("copy")
        .agg(F.collect_set("term").alias("terms"))
    )


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the pattern ``spans`` and the revealing ``terms`` (same shape) of every row."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"], batch["spans"], batch["terms"])
            terms = [find_terms(text.as_py(), spans.as_py(), set(own.as_py())) for text, spans, own in rows]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(terms, _SPANS_ARROW)], ["row", "terms"])

    shared_dir(docs.sparkSession)
    found = detect(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    private = found.where("text IS NOT NULL").withColumn("copy", F.xxhash64("text"))
    terms = private.join(revealing_terms(docs, private), "copy").select("row", "text", "spans", "terms")
    terms = terms.mapInArrow(locate, f"row long, terms {_SPANS}")
    return found.join(terms, "row", "left").select("doc_id", "spans", F.coalesce("terms", F.array().cast(_SPANS)).alias("terms"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span generalised to its kind, such as ``[email]``; overlapping spans become one."""

    @F.arrow_udf(T.StringType())
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for s in sorted(own or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= at:
                    parts += [text[at : s["start"]], f"[{s['kind']}]"]
                at = max(at, s["end"])
            out.append(None if text is None else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return mask(text, spans)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
