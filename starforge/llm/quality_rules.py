"""Keep or reject documents by quality rules, run as a short-circuit cascade.

Text measures (word, symbol, repeated-line and repeated-passage counts) are computed once. The
rules then run one after another and stop at the first that rejects. Their order comes from a
sample: each rule is timed on it, and rules that reject most per second run first. The order
changes the cost only, never the verdict.

* A NULL text counts as a text without words; such documents are rejected.
* Every row gives one row; equal texts get equal verdicts, and long texts are measured whole.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Documents on which the rules' costs and selectivities are estimated.
SAMPLE = 400

#: Rejections by name, as SQL conditions on ``text``, ``words`` and the measures. NULL counts as not rejected.
RULES = {
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": r"10 * n_dup_lines > 3 * size(split(text, '\n'))",
    "few_letters": r"10 * length(regexp_replace(text, '[^\\p{L}]+', '')) < 6 * word_chars",
    "shouting": r"2 * length(regexp_replace(text, '[^\\p{Lu}]+', '')) > word_chars",
    "few_distinct_words": "10 * size(array_distinct(words)) < least(n_words, 1000)",
}


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more; ``windows`` is a sorted array of (hash, at)."""
    repeated = F.filter(
        windows,
        lambda x, i: (x["hash"] == F.get(windows, i - 1)["hash"]) | (x["hash"] == F.get(windows, i + 1)["hash"]),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")),
    )
    return covered["n"]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``words`` and the measures ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of every document."""
    text = F.coalesce("text", F.lit(""))
    # A window's hash is built from those of its halves, in three steps.
    def doubled(column: Column, step: int) -> Column:
        return F.transform(column, lambda x, i: F.xxhash64(x, F.get(column, i + step)))

    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select("doc_id", text.alias("text")).withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    out = out.withColumn("h1", F.transform("words", lambda w: F.xxhash64(w)))
    for size in (1, 2, 4):
        out = out.withColumn(f"h{2 * size}", doubled(F.col(f"h{size}"), size)).drop(f"h{size}")
    out = (
        out.withColumn("windows", F.slice("h8", F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
        .withColumn("lines", F.transform(lines, lambda x: F.xxhash64(x)))
        .withColumn(
            "placed",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))),
            ),
        )
    )
    return out.select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("placed").isNull(), 0).otherwise(_repeated_words(F.col("placed"))).cast("long").alias("n_repeat_words"),
    )


def order_rules(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Names of the rules, most rejections per second of work first, as seen on ``sample``."""
    n = max(1, sample.count())
    gain = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rejects))).first()[0]
        gain[name] = (rejected + 0.5) / n / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -gain[name])


def judged(docs: DataFrame, rules: Mapping[str, str] = RULES, sample: int = SAMPLE) -> DataFrame:
    """The measures of every document with ``base_failed`` (too short or too repetitive) and ``kept``."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = measured(docs.join(F.broadcast(ids.distinct()), "doc_id", "left_semi")).persist()
    try:
        names = order_rules(known, rules)
    finally:
        known.unpersist()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = F.when(failed, False)
    for name in names:
        kept = kept.when(F.expr(rules[name]), False)
    return measured(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        kept.otherwise(True).alias("kept"),
    )
