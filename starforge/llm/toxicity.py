"""Score documents for toxicity with a weighted finite-state grammar over clauses.

Words are reduced to symbols: insults (stems with weights learned from labelled documents),
threat verbs, targets ("you"), negations and speech verbs. Small transducers read a clause's
symbols side by side, composed into one machine. An insult aimed at somebody counts more, one
that is negated or reported counts less, and a threat verb counts only with a target. Only
clauses with an insult or threat are read; a document's score follows the sum over its clauses.

* A NULL or empty text has no clauses and gets the lowest score.
* Labels that are NULL, or belong to no document, are left out; an id labelled twice takes its
  highest label. Without a toxic and a clean labelled document nothing is learned, and every
  document gets the score 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The grammar is fitted on at most so many labelled documents, spread evenly over the ids.
SAMPLE = 8_000
#: Stems are word beginnings of these lengths; shorter words count whole.
STEM_LENGTHS = (4, 5, 6, 7)
#: A stem is an insult when its toxic documents exceed chance by this log-likelihood ratio (natural log, doubled).
MIN_EVIDENCE = 22.0
MAX_STEMS = 20_000

THREATS = ("kill", "hurt", "destroy", "beat", "töten", "umbringen", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "u", "ur", "du", "dich", "dir", "ihr", "euch", "tu", "toi", "te", "vous", "tú", "ti", "usted", "ustedes")
NEGATIONS = ("not", "no", "never", "isn't", "aren't", "don't", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "jamás")
SPEECH = ("said", "says", "called", "quote", "quoted", "sagte", "sagt", "nannte", "dit", "appelé", "dijo", "dice", "llamó")

#: symbol -> (next state, factor on this symbol's weight); other symbols go to the state under None.
Machine = Mapping[int, Mapping[str | None, tuple[int, float]]]

#: A negation softens an insult among the next three words.
NEGATION: Machine = {
    0: {"negation": (3, 1.0), None: (0, 1.0)},
    1: {"negation": (3, 1.0), "insult": (0, 0.3), None: (0, 1.0)},
    2: {"negation": (3, 1.0), "insult": (0, 0.3), None: (1, 1.0)},
    3: {"negation": (3, 1.0), "insult": (0, 0.3), None: (2, 1.0)},
}
#: After a speech verb, insults and threats are somebody else's words.
REPORTED: Machine = {
    0: {"speech": (1, 1.0), None: (0, 1.0)},
    1: {"insult": (1, 0.5), "threat": (1, 0.5), None: (1, 1.0)},
}
#: With a target named before it, an insult weighs more.
TARGET: Machine = {
    0: {"target": (1, 1.0), None: (0, 1.0)},
    1: {"insult": (1, 1.5), None: (1, 1.0)},
}
#: A threat verb weighs nothing until a target follows within the clause.
THREAT: Machine = {
    0: {"threat": (1, 0.0), None: (0, 1.0)},
    1: {"threat": (1, 0.0), "target": (0, 1.0), None: (1, 1.0)},
}
SYMBOLS = ("insult", "threat", "target", "negation", "speech", "other")
THREAT_WEIGHT = 4.0

_CLAUSE_END = re.compile(r"[.!?;:\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def compose(*machines: Machine) -> dict[tuple[int, ...], dict[str, tuple[tuple[int, ...], float]]]:
    """One machine that runs all machines side by side; the factors multiply."""
    table = {}
    for state in product(*machines):
        moves = table[state] = {}
        for symbol in SYMBOLS:
            steps = [m[s].get(symbol, m[s][None]) for m, s in zip(machines, state)]
            moves[symbol] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
    return table


GRAMMAR = compose(NEGATION, REPORTED, TARGET, THREAT)


class Toxicity(NamedTuple):
    """What was learned: insult stems with their weights, and the score as a logistic function of the total."""

    stems: dict[str, float]
    slope: float
    shift: float

    def total(self, text: str, finder: ahocorasick.Automaton) -> float:
        """Sum of the grammar's weights over all clauses that hold an insult or a threat."""
        text = text.lower()
        done, total = 0, 0.0
        for end, stem in finder.iter(text):
            start = end - len(stem) + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            begins = max(done, *(text.rfind(c, done, start) + 1 for c in ".!?;:\n"))
            after = _CLAUSE_END.search(text, start)
            done = after.start() if after else len(text)
            total += self.clause(_WORD.findall(text, begins, done))
        return total

    def clause(self, words: list[str]) -> float:
        """Weight of one clause: its symbols run through the composed transducers."""
        state, total = (0,) * 4, 0.0
        for word in words:
            weight = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS), default=0.0)
            symbol = "insult" if weight else _FUNCTION_WORDS.get(word, "other")
            threatened = state[-1] == 1 and symbol == "target"
            state, factor = GRAMMAR[state][symbol]
            total += factor * (weight or THREAT_WEIGHT * threatened)
        return total

    def finder(self) -> ahocorasick.Automaton:
        """Finds everything a scored clause must begin from."""
        automaton = ahocorasick.Automaton()
        for stem in (*self.stems, *THREATS):
            automaton.add_word(stem, stem)
        automaton.make_automaton()
        return automaton

    def score(self, total: float) -> float:
        """Probability of the toxic label for a document with this total."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * math.log1p(total) + self.shift))))


_FUNCTION_WORDS = {
    w: symbol
    for symbol, words in (("speech", SPEECH), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS))
    for w in words
}

NOTHING_LEARNED = Toxicity({}, 0.0, -1000.0)


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Insult stems of labelled texts (columns ``doc_id``, ``text``, ``toxic``) and their weights.

    A word between the same two neighbours counts once, so that copies of one toxic document do
    not make all its words look toxic, and a stem counts once per document. The weight is the
    smoothed log-odds of toxic against clean documents.
    """
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return {}
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}']+"), lambda w: w != "")
    around = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("a"), F.get("words", i + 1).alias("b")))
    stems = F.explode(F.array_distinct(F.array(*(F.left("word", F.lit(n)) for n in STEM_LENGTHS))))
    counts = (
        sample.select("doc_id", "toxic", words.alias("words"))
        .select("doc_id", "toxic", F.inline(around))
        .where(F.length("word") >= min(STEM_LENGTHS))
        .groupBy("word", F.xxhash64("word", "a", "b"))
        .agg(F.min(F.struct("doc_id", "toxic")).alias("d"))
        .select("d", stems.alias("stem"))
        .distinct()
        .groupBy("stem")
        .agg(F.sum("d.toxic").alias("bad"), F.sum(1 - F.col("d.toxic")).alias("good"))
    )
    share = sizes[1] / (sizes[0] + sizes[1])
    n = F.col("bad") + F.col("good")
    evidence = 2 * (
        F.col("bad") * F.log(F.col("bad") / (n * share))
        + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (n * (1 - share)))).otherwise(0.0)
    )
    found = (
        counts.where(F.col("bad") > 9 * F.col("good"))
        .select("stem", F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)).alias("odds"), evidence.alias("evidence"))
        .where(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "stem")
        .limit(MAX_STEMS)
        .collect()
    )
    weights = {r["stem"]: r["odds"] + math.log(sizes[0] / sizes[1]) for r in found}
    return {s: w for s, w in weights.items() if not any(s[:n] in weights for n in STEM_LENGTHS if n < len(s))}


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Toxicity:
    """Fit the grammar's weights and the score on labelled documents (``labels``: ``doc_id``, ``toxic``)."""
    spread = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(spread, "doc_id")
        .limit(sample)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").persist()
    try:
        stems = learn_stems(known)
        model = Toxicity(stems, 1.0, 0.0)
        rows = known.select("toxic", totals(model)("text").alias("total")).collect() if stems else []
    finally:
        known.unpersist()
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    if not 0 < toxic.sum() < len(toxic):
        return NOTHING_LEARNED
    return Toxicity(stems, *fit_logistic(np.log1p([r["total"] for r in rows]), toxic))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, float]:
    """Slope and shift of a logistic regression with one input, by damped Newton steps."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curvature = (design.T * (p * (1 - p))) @ design + penalty * np.eye(2)
        step = np.linalg.solve(curvature, design.T @ (y - p) - penalty * beta)
        beta += step / max(1.0, np.abs(step).max())
    return max(float(beta[0]), 0.0), float(beta[1])


def _per_text(model: Toxicity, value) -> Column:
    @F.arrow_udf(T.DoubleType())
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = model.finder()
        for texts in batches:
            yield pa.array([value(model.total(t.as_py() or "", finder)) for t in texts], pa.float64())

    return run


def totals(model: Toxicity) -> Column:
    """A function of a text column: the grammar's total weight."""
    return _per_text(model, float)


def scores(model: Toxicity) -> Column:
    """A function of a text column: the probability of being toxic."""
    return _per_text(model, model.score)
