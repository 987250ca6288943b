"""Judge page addresses by site rules and a weighted vocabulary of address terms.

A rule such as ``example.org/es/`` holds for its host and all subdomains where the path begins
with the rule's path; of several, the longest wins. An address without a rule is judged by its
terms: one strict term blocks, and so do several distinct soft terms. A term counts only where
no letter or digit adjoins it, so ``bets`` is found in ``free-bets.net`` but not in ``alphabets``.

* A NULL address, or one without ``://``, has an empty host and path, no rule and no terms found
  in its host; its text is still searched for terms (NULL: none, so it is allowed).
* Every row gives one row; repeated ids stay repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Terms that mark an address as unwanted on their own.
STRICT_TERMS = ("casino", "escorts", "hentai", "jackpot", "phishing", "porn", "porno", "viagra", "warez", "xxx")
#: Terms that are common on unwanted sites but harmless alone.
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "bonus", "cam", "cheap", "clicks", "crack", "dating", "farm", "free",
    "gambling", "girls", "hot", "keygen", "loan", "loans", "lottery", "nude", "payday", "pharmacy", "pills", "poker",
    "popup", "replica", "sex", "slots", "spam", "torrent", "track", "tracker", "win", "winner", "x",
)
MIN_SOFT = 2

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER = {c: c + 32 for c in range(65, 91)}


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def fitting_rule(host: str, path: str, by_host: Mapping[str, list[tuple[str, str]]]) -> str | None:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``."""
    best, labels = None, host.split(".")
    for k in range(len(labels)):
        domain = ".".join(labels[k:])
        for start, rule in by_host.get(domain, ()):
            if path.startswith(start) and (best is None or len(rule) > len(best)):
                best = rule
    return best


def vocabulary(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    """One automaton that finds all terms; each carries its length and whether it is strict."""
    terms = ahocorasick.Automaton()
    for term in soft:
        terms.add_word(term, (term, False))
    for term in strict:
        terms.add_word(term, (term, True))
    terms.make_automaton()
    return terms


def count_terms(url: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """How many distinct strict and soft terms stand alone in ``url``."""
    text = url.translate(_UPPER)
    found = set()
    for end, (term, strict) in terms.iter(text):
        start = end - len(term) + 1
        if not (start and text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
            found.add((term, strict))
    n_strict = sum(strict for _, strict in found)
    return n_strict, len(found) - n_strict


def judge_addresses(
    pages: DataFrame,
    rules: Mapping[str, str],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    min_soft: int = MIN_SOFT,
) -> DataFrame:
    """Give each page's ``host``, ``path``, fitting ``rule``, ``verdict`` and term counts.

    ``rules`` maps ``host/path`` to ``"allow"`` or ``"block"``. It and the two term lists are
    parameters that travel to every task, so they are meant for thousands of entries.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary(strict, soft)
        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = split_address(url)
                rule = fitting_rule(host, path, by_host)
                n_strict, n_soft = count_terms(url or "", terms)
                own = BLOCK if n_strict or n_soft >= min_soft else ALLOW
                rows.append((host, path, rule, rules[rule] if rule else own, n_strict, n_soft))
            columns = [list(c) for c in zip(*rows)] or [[]] * 6
            kinds = [pa.string()] * 4 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], *map(pa.array, columns, kinds)],
                ["page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"],
            )

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, n_strict long, n_soft long"
    )
