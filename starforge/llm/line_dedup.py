"""Remove lines that repeat an earlier line, exactly or nearly, across all documents.

Two lines match when their sets of five-word sequences have a Jaccard similarity of 0.75 or more.
The join is exact: each line's tokens are put in order of rarity, and similar lines must share one
of the first few (prefix filter), early enough in both (positional filter), with sizes close
enough (length filter). The join on those tokens also compares a 128-bit mark of each line, so that
lines with only a common phrase never become a pair. Pairs that pass have marks of 256 bits compared,
and then their sets.

Lines are ordered by document id, then place. Every line is first compared with the earliest
sharer of each of its prefix tokens; only lines that this leaves unmatched meet the other sharers,
so many variants of one line never expand into all their pairs.

Texts are read once for each step rather than kept as tokens, which take more room than the texts.

* Lines without a word are kept and match nothing. Upper and lower case count as equal.
* A line goes if any earlier line matches it, whether or not that one stays.
* A NULL text stays NULL. Documents without an id come after all others, and rows with the same id in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.rows import numbered
from starforge.operators.joins import broadcast_bounded
from starforge.session import releasing_shuffles, run_dir, stored

N_WORDS, PERCENT = 5, 75
#: White space inside a line, besides the space itself.
OTHER_SPACE = "\t\v\f\r"
#: Tokens put last in the order: the most frequent ones, found by a sketch that tracks so many.
N_FREQUENT, TRACKED = 4096, 65_536
#: Added to a frequent token, above the bits of any token's hash.
FREQUENT = 1 << 62
#: Sharers of a frequent token are dealt to so many tasks.
SALTS = 256


def lines_of(docs: DataFrame, row: str) -> DataFrame:
    """One row per line with a word: ``id`` (the document's number, from column ``row``), ``line_no``, lower-case ``content`` and its hash ``line``."""
    exploded = docs.select(F.col(row).alias("id"), F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "content"))
    return exploded.where(F.btrim("content", F.lit(" " + OTHER_SPACE)) != "").withColumn("line", F.xxhash64("content"))


def with_words(lines: DataFrame) -> DataFrame:
    """Replace ``content`` by ``words``, a column of its own, so that Spark splits each line once and not for each use."""
    content = F.col("content")
    for space in OTHER_SPACE:
        content = F.replace(content, F.lit(space), F.lit(" "))
    return lines.withColumn("words", F.array_remove(F.split(content, " "), "")).drop("content")


def _sequences() -> Column:
    """The five-word sequences of column ``words`` as an array of structs; a shorter line has one of all its words."""
    n = F.greatest(F.size("words") - N_WORDS + 1, F.lit(1))
    return F.arrays_zip(*(F.slice("words", i + 1, n).alias(f"w{i}") for i in range(N_WORDS)))


def _token(sequence: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(sequence), 2)


def frequent_tokens(lines: DataFrame) -> list[int]:
    """The most frequent tokens of all lines."""
    # An outer generator: for others Spark derives a filter on the array and would compute it twice.
    tokens = with_words(lines).select(F.explode_outer(_sequences()).alias("s")).select(_token(F.col("s")).alias("token"))
    top = tokens.select(F.expr(f"approx_top_k(token, {N_FREQUENT}, {TRACKED})").alias("top")).first()["top"]
    return [r["item"] for r in top or [] if r["count"] > 1]


def with_tokens(lines: DataFrame, frequent: list[int]) -> DataFrame:
    """Replace ``content`` by ``tokens``, the distinct tokens of the line, the most frequent ones last."""
    lines = with_words(lines).withColumn("tokens", F.array_distinct(F.transform(_sequences(), _token))).drop("words")
    tokens = F.col("tokens")
    if frequent:
        often = ", ".join(map(str, frequent))
        tokens = F.expr(f"transform(tokens, t -> if(t in ({often}), t + {FREQUENT}, t))")
    return lines.withColumn("tokens", F.sort_array(tokens))


def shared_tokens(tokenized: DataFrame) -> DataFrame:
    """Prefix tokens that different lines share: ``token``, ``line``, its size ``n`` and the token's ``place`` in it."""
    n = F.size("tokens")
    prefix = F.slice("tokens", F.lit(1), n - F.ceil(n * PERCENT / 100).cast("int") + 1)
    salt = F.pmod(F.xxhash64("id", "line_no"), F.lit(SALTS)).cast("int")
    posts = tokenized.select("line", n.alias("n"), salt.alias("salt"), F.posexplode_outer(prefix).alias("place", "token"))
    often = F.col("token") >= FREQUENT
    posts = posts.withColumn("salt", F.when(often, F.col("salt")))
    same = Window.partitionBy("token", "salt")
    ends = posts.select("*", F.min("line").over(same).alias("low"), F.max("line").over(same).alias("high"))
    return ends.where(often | (F.col("low") != F.col("high"))).groupBy("token", "line").agg(F.min("n").alias("n"), F.min("place").alias("place"))


def _differing(pairs: list[tuple[str, str]]) -> Column:
    """In how many bits two marks differ, their numbers given as pairs of columns."""
    return sum(F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in pairs)


def _candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Distinct pairs (``a`` after ``b``) that share a token early enough, with marks close enough, for the similarity to be possible."""
    names = {"line": "b", "n": "m", "place": "q", "at": "before", "half_0": "other_0", "half_1": "other_1"}
    other = earlier.select("token", *(F.col(c).alias(name) for c, name in names.items()))
    total = F.col("n") + F.col("m")
    need = F.ceil(PERCENT * total / (100 + PERCENT))
    possible = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("q")) >= need
    possible &= _differing([("half_0", "other_0"), ("half_1", "other_1")]) <= total - 2 * need
    return later.join(other, "token").where((F.col("before") < F.col("at")) & possible).select(F.col("line").alias("a"), "b").distinct()


def _marks() -> Column:
    """Four 64-bit numbers for column ``tokens``: each token flips one of the 256 bits."""
    own = "filter(tokens, t -> (shiftright(t, 6) & 3) = {})"
    return F.struct(*(F.expr(f"aggregate({own.format(i)}, 0L, (s, t) -> s ^ shiftleft(1L, cast(t & 63 as int)))").alias(f"m{i}") for i in range(4)))


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose marks differ in no more bits than similar sets can differ in tokens.

    A token that only one set has flips one bit, so this loses no similar pair, and few others need their sets compared.
    """
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("line").alias(side), F.size("tokens").alias(f"n_{side}"), F.col("marks").alias(f"marks_{side}")), side)
    bits = _differing([(f"marks_a.m{i}", f"marks_b.m{i}") for i in range(4)])
    total = F.col("n_a") + F.col("n_b")
    return pairs.where(bits <= total - 2 * F.ceil(PERCENT * total / (100 + PERCENT))).select("a", "b")


def _matching(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``line`` of every first member of a pair whose token sets are similar enough."""
    both = _possible(pairs, sets).join(sets.select(F.col("line").alias("a"), F.col("tokens").alias("x")), "a")
    both = both.join(sets.select(F.col("line").alias("b"), F.col("tokens").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select(F.col("a").alias("line")).distinct()


def near_repeats(lines: DataFrame, firsts: DataFrame, folder: str) -> DataFrame:
    """``line`` of every line to which a different, earlier line is similar; ``firsts`` tells where each ``line`` first occurs."""
    at = firsts.select("line", F.struct("first.id", "first.line_no", "line").alias("at"))
    tokens = stored(shared_tokens(with_tokens(lines, frequent_tokens(lines))).join(at, "line"), f"{folder}/tokens")
    wanted = broadcast_bounded(stored(tokens.select("at.*").distinct(), f"{folder}/wanted"))
    sets = with_tokens(lines.join(wanted, ["id", "line_no", "line"], "left_semi"), [])
    sets = stored(sets.select("line", "tokens", _marks().alias("marks")), f"{folder}/sets")
    # Folding a mark in two gives the mark of half as many bits.
    halves = [F.col(f"marks.m{i}").bitwiseXOR(F.col(f"marks.m{i + 2}")).alias(f"half_{i}") for i in range(2)]
    tokens = stored(tokens.join(sets.select("line", *halves), "line"), f"{folder}/marked")
    first = tokens.groupBy("token").agg(F.min("at").alias("at"))
    pairs = stored(_candidates(tokens, tokens.join(first, ["token", "at"], "left_semi")), f"{folder}/pairs")
    found = stored(_matching(pairs, sets), f"{folder}/found")
    rest = tokens.join(found, "line", "left_anti")
    more = stored(_candidates(rest, tokens).join(pairs, ["a", "b"], "left_anti"), f"{folder}/more")
    return found.union(_matching(more, sets)).distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with all their columns; ``text`` keeps only lines that match no earlier line."""
    spark = docs.sparkSession
    folder = run_dir(spark, "line_dedup")
    rows, row = numbered(docs)
    lines = lines_of(rows, row)
    with releasing_shuffles(spark):
        places = stored(lines.drop("content"), f"{folder}/places")
        firsts = stored(places.groupBy("line").agg(F.min(F.struct("id", "line_no")).alias("first")), f"{folder}/firsts")
        near = near_repeats(lines, firsts, folder).select("line", F.lit(True).alias("near"))
        known = firsts.join(near, "line", "left").select("line", F.col("first.id").alias("first_id"), F.col("first.line_no").alias("first_no"), "near")
        known = stored(known, f"{folder}/known")  # a stored side lets Spark split a very common line's rows among tasks
        again = (F.col("id") > F.col("first_id")) | (F.col("line_no") > F.col("first_no"))
        dropped = places.join(known, "line").where(F.col("near").isNotNull() | again).groupBy("id").agg(F.collect_set("line_no").alias("dropped"))
        dropped = stored(dropped, f"{folder}/dropped")
    whole = rows.select(F.col(row).alias("id"), F.struct("*").alias("row")).join(dropped, "id", "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return whole.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
