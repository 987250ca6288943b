"""Corpus queries over tables stored as ``<root>/<name>.parquet``, ready to run on whole tables.

Each function takes a session and the tables' folder, applies one operator of this package with
its standard parameters and returns one row per document, page or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    byte_bpe,
    class_model,
    contamination,
    line_dedup,
    neighbour_votes,
    ngram_join,
    privacy,
    quality_rules,
    ranked_search,
    shards,
    toxicity,
    url_filter,
    whitening,
)
from starforge.session import scratch_dir, table_path

#: Site rules for page addresses; the longest that fits decides.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
N_SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _fold(folds: int) -> Column:
    """A fold number that depends on the document id only."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the edit distance and the passage."""
    return contamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.judged(_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a word model and a class model; fold 2 of 7 is held out."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scored = class_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, shards being nearly equal in bytes."""
    placed = shards.into_shards(_table(spark, root, "documents"), N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data in every document, with the words that would reveal it."""
    found = privacy.personal_spans(_table(spark, root, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in privacy.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(privacy.span_text(F.col("spans")), 256).alias("base_sha256"),
        privacy.span_text(F.concat("spans", "terms")).alias("spans"),
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    return byte_bpe.digest_round_trip(_table(spark, root, "documents"), byte_bpe.read_ranks())


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of every page address."""
    return url_filter.judge_addresses(_table(spark, root, "pages"), SITE_RULES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; labels of fold 0 of 5 are held out."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.learn(docs, _table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.scores(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document's set of five-word sequences, and the group it belongs to."""
    return ngram_join.similar_groups(_table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line exactly or nearly."""
    return line_dedup.without_repeated_lines(_table(spark, root, "documents"))


def matching_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their common words."""
    with scratch_dir(spark, "search_index") as folder:
        ranked_search.build_index(_table(spark, root, "documents"), f"{folder}/index")
        return ranked_search.search(spark, f"{folder}/index", _table(spark, root, "benchmark"))


def neighbour_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from its nearest labelled neighbours; labels of fold 0 of 5 are held out."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = neighbour_votes.score_texts(docs, neighbour_votes.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates along the eight main components, each scaled to variance 1."""
    found = whitening.whiten(_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
