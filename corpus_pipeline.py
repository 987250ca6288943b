"""Clean a document corpus for training and encode what remains.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the tables ``labels`` and
``benchmark``, and returns a DataFrame. Between stages the documents are written as Parquet, so a
lost executor or a restart repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import byte_bpe, contamination, line_dedup, ngram_join, toxicity
from starforge.session import run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = toxicity.learn(docs, spark.read.parquet(table_path(root, "labels")))
    return docs.where(toxicity.scores(model)(F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that an earlier line matches; those that lose all their words go."""
    words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    had_words = "had_words"
    while had_words in docs.columns:
        had_words += "_"
    left = line_dedup.without_repeated_lines(docs.withColumn(had_words, words))
    return left.where(words | ~F.col(had_words)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar documents."""
    return ngram_join.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document with their character spans."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded corpus."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
