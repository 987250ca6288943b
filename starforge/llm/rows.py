"""Tell the rows of a document table apart, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.keys import sequence_key


def has_unique_ids(docs: DataFrame) -> bool:
    """True when every row has a ``doc_id`` of its own."""
    return docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with one more column, and its name: a number of its own for each row, in the order of the ids.

    Unique ids are those numbers. Otherwise the rows are numbered and stored, missing ids last.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    if has_unique_ids(docs.select("doc_id")):
        return docs.withColumn(name, F.col("doc_id").cast("long")), name
    return sequence_key(docs, [F.asc_nulls_last("doc_id")], name), name
