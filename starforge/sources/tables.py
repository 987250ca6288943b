"""Raw tables stored as ``<root>/<name>.parquet`` with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import table_path
from starforge.specs import RAW_TABLES


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so a query that needs
    two columns reads two columns.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))
