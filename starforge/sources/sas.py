"""SAS binary (``.sas7bdat``) record files as one DataFrame.

Spark has no SAS connector, so the file list is distributed (one task per
file) and each task decodes its file in chunks, yielding pandas frames that
Arrow ships back to the JVM.  Decoding is the only Python step; everything
after it is ordinary DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Decoder = Callable[[str, int], Iterator[pd.DataFrame]]


def read_sas_chunks(path: str, chunk_rows: int) -> Iterator[pd.DataFrame]:
    """Decode one SAS file visible on a local or mounted path, ``chunk_rows`` rows at a time."""
    local = path[len("file:") :] if path.startswith("file:") else path
    with pd.read_sas(local, format="sas7bdat", chunksize=chunk_rows, encoding="latin-1") as reader:
        yield from reader


def _decode_partition(schema: StructType, chunk_rows: int, decoder: Decoder):
    names = [f.name for f in schema.fields if f.name != "source_file"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                for chunk in decoder(path, chunk_rows):
                    out = pd.DataFrame({n: chunk[n] if n in chunk.columns else None for n in names})
                    out["source_file"] = path
                    yield out

    return decode


def scan_sas(
    spark: SparkSession,
    glob: str,
    schema: StructType,
    chunk_rows: int = 100_000,
    decoder: Decoder = read_sas_chunks,
) -> DataFrame:
    """Read every file matching ``glob`` with the declared ``schema``.

    The schema must contain ``source_file``; columns missing from a file are
    NULL.  File paths are listed without reading content and range-partitioned
    one file per task, so files decode in parallel and memory per task is one
    chunk.
    """
    paths = spark.read.format("binaryFile").load(glob).select("path")
    n = max(1, paths.count())
    return paths.repartitionByRange(n, "path").mapInPandas(_decode_partition(schema, chunk_rows, decoder), schema)


