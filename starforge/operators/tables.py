"""Stored tables that change in one step, and bulk loads with their rejected rows beside them.

A table folder has room for two copies. Replacing a table writes the copy that is not in use; the new one
counts from the moment Spark marks its rows as complete. Until then, and after a stop in between, readers get the
old rows. A replacement may therefore be computed from the table itself. Appended rows are a load
of their own inside the copy in use, and count from the same mark. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.session import find_files

LOAD = "_load"
ROWS, REJECTS = "rows", "rejects"


class RejectedRows(ValueError):
    """A load was given up because some of its rows do not convert; ``path`` holds them."""

    def __init__(self, count: int, path: str):
        super().__init__(f"{count} rows do not convert to the table's types; they are stored in {path}")
        self.count, self.path = count, path


def _finished(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """The complete loads of each copy of the table; the copy in use comes last."""
    marks = find_files(spark, f"{path}/copy=*/{ROWS}/{LOAD}=*/_SUCCESS")
    loads: dict[str, dict[int, int]] = {}
    for mark, time in marks:
        copy, _, load = mark.split("/")[-4:-1]
        loads.setdefault(copy, {})[int(load.removeprefix(f"{LOAD}="))] = time
    # Loads without the first one are left of a replacement that was stopped.
    return {c: sorted(loads[c]) for c in sorted((c for c in loads if 0 in loads[c]), key=lambda c: loads[c][0])}


class NewLoad:
    """The folders of a table's next load. It counts once its rows are written there, so they go last."""

    def __init__(self, spark: SparkSession, path: str, append: bool = False):
        finished = _finished(spark, path)
        used = list(finished)[-1] if finished else None
        if append and used:
            self._copy, self._load = f"{path}/{used}", finished[used][-1] + 1
            return
        self._copy, self._load = f"{path}/copy={int(used == 'copy=0')}", 0
        # Replacing the unused copy as a whole also ends the loads that were appended to it.
        spark.createDataFrame([], "unused int").write.mode("overwrite").parquet(self._copy)

    def folder(self, part: str) -> str:
        return f"{self._copy}/{part}/{LOAD}={self._load}"


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the rows of the table at ``path``; ``df`` may be computed from them."""
    _write(df, NewLoad(df.sparkSession, path).folder(ROWS), partition_by)


def append_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), beside: dict[str, DataFrame] | None = None
) -> None:
    """Add rows to the table at ``path``, which need not exist: all of them or, after a stop, none.

    The frames ``beside`` are stored with them as further parts of the table, on the same terms.
    """
    load = NewLoad(df.sparkSession, path, append=True)
    for part, rows in (beside or {}).items():
        _write(rows, load.folder(part))
    _write(df, load.folder(ROWS), partition_by)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when some load of the table is complete."""
    return bool(_finished(spark, path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, part: str = ROWS) -> DataFrame:
    """The rows of the table at ``path``, or of another ``part``, such as the ``rejects`` of its loads.

    ``schema`` fixes column order and types, also those of partition columns.
    """
    finished = _finished(spark, path)
    if not finished:
        raise ValueError(f"no table at {path}")
    copy, loads = list(finished.items())[-1]
    base = f"{path}/{copy}/{part}"
    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(schema)
    found = reader.parquet(*(f"{base}/{LOAD}={n}" for n in loads))
    return found.select(*schema.fieldNames()) if schema is not None else found.drop(LOAD)


def load_staging(
    rows: DataFrame,
    rejects: DataFrame | None,
    path: str,
    append: bool = False,
    allow_rejects: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Load a staging table with the rejected rows beside it: both are published, or neither.

    ``rows`` and ``rejects`` come from a conversion such as :func:`starforge.operators.conform.conform`.
    Any reject fails the load unless ``allow_rejects`` is set; the table then keeps its rows, and the error names the
    folder with the rejects. ``append`` adds to the table instead of replacing it.
    """
    spark = rows.sparkSession
    load = NewLoad(spark, path, append)
    if rejects is not None:
        _write(rejects, load.folder(REJECTS))
        count = spark.read.schema(rejects.schema).parquet(load.folder(REJECTS)).agg(F.count("*")).first()[0]
        if count and not allow_rejects:
            raise RejectedRows(count, load.folder(REJECTS))
    _write(rows, load.folder(ROWS), partition_by)
