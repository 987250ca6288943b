"""Code lists from a SAS-style value-label description file.

The file holds ``/* ... */`` comments and blocks::

    value NAME
        code = 'label'
        ...
    ;

Lines are reassembled per file (one task per file: a code-list description is
a small, fixed-size document, not a growing dataset), comments are removed and
the blocks and their ``code = 'label'`` pairs are extracted with possessive
regular expressions, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A quoted SAS string: doubled quotes stand for one quote.
_QUOTED = r"'(?:[^']|'')*+'"
# 'value NAME' at the start of a line, then everything up to the first ';' outside quotes.
_BLOCK = r"(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;']++|" + _QUOTED + r")*+);"
# One 'code = label' pair; the code may be quoted or bare.
_ENTRY = r"(" + _QUOTED + r"|[^\s=';]++)\s*=\s*'((?:[^']|'')*+)'"

# Visa categories, listed in the description file only inside a comment:
# 1 = Business, 2 = Pleasure, 3 = Student.
VISA_CATEGORIES = [(1, "Business"), (2, "Pleasure"), (3, "Student")]


def extract_code_lists(lines: DataFrame) -> DataFrame:
    """``(format_name, code, label)`` rows from ``(file_name, line_no, line)`` rows.

    format_name is the list name without a leading ``$``, lower case; codes lose
    blanks, tabs and quotes; labels lose the outer quotes and surrounding
    blanks, and doubled quotes become one.  When a code repeats in a list the
    later entry wins.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    # A line delivered twice (same file and line number) is one line of the text.
    lines = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    text = lines.groupBy("file_name").agg(
        F.concat_ws("\n", F.transform(ordered, lambda x: F.regexp_replace(x["line"], "\r", ""))).alias("text")
    )
    text = text.withColumn("text", F.regexp_replace("text", r"(?s)/\*.*?\*/", " "))
    blocks = text.select(
        "file_name",
        F.posexplode(
            F.arrays_zip(
                F.regexp_extract_all("text", F.lit(_BLOCK), 1).alias("name"),
                F.regexp_extract_all("text", F.lit(_BLOCK), 2).alias("body"),
            )
        ).alias("block_pos", "block"),
    )
    entries = blocks.select(
        "file_name",
        "block_pos",
        F.col("block.name").alias("name"),
        F.posexplode(
            F.arrays_zip(
                F.regexp_extract_all("block.body", F.lit(_ENTRY), 1).alias("code"),
                F.regexp_extract_all("block.body", F.lit(_ENTRY), 2).alias("label"),
            )
        ).alias("entry_pos", "entry"),
    )
    clean = entries.select(
        F.lower(F.regexp_replace("name", r"^\$", "")).alias("format_name"),
        F.regexp_replace("entry.code", r"[\s']", "").alias("code"),
        F.regexp_replace(F.replace(F.col("entry.label"), F.lit("''"), F.lit("'")), r"^[ \t]+|[ \t]+$", "").alias(
            "label"
        ),
        F.struct("file_name", "block_pos", "entry_pos").alias("pos"),
    )
    return clean.groupBy("format_name", "code").agg(F.max_by("label", "pos").alias("label"))


def code_list(lists: DataFrame, format_name: str) -> DataFrame:
    """Rows of one list, by its normalized name."""
    return lists.where(F.col("format_name") == format_name)


def country_codes(lists: DataFrame) -> DataFrame:
    """``(code INT, country)`` from the country list; labels kept as listed."""
    return code_list(lists, "i94cntyl").select(
        F.col("code").try_cast("int").alias("code"), F.col("label").alias("country")
    )


def port_codes(lists: DataFrame) -> DataFrame:
    """``(code, city)`` from the port list; the label usually reads ``CITY, ST``."""
    return code_list(lists, "i94prtl").select("code", F.trim("label").alias("city"))


def state_codes(lists: DataFrame) -> DataFrame:
    """``(code, state)`` from the address list, including the catch-all ``99``."""
    return code_list(lists, "i94addrl").select("code", F.col("label").alias("state"))


def mode_codes(lists: DataFrame) -> DataFrame:
    """``(code INT, mode)`` from the mode-of-travel list."""
    return code_list(lists, "i94model").select(F.col("code").try_cast("int").alias("code"), F.col("label").alias("mode"))


def visa_codes(spark: SparkSession) -> DataFrame:
    """``(code INT, visa_category)``: the three visa categories."""
    return spark.createDataFrame(VISA_CATEGORIES, "code int, visa_category string")


def split_pair(c):
    """Split one ``code = 'label'`` text at the first ``=`` outside quotes.

    Returns a struct of ``code`` (blanks, tabs and quotes removed) and
    ``label`` (outer quotes and surrounding blanks removed, doubled quotes
    made single).
    """
    pair = r"^\s*('(?:[^']|'')*+'|[^\s=']++)\s*=\s*'((?:[^']|'')*+)'"
    return F.struct(
        F.regexp_replace(F.regexp_extract(c, pair, 1), r"[\s']", "").alias("code"),
        F.regexp_replace(F.replace(F.regexp_extract(c, pair, 2), F.lit("''"), F.lit("'")), r"^[ \t]+|[ \t]+$", "").alias(
            "label"
        ),
    )
