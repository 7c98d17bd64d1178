"""The raw listing export: a header CSV of 16 text columns, or the same rows as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.functions.parsing import missing_to_null
from shopseg.schema import EXPORT_COLUMNS, require_columns

# CSV options that read what a pandas-style writer produces: doubled quotes inside quoted
# values, values spanning lines, and no trimming or null/NaN guessing by the reader.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "nanValue": "\u0000NaN",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def raw_listings(export: DataFrame) -> DataFrame:
    """Export rows as text: every line kept, missing-value tokens turned into nulls, other text unchanged."""
    require_columns(export, ["row_no"] + EXPORT_COLUMNS)
    return export.select("row_no", *[missing_to_null(c).alias(c) for c in EXPORT_COLUMNS])


def read_export_csv(spark: SparkSession, path: str, row_no_col: str | None = None) -> DataFrame:
    """Read header CSV export files, binding columns by header name.

    Multi-line values make a CSV file unsplittable, so a large export should
    arrive as many files; each becomes at least one task. When the files carry
    no line-number column, ``row_no`` is the file's name and line order is
    not recoverable, so pass ``row_no_col`` for exports that number their lines.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    df = reader.csv(path)
    require_columns(df, EXPORT_COLUMNS)
    if row_no_col:
        df = df.withColumn("row_no", F.col(row_no_col).cast("bigint"))
    else:
        df = df.withColumn("row_no", F.monotonically_increasing_id())
    return raw_listings(df.select("row_no", *EXPORT_COLUMNS))


def write_export_csv(df: DataFrame, path: str) -> None:
    """Write export rows as header CSV with doubled-quote escaping, keeping spaces and empty text."""
    (df.write.mode("overwrite")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))
