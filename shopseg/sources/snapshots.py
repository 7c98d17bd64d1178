"""Snapshot tables: cumulative prefixes of the arrival log written as Parquet or header CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.schema import RECORD_SCHEMA

# CSV options for a lossless round trip of record text: doubled quotes, values spanning
# lines, no trimming, a null marker distinct from the empty text, and NaN spelled out.
SNAPSHOT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_snapshot_csv(rows: DataFrame, path: str) -> bool:
    """Replace the CSV set at ``path`` with ``rows``; an empty snapshot writes nothing and keeps old files."""
    if rows.isEmpty():
        return False
    # One more backslash keeps a text that begins with one apart from the mark for null.
    texts = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c))
             for c, kind in rows.dtypes if kind == "string"}
    rows.withColumns(texts).write.mode("overwrite").options(**SNAPSHOT_CSV_OPTIONS).csv(path)
    return True


def read_snapshot_csv(spark: SparkSession, path: str, extra_schema=None) -> DataFrame:
    """Read a snapshot CSV set back with the record types (columns bound by header name)."""
    schema = extra_schema if extra_schema is not None else RECORD_SCHEMA
    opts = dict(SNAPSHOT_CSV_OPTIONS, enforceSchema="false", mode="FAILFAST", emptyValue="")
    rows = spark.read.options(**opts).schema(schema).csv(path)
    return rows.withColumns({c: F.regexp_replace(c, r"^\\", "") for c, kind in rows.dtypes if kind == "string"})


def write_snapshots(snapshots: DataFrame, folder: str) -> None:
    """Write the rows of each ``snapshot`` to its part of ``folder``, replacing the older one; without rows, nothing."""
    (snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot")
     .parquet(folder))
