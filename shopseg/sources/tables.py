"""Access to the catalogue's Parquet tables, one file or folder per table under a tables folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LISTING_EXPORT = "listing_export"
TOPIC_MESSAGES = "topic_messages"
LISTING_RECORDS = "listing_records"
SEGMENT_REQUESTS = "segment_requests"
MODEL_CENTRES = "model_centres"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a job writes, empty if nothing has been written yet. Any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
