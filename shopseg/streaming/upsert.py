"""A current-state product table kept by merging streamed listing records on product id.

Each micro-batch is ingested into the arrival log (see ``ingest``), then the
batch's accepted records are merged into the product table: for every
product the record with the highest ``seq`` wins. The table is split into parts
by a hash of the product id, and each part is versioned by batch id: batch N
reads the newest version older than N of the parts it touches, merges and
writes version N of these. Replaying a batch therefore rewrites the same
versions with the same rows, and the result does not depend on how the
stream is split into batches. Readers take each part's newest version; older
versions can be removed by a retention job.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.operators.messages import latest_per_product
from shopseg.schema import RECORD_FIELDS, RECORD_SCHEMA
from shopseg.sources.tables import read_written
from shopseg.streaming.ingest import IngestPaths, ListingIngest, read_log


PARTS = 64
PRODUCT_SCHEMA = T.StructType([RECORD_SCHEMA["product_id"], T.StructField("seq", T.LongType()),
                               *(RECORD_SCHEMA[c] for c in RECORD_FIELDS if c != "product_id"),
                               T.StructField("part", T.IntegerType()), T.StructField("version", T.LongType())])


def read_products(spark: SparkSession, table: str, before: int | None = None,
                  schema: T.StructType = PRODUCT_SCHEMA) -> DataFrame:
    """Each part's newest version (older than ``before`` when given), with its ``part``."""
    versions = read_written(spark, table, schema)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.groupBy("part").agg(F.max("version")).collect()  # a row for each part, from folder names
    return versions.where(F.struct("part", "version").isin([F.struct(F.lit(p), F.lit(v).cast("long")) for p, v in newest])
                          if newest else F.lit(False)).drop("version")


def merge_parts(spark: SparkSession, table: str, incoming: DataFrame, version: int, merge: Callable[[DataFrame], DataFrame],
                schema: T.StructType = PRODUCT_SCHEMA) -> None:
    """Write as ``version`` what ``merge`` makes of the old and ``incoming`` rows of the parts that these touch."""
    part = F.pmod(F.hash("product_id"), F.lit(PARTS))
    touched = [row[0] for row in incoming.select(part).distinct().collect()]
    old = read_products(spark, table, version, schema).where(F.col("part").isin(touched)).drop("part")
    (merge(old.unionByName(incoming)).withColumn("part", part).withColumn("version", F.lit(version)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part", "version").parquet(table))


def merge_products(spark: SparkSession, table: str, records: DataFrame, version: int) -> None:
    """Update-or-insert ``records`` (with ``seq``), rewriting as ``version`` only the parts they touch."""
    merge_parts(spark, table, latest_per_product(records.select("seq", *RECORD_FIELDS)), version, latest_per_product)


class ProductUpsert:
    """``foreachBatch`` handler: ingest the batch, then merge its accepted records into the product table."""

    def __init__(self, folder: str):
        self.table = os.path.join(folder, "table")
        self.paths = IngestPaths.under(os.path.join(folder, "ingest"))
        self.ingest = ListingIngest(self.paths)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest(batch, batch_id)
        spark = batch.sparkSession
        mine = read_log(spark, self.paths).where(F.col("batch_id") == batch_id)
        merge_products(spark, self.table, mine, batch_id)


def run_upsert(source: DataFrame, folder: str) -> DataFrame:
    """Run the upsert stream over everything available, then return the current product table."""
    handler = ProductUpsert(folder)
    q = (source.writeStream.foreachBatch(handler)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_products(source.sparkSession, handler.table)
