"""A table of every product's current segment, kept up to date as listings stream in.

Each batch is ingested into the arrival log and its records are scored with a saved
model. The table holds for each product where it is now, where it came from and since
when. Its row takes part in the next batch like one more record, the earliest, so
the table does not depend on how the stream is split. It is kept in versioned
parts (see ``upsert``): a batch that runs again writes the same rows again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.operators.scoring import score_one_model
from shopseg.operators.sequencing import with_previous
from shopseg.sources.models import SavedModel
from shopseg.streaming.ingest import IngestPaths, ListingIngest, read_log
from shopseg.streaming.upsert import merge_parts, read_products

SEGMENT_COLUMNS = ["product_id", "seq", "cluster", "since_seq", "previous_cluster", "moves"]
SEGMENT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("cluster", T.IntegerType()),
    T.StructField("since_seq", T.LongType()), T.StructField("previous_cluster", T.IntegerType()),
    T.StructField("moves", T.LongType()), T.StructField("part", T.IntegerType()), T.StructField("version", T.LongType())])


def first_stay(scored: DataFrame) -> DataFrame:
    """Scored records (``product_id``, ``seq``, ``cluster``) as stays of one record each; unscored ones are left out."""
    return scored.where("product_id IS NOT NULL AND cluster IS NOT NULL").select(
        "product_id", "seq", "cluster", F.col("seq").alias("since_seq"), F.lit(None).cast("int").alias("previous_cluster"),
        F.lit(0).cast("long").alias("moves"))


def join_stays(stays: DataFrame) -> DataFrame:
    """Each product's last stay after all of ``stays``, which follow each other by ``seq``.

    ``since_seq`` is where its unbroken run in ``cluster`` began, ``previous_cluster`` the one before that
    run (null if none), and ``moves`` counts all changes.
    """
    rows = with_previous(stays, ["product_id"], "cluster", "_before", order="seq")
    first, moved = F.col("_before").isNull(), F.col("_before") != F.col("cluster")
    run = F.when(first, F.struct("seq", F.col("since_seq").alias("since"), F.col("previous_cluster").alias("previous")))
    run = run.when(moved, F.struct("seq", F.col("seq").alias("since"), F.col("_before").alias("previous")))
    joined = rows.groupBy("product_id").agg(
        F.max(F.struct("seq", "cluster")).alias("_last"), F.max(run).alias("_run"),
        (F.sum("moves") + F.count_if(moved)).alias("moves"))
    return joined.select("product_id", "_last.seq", "_last.cluster", F.col("_run.since").alias("since_seq"),
                         F.col("_run.previous").alias("previous_cluster"), "moves")


class SegmentUpkeep:
    """``foreachBatch`` handler: ingest the batch, score its records and merge them into the table of segments."""

    def __init__(self, folder: str, model: SavedModel):
        self.table, self.model = os.path.join(folder, "segments"), model
        self.paths = IngestPaths.under(os.path.join(folder, "ingest"))
        self.ingest = ListingIngest(self.paths)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest(batch, batch_id)
        spark = batch.sparkSession
        mine = read_log(spark, self.paths).where(F.col("batch_id") == batch_id)
        stays = first_stay(score_one_model(mine, self.model, ["product_id", "seq"]))
        merge_parts(spark, self.table, stays, batch_id, join_stays, SEGMENT_SCHEMA)


def run_segment_upkeep(source: DataFrame, folder: str, model: SavedModel) -> DataFrame:
    """Run the stream over everything available, then return the table of current segments."""
    handler = SegmentUpkeep(folder, model)
    (source.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(folder, "checkpoint"))
     .trigger(availableNow=True).start()).awaitTermination()
    return read_products(source.sparkSession, handler.table, schema=SEGMENT_SCHEMA).select(*SEGMENT_COLUMNS)
