"""Streaming ingest of the listing topic into a durable arrival log, a quarantine and milestone snapshots.

Each micro-batch is handled by ``foreachBatch``: copies of a message read
twice are dropped (also against earlier batches, which a ledger of their
offsets finds), values are decoded, rejects go to the quarantine table and
accepted records get gap-free ``seq`` numbers that continue from all that the log
holds, exports included (see ``sources.log``). Every table is
partitioned by batch id and a batch overwrites only its own partition, so a
batch replayed after a failure or restart writes the same rows again instead
of adding them twice. The checkpoint records which input was consumed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.functions.messages import WRONG_TYPE
from shopseg.operators.messages import ARRIVAL_ORDER, MESSAGE_ID, decode_messages, distinct_messages, with_arrival
from shopseg.operators.sequencing import assign_positions, milestone_cutoffs, positions_and_total, third_cutoffs
from shopseg.schema import ENVELOPE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA
from shopseg.session import written
from shopseg.sources.log import claim_numbers, claimed
from shopseg.sources.log import export_fingerprint as fingerprint
from shopseg.sources.tables import read_written


@dataclass
class IngestPaths:
    log: str
    quarantine: str
    ledger: str
    claims: str
    snapshots: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "IngestPaths":
        return cls(os.path.join(folder, "log"), os.path.join(folder, "quarantine"),
                   os.path.join(folder, "ledger"), os.path.join(folder, "claims"), os.path.join(folder, "snapshots"),
                   os.path.join(folder, "checkpoint"))


LOG_SCHEMA = T.StructType([*(ENVELOPE_SCHEMA[c] for c in MESSAGE_ID), T.StructField("broker_ts", T.TimestampType()),
                           *RECORD_SCHEMA.fields, T.StructField("row_no", T.LongType()), T.StructField("seq", T.LongType()),
                           T.StructField("batch_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([*(ENVELOPE_SCHEMA[c] for c in MESSAGE_ID), T.StructField("broker_ts", T.TimestampType()),
                                  T.StructField("key", T.BinaryType()), T.StructField("reason", T.StringType()),
                                  T.StructField("batch_id", T.LongType())])
LEDGER_SCHEMA = T.StructType([*(ENVELOPE_SCHEMA[c] for c in ("topic", "partition")), T.StructField("low", T.LongType()),
                              T.StructField("high", T.LongType()), T.StructField("accepted", T.LongType()), T.StructField("peak", T.TimestampType()),
                              T.StructField("batch_id", T.LongType())])
SNAPSHOT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), *RECORD_SCHEMA.fields])
#: Records in a file of the log, about, so that small batches do not leave many small files.
FILE_ROWS = 20_000


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def write_snapshot(log: DataFrame, cutoff: int, path: str) -> None:
    """Replace the snapshot at ``path`` with log records seq 1..cutoff (all 17 fields and seq)."""
    rows = log.where(F.col("seq") <= cutoff).select("seq", *RECORD_FIELDS)
    if not rows.isEmpty():
        rows.write.mode("overwrite").parquet(path)


class ListingIngest:
    """The ``foreachBatch`` handler.

    ``enough`` tells that ``limit`` accepted records are in the log; the batch that passes it is
    kept whole, so that a later run goes on without a gap. ``on_snapshot`` is called with
    the name and path of each snapshot as it is written.
    """

    def __init__(self, paths: IngestPaths, limit: int | None = None, expected: int | None = None,
                 on_snapshot: Callable[[str, str], None] | None = None):
        self.paths, self.limit, self.expected, self.on_snapshot = paths, limit, expected, on_snapshot
        self.enough = False

    def _unseen(self, messages: DataFrame, ledger: DataFrame) -> DataFrame:
        """Without messages of earlier batches; only batches whose offsets overlap are read."""
        spark, parts = messages.sparkSession, ["topic", "partition"]
        now = messages.groupBy(*parts).agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        met = ledger.join(now, parts).where("low <= last AND high >= first").select("batch_id").distinct()
        batches = [row[0] for row in met.collect()]
        if batches:
            for path, schema in ((self.paths.log, LOG_SCHEMA), (self.paths.quarantine, QUARANTINE_SCHEMA)):
                seen = read_written(spark, path, schema).where(F.col("batch_id").isin(batches)).select(*MESSAGE_ID)
                messages = messages.join(seen, MESSAGE_ID, "left_anti")
        return messages

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = read_written(spark, self.paths.ledger, LEDGER_SCHEMA).where(F.col("batch_id") < batch_id)
        unseen = self._unseen(batch, ledger)
        # Whole records are moved only here: by id, so that copies meet, and later each record and its number.
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = decode_messages(unseen).drop("value").repartition(n_tasks, *MESSAGE_ID)
        decoded = distinct_messages(dealt).persist(StorageLevel.MEMORY_AND_DISK)
        # Times are taken from the messages as they came, so that values are decoded only once.
        times = unseen.withColumnRenamed("timestamp", "broker_ts")
        try:
            places = with_arrival(decoded.select(*MESSAGE_ID, "broker_ts", "accepted"), ledger, times)
            places, n = positions_and_total(places.where("accepted").select(*MESSAGE_ID, "arrival"), ARRIVAL_ORDER, "_pos")
            before = claim_numbers(spark, self.paths.claims, f"batch {batch_id}", n)
            accepted = decoded.where("accepted").select(*MESSAGE_ID, "broker_ts", *RECORD_FIELDS)
            numbered = accepted.join(places.drop("arrival"), MESSAGE_ID)
            numbered = numbered.withColumn("row_no", F.lit(None).cast("long")).withColumn("seq", F.col("_pos") + before)
            _write_batch(numbered.drop("_pos").coalesce(min(n_tasks, n // FILE_ROWS + 1)), self.paths.log, batch_id)
            _write_batch(decoded.where("NOT accepted").select(*MESSAGE_ID, "broker_ts", "key", "reason"),
                         self.paths.quarantine, batch_id)
            _write_batch(decoded.groupBy("topic", "partition").agg(
                F.min("offset").alias("low"), F.max("offset").alias("high"), F.count_if("accepted").alias("accepted"),
                F.max("broker_ts").alias("peak")),
                self.paths.ledger, batch_id)
        finally:
            decoded.unpersist()
        for name, cut in (milestone_cutoffs(self.expected) if self.expected else {}).items():
            if before < cut <= before + n:
                path = os.path.join(self.paths.snapshots, name)
                write_snapshot(read_written(spark, self.paths.log, LOG_SCHEMA), cut, path)
                if self.on_snapshot:
                    self.on_snapshot(name, path)
        # Last, since the stream is stopped as soon as this is set.
        self.enough = self.limit is not None and before + n >= self.limit


def run_ingest(source: DataFrame, paths: IngestPaths, limit: int | None = None, expected: int | None = None,
               available_now: bool = True, processing_time: str | None = None,
               on_snapshot: Callable[[str, str], None] | None = None):
    """Start the ingest stream; with ``available_now`` it consumes what is there and stops.

    With ``limit`` it stops after the batch that brings the log to that many accepted
    records. The log keeps the whole batch; readers take ``seq <= limit``.
    """
    handler = ListingIngest(paths, limit, expected, on_snapshot)
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now or limit is not None:
        while not query.awaitTermination(1):
            if handler.enough:
                query.stop()
    return query


def read_log(spark: SparkSession, paths: IngestPaths, limit: int | None = None) -> DataFrame:
    """The arrival log, or its first ``limit`` records."""
    log = read_written(spark, paths.log, LOG_SCHEMA)
    return log if limit is None else log.where(F.col("seq") <= limit)


def _append_claimed(records: DataFrame, paths: IngestPaths, claim: str, order_cols: list[str], after: int = 0) -> DataFrame:
    """Append ``records`` to the log in the order of ``order_cols``, once for each ``claim``; returns them as logged."""
    spark = records.sparkSession
    before = claimed(spark, paths.claims, claim)
    log = read_written(spark, paths.log, LOG_SCHEMA)
    if before is None or log.where(F.col("batch_id") == -1 - before).isEmpty():
        if not (n := records.count()):
            return log.where("false")
        before = claim_numbers(spark, paths.claims, claim, n, after)
        rows = assign_positions(records, order_cols, "seq")
        rows = rows.withColumn("seq", F.col("seq") + before).withColumns(
            {x.name: F.lit(None).cast(x.dataType) for x in LOG_SCHEMA if x.name not in (*rows.columns, "batch_id")})
        rows = rows.select(*[c for c in LOG_SCHEMA.names if c != "batch_id"])
        _write_batch(rows, paths.log, -1 - before)  # batches of the stream have numbers from 0 on
        log = read_written(spark, paths.log, LOG_SCHEMA)
    return log.where(F.col("batch_id") == -1 - before)


def load_export(spark: SparkSession, records: DataFrame, paths: IngestPaths, load_id: str, after: int = 0) -> DataFrame:
    """Append an export's ``records`` to the log in the order of ``row_no``, once for each ``load_id``; returns them as logged.

    They are numbered after all that the log holds, and at least after ``after``. The stream numbers on from them.
    """
    return _append_claimed(records.select("row_no", *RECORD_FIELDS), paths, f"export {load_id}", ["row_no"], after)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rejected messages that no replay has repaired.

    The stored table keeps the repaired ones too, since it tells the stream which messages it has read.
    """
    rejected = read_written(spark, paths.quarantine, QUARANTINE_SCHEMA)
    return rejected.join(read_replayed(spark, paths), MESSAGE_ID, "left_anti")


def read_replayed(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The log's records that were repaired from quarantined messages."""
    return read_written(spark, paths.log, LOG_SCHEMA).where("batch_id < 0 AND offset IS NOT NULL")


def replay_quarantine(messages: DataFrame, paths: IngestPaths) -> DataFrame:
    """Repair quarantined messages whose only fault is numbers sent as text, and append them to the log.

    ``messages`` is the topic, which holds the values. Returns the records added, in the order of
    arrival; a second replay finds none left. If one fails halfway and more messages are rejected before the next,
    the numbers that it claimed stay unused. Run it while the stream is stopped, or between its batches.
    """
    spark = messages.sparkSession
    arrivals = with_arrival(distinct_messages(messages.select(*MESSAGE_ID, F.col("timestamp").alias("broker_ts"))))
    faulty = read_quarantine(spark, paths).where(F.col("reason") == WRONG_TYPE).select(*MESSAGE_ID)
    repaired = decode_messages(messages.join(faulty, MESSAGE_ID, "left_semi"), numbers_as_text=True).where("accepted")
    repaired = distinct_messages(repaired.select(*MESSAGE_ID, *RECORD_FIELDS)).join(arrivals, MESSAGE_ID)
    repaired = written(repaired, "repaired")
    return _append_claimed(repaired, paths, f"replay {fingerprint(repaired.select(*MESSAGE_ID))}", ARRIVAL_ORDER)


def finalize_snapshots(spark: SparkSession, paths: IngestPaths, limit: int | None = None,
                       on_snapshot: Callable[[str, str], None] | None = None) -> dict[str, int]:
    """Rewrite the snapshots whose size the records actually received change; nothing when the log is empty."""
    log = read_log(spark, paths, limit)
    n = log.count()
    cuts = third_cutoffs(n) if n else {}
    for name, cut in cuts.items():
        path = os.path.join(paths.snapshots, name)
        if read_written(spark, path, SNAPSHOT_SCHEMA).count() != cut:
            write_snapshot(log, cut, path)
            if on_snapshot:
                on_snapshot(name, path)
    return cuts
