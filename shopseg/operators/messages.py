"""Operators over the listing topic's messages: distinct reads, decoding, quarantine, copies, arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopseg.functions.messages import utf8_text, with_decoded
from shopseg.operators.sequencing import positions_and_total
from shopseg.schema import RECORD_FIELDS

MESSAGE_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["arrival", "partition", "offset"]
STRETCH = 100_000


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop re-reads: rows repeating an earlier (topic, partition, offset) are copies and count once."""
    return messages.dropDuplicates(MESSAGE_ID)


def decode_messages(messages: DataFrame, numbers_as_text: bool = False) -> DataFrame:
    """Envelope columns plus ``reason``, ``accepted`` and the 17 record fields (null when rejected).

    With ``numbers_as_text`` a number may also be JSON text. The broker time stays as ``broker_ts``; ``timestamp`` is the record's own field.
    """
    env = messages.withColumnRenamed("timestamp", "broker_ts")
    return with_decoded(env, numbers_as_text=numbers_as_text)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected messages with key as text, broker time and reason, for inspection and replay."""
    return decoded.where(~F.col("accepted")).select(
        "partition", "offset", utf8_text("key").alias("key"), F.col("broker_ts").alias("timestamp"), "reason")


def with_arrival(messages: DataFrame, earlier: DataFrame | None = None, times: DataFrame | None = None) -> DataFrame:
    """Add ``arrival``: the latest broker time in the message's partition up to its offset.

    The running maximum is taken within stretches of ``STRETCH`` offsets and carried
    on from the stretches before, so no task holds a whole partition. ``earlier`` has the
    latest time so far (``peak``) of each topic and partition, if a stream goes on. ``times`` are the
    same messages where their broker times cost less to read, such as before decoding.
    """
    parts = ["topic", "partition"]
    stretch = F.floor(F.col("offset") / STRETCH)
    times = (messages if times is None else times).withColumn("_stretch", stretch)
    messages = messages.withColumn("_stretch", stretch)
    before = Window.partitionBy(*parts).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    peaks = times.groupBy(*parts, "_stretch").agg(F.max("broker_ts").alias("_peak"))
    peaks = peaks.withColumn("_peak", F.max("_peak").over(before))
    if earlier is not None:
        peaks = (peaks.join(earlier.groupBy(*parts).agg(F.max("peak").alias("_so_far")), parts, "left")
                 .withColumn("_peak", F.greatest("_peak", "_so_far")).drop("_so_far"))
    within = Window.partitionBy(*parts, "_stretch").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return (messages.join(peaks, [*parts, "_stretch"])
            .withColumn("arrival", F.greatest("_peak", F.max("broker_ts").over(within))).drop("_stretch", "_peak"))


def accepted_in_arrival_order(decoded: DataFrame, limit: int | None = None) -> DataFrame:
    """Accepted records numbered 1, 2, 3, ... by (arrival, partition, offset), optionally only the first ``limit``."""
    acc = with_arrival(decoded).where(F.col("accepted")).select("partition", "offset", "broker_ts", "arrival",
                                                                *RECORD_FIELDS)
    numbered, _ = positions_and_total(acc, ARRIVAL_ORDER, "seq")
    if limit is not None:
        numbered = numbered.where(F.col("seq") <= F.lit(limit))
    return numbered


def collapse_copies(messages: DataFrame) -> DataFrame:
    """Groups of byte-identical (partition, key, value) messages: first offset, copies and last offset."""
    def digest(c: str):
        return F.sha2(c, 256)

    return messages.groupBy("partition", digest("key").alias("_k"), digest("value").alias("_v")).agg(
        F.first("key").alias("key"), F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"),
        F.max("offset").alias("last_offset")).drop("_k", "_v")


def latest_per_product(records: DataFrame, order_col: str = "seq") -> DataFrame:
    """Each product's record with the highest ``order_col`` (a partial aggregate, so a hot product is cheap)."""
    fields = [c for c in RECORD_FIELDS if c != "product_id"]
    latest = records.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max_by(F.struct(order_col, *fields), order_col).alias("_r"))
    return latest.select("product_id", *[F.col(f"_r.{c}").alias(c) for c in [order_col] + fields])
