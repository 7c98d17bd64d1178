"""The listing topic: Kafka source and sink options, and a file-based stand-in with the same envelope.

Records are keyed by product id and carry the record as UTF-8 JSON. The
envelope columns are those of Spark's Kafka source: key, value, topic,
partition, offset, timestamp. Where no broker is at hand, the same envelope
stored as Parquet files is read as a file stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators.sequencing import assign_positions
from shopseg.schema import ENVELOPE_SCHEMA


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None, extra: dict | None = None) -> DataFrame:
    """Subscribe to the topic from the earliest offset on first start (the checkpoint resumes later runs)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish(messages: DataFrame, bootstrap_servers: str, topic: str, acks: str = "all") -> None:
    """Write keyed messages (``key``, ``value`` binary) to the topic; a failed send fails the job."""
    (messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).option("kafka.acks", acks).save())


def publish_to_files(messages: DataFrame, folder: str, topic: str, order_col: str, partitions: int = 6) -> None:
    """Write keyed messages to a folder with the topic's envelope, each key's in order of ``order_col``."""
    partition = F.pmod(F.hash("key"), F.lit(partitions))
    placed = assign_positions(messages.select("key", "value", F.col(order_col).alias("_at")), ["_at"], "offset")
    (placed.select("key", "value", F.lit(topic).alias("topic"), partition.alias("partition"), "offset",
                   F.current_timestamp().alias("timestamp")).write.parquet(folder))


def envelope_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read envelope rows stored as Parquet as a stream.

    Files say nothing of the order of their messages, so all that are there come in
    one batch, which is then put in order. Only give ``files_per_trigger`` if files were
    written in that order.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
