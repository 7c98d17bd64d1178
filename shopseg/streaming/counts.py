"""Streams over the listing topic whose state outlives a batch: distinct messages, and counts by time.

Spark's state store remembers which messages were read and what was counted, so a
message read again in a later batch changes nothing, a late message counts in its own
window, and a restart goes on from the checkpoint. Counts are kept by window and
product, which makes the number of distinct products exact and spreads a busy window
over many tasks. Each batch writes the counts that it changed; a replayed batch
writes the same ones again.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from shopseg.operators.messages import MESSAGE_ID, decode_messages
from shopseg.sources.tables import read_written

PROGRESS = "listing_progress"


def distinct_stream(source: DataFrame, forget_after: str | None = None) -> DataFrame:
    """Decoded messages of the stream ``source``, each once, whichever batches read it.

    The state store keeps the id of every message. With ``forget_after``, such as ``"7 days"``, it
    drops those whose broker time is that far behind the latest; messages that come
    later still are then left out.
    """
    decoded = decode_messages(source).drop("value", "key")
    if forget_after is None:
        return decoded.dropDuplicates(MESSAGE_ID)
    return decoded.withWatermark("broker_ts", forget_after).dropDuplicatesWithinWatermark(MESSAGE_ID)


def start_rows(rows: DataFrame, folder: str) -> StreamingQuery:
    """Append the rows of a stream to the table in ``folder``, each exactly once, and stop when all input is read."""
    return (rows.writeStream.format("parquet").option("path", f"{folder}/table")
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())


class RunningCounts:
    """Totals of a stream by ``keys``, updated batch by batch and readable at any time.

    ``keys`` and ``totals`` name columns of ``messages`` (see ``distinct_stream``) and aggregates over them. All lie in ``folder``.
    """

    def __init__(self, messages: DataFrame, keys: dict[str, Column], totals: dict[str, Column], folder: str):
        watched = messages.observe(PROGRESS, F.count("*").alias("messages"), F.count_if("accepted").alias("accepted"),
                                   F.max("broker_ts").alias("latest"))
        self.spark, self.folder, self.keys, self.totals = messages.sparkSession, folder, list(keys), list(totals)
        self.counts = watched.groupBy(*(c.alias(name) for name, c in keys.items())).agg(
            *(c.alias(name) for name, c in totals.items()))

    def start(self, **trigger) -> StreamingQuery:
        """Start or go on counting, by default until all input is read."""
        def write(changed: DataFrame, batch_id: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.folder}/counts/batch_id={batch_id}")

        return (self.counts.writeStream.outputMode("update").foreachBatch(write)
                .option("checkpointLocation", f"{self.folder}/checkpoint").trigger(**trigger or {"availableNow": True}).start())

    def read(self) -> DataFrame:
        """The latest totals of each key."""
        schema = self.counts.schema
        written = read_written(self.spark, f"{self.folder}/counts", type(schema)(schema.fields).add("batch_id", "long"))
        latest = written.groupBy(*self.keys).agg(F.max_by(F.struct(*self.totals), "batch_id").alias("latest"))
        return latest.select(*self.keys, "latest.*")


class LiveProgress(StreamingQueryListener):
    """How many distinct messages running counts have read so far, and the latest broker time, while they run.

    Add it to ``spark.streams`` before the start. It sums what each batch observes, so it starts at zero with each new listener.
    """

    def __init__(self):
        self.messages, self.accepted, self.latest, self.batches = 0, 0, None, 0
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        self.ended.clear()

    def onQueryProgress(self, event) -> None:
        seen = event.progress.observedMetrics.get(PROGRESS)
        if seen is not None and seen["messages"]:
            self.messages += seen["messages"]
            self.accepted += seen["accepted"]
            self.latest = max(filter(None, (self.latest, seen["latest"])), default=None)
            self.batches += 1

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()
