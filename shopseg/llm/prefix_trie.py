"""The openings that conversations share, as a tree whose nodes are sequences of first turns.

Texts are hashed where they lie and never travel. The key of a sequence joins the
hashes of its turns with their places, so one running aggregate gives the keys of all
openings of a conversation. Identical conversations collapse into one weighted
sequence. A sequence that is no opening of another is a leaf. All else is summed over
the openings of the distinct sequences.

Each node is owned by the sequence with its smallest conversation. The nodes that a
sequence owns are the last ones on its way down, so sums over a subtree are sums, over
the sequences through a node, of what they own below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.llm.common import stored, with_totals

NODE = ["depth", "key1", "key2"]


def half(digest: Column, start: int) -> Column:
    """16 hexadecimal digits of ``digest`` as a long."""
    return F.conv(F.substring(digest, start, 16), 16, -10).cast("long")


def openings(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and number of first turns, none included.

    ``depth`` and the keys name the sequence, ``size`` is the UTF-8 length of its last text.
    """
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    rows = rows.select("conv_id", "turn", "size", half(F.col("digest"), 1).alias("h1"), half(F.col("digest"), 17).alias("h2"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    rows = rows.withColumn("depth", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv_id", "depth", F.bit_xor(F.xxhash64("depth", "h1", "h2")).over(so_far).alias("key1"),
                       F.bit_xor(F.xxhash64("h2", "depth", "h1")).over(so_far).alias("key2"), "size")
    ids = turns.select("conv_id") if others is None else turns.select("conv_id").union(others.select("conv_id"))
    roots = ids.distinct().selectExpr("conv_id", "0 as depth", "0L as key1", "0L as key2", "0 as size")
    return stored(roots.union(rows), "openings")


def prefix_trie(turns: DataFrame, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``others`` may name conversations
    without turns in a column ``conv_id``. Turns are ordered by ``turn``, missing ones first, and
    ties by a hash of their content. Missing roles and texts are empty. Repeated rows are turns of their
    own. Turns without a conversation make up one that has no id. No conversation gives no nodes.

    A node is named by ``depth``, ``key1`` and ``key2``. It has ``conv_id``, its smallest conversation,
    ``parent_conv_id``, that of the node above, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_bytes``: what storing each text below and at the node once, not once a conversation, saves.
    """
    opened = openings(turns, others)
    ends = stored(opened.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*"), "ends")
    sequences = ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("first"))

    walked = opened.join(sequences.select("first", "weight", F.col("depth").alias("length")),
                         F.col("conv_id").eqNullSafe(F.col("first")))
    walked = stored(walked.drop("conv_id"), "distinct-sequences")
    inner = walked.where("depth < length").select(*NODE).distinct()
    leaves = walked.where("depth = length").join(inner, NODE, "left_anti").select("first", F.lit(1).alias("leaf"))
    walked = walked.join(leaves.withColumnRenamed("first", "leaf_of"), F.col("first").eqNullSafe(F.col("leaf_of")), "left")
    walked = stored(walked.drop("leaf_of"), "sequences-with-leaves")

    walked = with_totals(walked, NODE, "first", {"n_convs": (F.sum, "weight"), "conv_id": (F.min, "first"),
                                                 "n_leaves": (F.sum, "leaf")})
    owned = F.col("conv_id").eqNullSafe(F.col("first"))
    down = Window.partitionBy("first").orderBy("depth")
    up = Window.partitionBy("first").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = walked.select(*NODE, "conv_id", "n_convs", "n_leaves", F.lag("conv_id").over(down).alias("parent_conv_id"),
                           F.lead(owned.cast("int"), 1, 0).over(down).alias("child"),
                           F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)).over(up).alias("saved"))
    nodes = walked.groupBy(*NODE).agg(*(F.max(x).alias(x) for x in ("conv_id", "parent_conv_id", "n_convs", "n_leaves")),
                                      F.sum("child").alias("n_children"), F.sum("saved").alias("saved_bytes"))
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in order, joined by commas.

    A task reads the sorted ids one after the other and holds no list of them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *at, conv in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if at != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256(b"%d" % conv)
                else:
                    digest.update(b",%d" % conv)
            yield rows_of(done)
        if node:
            yield rows_of([(*node, digest.hexdigest())])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], schema)

    schema = pa.schema([("depth", pa.int32()), ("key1", pa.int64()), ("key2", pa.int64()), ("ends_sha256", pa.string())])
    ordered = ends.where("conv_id is not null").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(read, "depth int, key1 long, key2 long, ends_sha256 string")


def trie_report(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree, with the digest of the conversations that end at each."""
    nodes, ends = prefix_trie(turns, others)
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(end_digests(ends), NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"))
