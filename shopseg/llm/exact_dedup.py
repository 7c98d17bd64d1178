"""Groups of equal texts, of which one row each is to stay.

Texts are compared by their whole content three times: among the rows that one task
reads, then, of digests that occur more than once, among rows with the same digest and
salt, and last among the few that each salt has left. So a text that makes up a
third of all rows is spread over all salts, and two texts that share a digest are
still told apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import stored, table

SALTS = 64
LOCAL_BYTES = 32 << 20


def local_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with ``digest``, ``salt``, ``text``, ``id`` and ``n``, one for each text among about 32 megabytes of rows."""

    def merged() -> list[pa.RecordBatch]:
        found = pa.Table.from_batches(held).group_by(["digest", "salt", "text"]).aggregate([("id", "max"), ("n", "sum")])
        return found.select(["digest", "salt", "text", "id_max", "n_sum"]).rename_columns(held[0].schema.names).to_batches()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > LOCAL_BYTES:
            yield from merged()
            held, size = [], 0
    if held:
        yield from merged()


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      digest: Column | None = None) -> DataFrame:
    """``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each row.

    Of rows with equal texts the one with the largest id stays. A missing text is
    empty, and all empty texts are equal. Rows that repeat an id with the same text
    are one group of several rows, all with ``kept`` true if it is the largest: give
    rows a key of their own first if just one may stay. Rows without an id are kept
    only if no row of their group has one; ``keep_id`` is null then. ``digest`` may be any
    column that is equal for equal texts; the SHA-256 of the text by default.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sha = F.sha2(text, 256)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), sha.alias("sha"),
                       (sha if digest is None else digest).alias("digest"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(SALTS)).alias("salt"))

    seen = stored(rows.groupBy("digest", "salt").agg(F.count("*").alias("n")), "digests")
    repeated = seen.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1").select("digest")
    places = stored(seen.join(repeated, "digest").select("digest", "salt"), "repeated-digests")

    local = rows.select("digest", "salt", "text", "id", F.lit(1).cast("long").alias("n"))
    local = local.mapInArrow(local_winners, local.schema)
    # A merge join deals the texts by digest and salt, and the aggregate after it needs them so.
    winners = (local.join(places.hint("merge"), ["digest", "salt"], "left_semi").groupBy("digest", "salt", "text")
               .agg(F.max("id").alias("id"), F.sum("n").alias("n")))
    winners = winners.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"),
                                                    F.collect_set("salt").alias("salts"))
    winners = stored(winners, "equal-texts")
    shared = stored(winners.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"),
                    "digests-of-several-texts").withColumn("shared", F.lit(True))

    # A digest that stands for one text finds its group without the text.
    told = F.when(F.col("shared"), F.col("text")).otherwise("")
    groups = (winners.join(shared, "digest", "left")
              .select("digest", F.explode("salts").alias("salt"), told.alias("told"), "keep_id", "group_size"))
    named = rows.join(shared, "digest", "left").select("id", "sha", "digest", "salt", told.alias("told"))
    found = named.join(groups, ["digest", "salt", "told"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), F.col("sha").alias("text_sha256"))


def find_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: the copy that stays in its place, and how many copies there are."""
    return equal_text_groups(table(spark, tables_dir, "documents"))
