"""Numbers and loads of the arrival log, which a topic stream and catalogue exports write together.

Who wants to add records first claims their numbers in a small table: the next free
ones, or those that it claimed before. So a batch or an export that failed halfway
and runs again gets the same numbers, and no two writers share one. Claims are
made one after the other: load exports while the stream is stopped, or between its
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.sources.tables import read_written

CLAIM = "claim string, before long, n long"


def export_fingerprint(export: DataFrame) -> str:
    """An order-independent fingerprint of an export: row count and sums of two row hashes."""
    cols = [F.col(c) for c in sorted(export.columns)]
    row = export.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("a"),
                     F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("b")).first()
    return f"{row['n']}-{row['a']}-{row['b']}"


def claimed(spark: SparkSession, path: str, claim: str) -> int | None:
    """The number before those of ``claim``, if it was made."""
    claims = read_written(spark, path, spark.createDataFrame([], CLAIM).schema)
    return claims.where(F.col("claim") == claim).agg(F.min("before")).first()[0]


def claim_numbers(spark: SparkSession, path: str, claim: str, n: int, after: int = 0) -> int:
    """The number before the ``n`` that ``claim`` may use: the highest claimed by others, and at least ``after``."""
    before = claimed(spark, path, claim)
    if before is None:
        claims = read_written(spark, path, spark.createDataFrame([], CLAIM).schema)
        before = max(after, claims.agg(F.max(F.col("before") + F.col("n"))).first()[0] or 0)
        spark.createDataFrame([(claim, before, n)], CLAIM).coalesce(1).write.mode("append").parquet(path)
    return before
