"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    Spark also knows the size of a written table, so it broadcasts only small ones.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_count(rows: DataFrame, size: F.Column, per_group: int) -> int:
    """How many groups of about ``per_group`` the summed ``size`` of all rows makes.

    There are at least as many groups as shuffle partitions, so that small inputs spread too.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total) // per_group + 1)


def one_by_one(files: DataFrame, column: str) -> DataFrame:
    """``files`` dealt by ``column`` to as many tasks as it has values, so that each task reads a file or so."""
    return files.repartition(max(1, files.select(column).distinct().count()), F.col(column))


def with_totals(rows: DataFrame, keys: list[str], spread: str, totals: dict[str, tuple[Callable[[str], Column], str]],
                parts: int = 64) -> DataFrame:
    """``rows`` with sums, least or greatest values over all rows of their keys, null where a key column is null.

    ``totals`` names each new column, its aggregate and its input. Rows of one key are dealt to
    ``parts`` by the column ``spread``. Totals of the parts are added up and sent back to the
    parts, and from there to the rows. So no task gets all rows of a key that holds many.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(spread), F.lit(parts)))
    by_part = stored(rows.groupBy(*keys, "part").agg(*(f(x).alias(name) for name, (f, x) in totals.items())), "partial-totals")
    whole = by_part.groupBy(*keys).agg(*(f(name).alias(name) for name, (f, _) in totals.items()))
    return rows.join(by_part.select(*keys, "part").join(whole, keys), [*keys, "part"], "left").drop("part")
