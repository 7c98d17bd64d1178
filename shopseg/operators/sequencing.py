"""Gap-free positions in a total order, batches and cumulative snapshots, without a single-task sort.

A global ``row_number()`` moves every row into one task. Here Spark deals the
rows to tasks by ranges of all order columns together, so rows that tie in the
first one are spread too. Each task sorts its range and numbers it while writing
it; the positions follow from how many rows the earlier ranges hold. Since the
numbered rows lie in a written table, a lost executor changes no number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.session import written

_ROW = "_row"
#: ``monotonically_increasing_id`` has the task above this many bits and the row within it below.
_TASK_BITS = 33


def written_in_order(df: DataFrame, order_cols: list[str], n_ranges: int | None = None) -> DataFrame:
    """``df`` written range by range, with ``_row``: the range, and the row's place in it counted from 0."""
    if n_ranges is None:
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    dealt = df.repartitionByRange(n_ranges, *order).sortWithinPartitions(*order)
    return written(dealt.withColumn(_ROW, F.monotonically_increasing_id()), "ordered-rows")


def assign_positions(df: DataFrame, order_cols: list[str], out_col: str = "position",
                     n_ranges: int | None = None) -> DataFrame:
    """Add 1-based positions by ``order_cols`` (which must be unique per row), gap-free, nulls first.

    Costs one shuffle and one write of ``df``: select only the columns that are needed.
    """
    return positions_and_total(df, order_cols, out_col, n_ranges)[0]


def positions_and_total(df: DataFrame, order_cols: list[str], out_col: str = "position",
                        n_ranges: int | None = None) -> tuple[DataFrame, int]:
    """``assign_positions`` plus the total row count, which the counts of the ranges give for free."""
    rows = written_in_order(df, order_cols, n_ranges)
    task = F.shiftright(_ROW, _TASK_BITS).cast("int")
    counts = dict(rows.groupBy(task).count().collect())  # a row for each range
    offsets, total = [], 0
    for i in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(i, 0)
    before = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), task + 1)
    place = F.col(_ROW).bitwiseAND(F.lit((1 << _TASK_BITS) - 1))
    return rows.withColumn(out_col, before + place + 1).drop(_ROW), total


def batch_numbers(position: Column | str, size: int) -> Column:
    """Batch of a 1-based position for fixed-size consecutive batches."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.floor((p - 1) / F.lit(size)) + 1).cast("bigint")


SNAPSHOT_NAMES = ["small", "medium", "full"]


def third_cutoffs(n: int) -> dict[str, int]:
    """Sizes of the cumulative snapshots of ``n`` rows: ceil(n/3), min(2*ceil(n/3), n) and n."""
    t = math.ceil(n / 3)
    return {"small": t, "medium": min(2 * t, n), "full": n}


def milestone_cutoffs(expected: int) -> dict[str, int]:
    """Positions at which a stream expecting ``expected`` records cuts its early snapshots."""
    return {"small": math.ceil(expected / 3), "medium": math.ceil(2 * expected / 3)}


def explode_snapshots(positioned: DataFrame, cutoffs: dict[str, int], position_col: str = "position",
                      out_col: str = "snapshot") -> DataFrame:
    """One row per (snapshot, row) for every snapshot whose cutoff covers the row's position."""
    p = F.col(position_col)
    names = F.array(*[F.when(p <= F.lit(cutoffs[s]), F.lit(s)) for s in SNAPSHOT_NAMES if s in cutoffs])
    return (positioned.withColumn(out_col, F.explode(F.filter(names, lambda x: x.isNotNull())))
            .where(F.col(out_col).isNotNull()))


#: Positions of the log that one task goes through for a series.
STRETCH = 100_000


def with_previous(rows: DataFrame, series: list[str], value: str, out_col: str, order: str = "arrival_seq") -> DataFrame:
    """Adds the ``value`` of the row before, by the whole number ``order``, in the same series; null for its first.

    It is looked up within a stretch of the order, and for the first row of a stretch
    among the last values of earlier ones. So a series with very many rows is spread over
    many tasks. ``value`` must not be null.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(order) / STRETCH))
    last = rows.groupBy(*series, "_stretch").agg(F.max_by(value, order).alias("_last"))
    carried = F.lag("_last").over(Window.partitionBy(*series).orderBy("_stretch"))
    before = F.lag(value).over(Window.partitionBy(*series, "_stretch").orderBy(order))
    return (rows.join(last.withColumn("_carried", carried).drop("_last"), [*series, "_stretch"])
            .withColumn(out_col, F.coalesce(before, "_carried")).drop("_stretch", "_carried"))
