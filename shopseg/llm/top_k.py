"""Exact search for the rows with the highest inner products, by reading sorted lists from their best ends.

A block of candidates is kept as one sorted list for each dimension. A query reads its
lists entry by entry, each from the end that adds most to the score: the largest values first
if the query's component is positive, else the smallest. For a row that was met, the known
components count fully; each unknown one adds at least the list's last value and at most the
value that the list has reached. A row that no list has shown yet is an outsider, whose score is at
most the sum of the values reached. Reading stops once ``k`` rows are sure to beat every outsider.
Then the scores of those rows are resolved that may still be among the best. Few entries are read
if some components matter much more than others; if all matter alike, every row is soon met
in some list and nothing is ruled out. So reading also ends where going on would cost more than
resolving every score that is still open, those of outsiders included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import table

CANDIDATES, QUERIES = 8192, 1024
#: Entries of each list that are read before the first look at the bounds; each next look is at four times the depth.
FIRST_READ = 16
#: An entry read in the order of its list costs about as much as this many in the order of the rows.
READ_COST = 32
#: Queries whose scores are resolved together.
TOGETHER = 64


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    sizes = np.array([len(x) for x in vectors], np.int64)
    out[np.arange(width) < sizes[:, None]] = np.concatenate(
        [x.flatten().to_numpy(zero_copy_only=False) for x in vectors.chunks] or [[]])
    return out


class SortedLists:
    """The components of a block of rows, one sorted list for each dimension."""

    def __init__(self, rows: np.ndarray):
        values = np.ascontiguousarray(rows.T)
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)
        self.entries_read = 0

    def may_qualify(self, query: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` best; ``own`` rows are none. Ties count as qualified."""
        n = self.order.shape[1]
        lists = np.flatnonzero(query)[:, None]  # the others add nothing to any score
        weights, from_top = query[lists], query[lists] > 0
        least = weights * self.values[lists, np.where(from_top, 0, n - 1)]
        lower, met = np.full(n, least.sum()), np.zeros(n, bool)
        seen: list[np.ndarray] = []
        read, reach, outsiders, sure = 0, np.zeros(len(lists)), np.inf, -np.inf
        while len(lists) and sure <= outsiders and read < min(n, max(n / READ_COST, FIRST_READ)):
            depth = np.arange(read, min(n, max(FIRST_READ, 4 * read)))
            at = np.where(from_top, n - 1 - depth, depth)
            rows, gains = self.order[lists, at], weights * self.values[lists, at] - least
            lower += np.bincount(rows.ravel(), gains.ravel(), n)
            met[rows] = True
            seen.append(rows)
            self.entries_read += rows.size
            # The next entry of a list adds at most as much as its last one read.
            read, reach = read + len(depth), gains[:, -1]
            outsiders = least.sum() + reach.sum() if not met.all() else -np.inf
            sure = np.partition(np.where(own, -np.inf, lower), n - k)[n - k] if n >= k else -np.inf
        upper = lower + reach.sum()
        for rows in seen:
            upper -= np.bincount(rows.ravel(), np.repeat(reach, rows.shape[1]), n)
        return np.flatnonzero(~own & (upper >= sure))


def best_of_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a block for each query, ties to the smaller id."""
    out: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(rows):
        rows = rows.sort_by("id")
        width = max(len(x) for t in (queries, rows) for x in t.column("vector"))
        query_ids, ids = (t.column("id").to_numpy() for t in (queries, rows))
        q, r = matrix(queries.column("vector"), width), matrix(rows.column("vector"), width)
        lists = SortedLists(r)
        for i, query_id in enumerate(query_ids):
            if i % TOGETHER == 0:
                found = [lists.may_qualify(x, ids == own, k) for x, own in zip(q[i:i + TOGETHER], query_ids[i:], strict=False)]
                # Where little is ruled out, the scores of several queries are resolved by one product.
                wide = [j for j, at in enumerate(found) if 8 * len(at) > len(r)]
                resolved = dict(zip(wide, q[i:i + TOGETHER][wide] @ r.T, strict=True))
            j = i % TOGETHER
            at = found[j]
            scores = (resolved[j][at] if j in resolved else r[at] @ q[i]).astype(np.int64)
            if len(at) > k:
                good = scores >= np.partition(scores, len(at) - k)[len(at) - k]
                at, scores = at[good], scores[good]
            best = np.argsort(-scores, kind="stable")[:k]
            out.append((np.full(len(best), query_id), ids[at[best]], scores[best]))
    parts = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "row_id", "score"), parts, strict=True)))


def top_k(queries: DataFrame, rows: DataFrame, k: int, id_col: str, vector_col: str) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``row_id`` and ``score`` of each query's ``k`` best rows.

    Vectors are arrays of integers, whose scores must stay under 2**53; a shorter one
    counts as if it ended in zeros. Ties go to the smaller id. A row is no result of a
    query with its own id. Rows without an id or a vector, or with a missing
    component, take no part; of repeated rows each is a result. Every block of queries meets every block of rows once.
    """
    vector = F.col(vector_col)

    def dealt(df: DataFrame, per_block: int) -> tuple[DataFrame, int]:
        df = df.select(F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
        df = df.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
        blocks = df.count() // per_block + 1
        return df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), blocks

    (queries, n), (rows, m) = dealt(queries, QUERIES), dealt(rows, CANDIDATES)
    met_queries = queries.withColumn("pair", F.explode(F.expr(f"transform(sequence(0L, {m - 1}L), x -> block * {m} + x)")))
    met_rows = rows.withColumn("pair", F.explode(F.expr(f"transform(sequence(0L, {n - 1}L), x -> x * {m} + block)")))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return best_of_block(queries, rows, k)

    found = (met_queries.drop("block").groupBy("pair").cogroup(met_rows.drop("block").groupBy("pair"))
             .applyInArrow(search, "query_id long, row_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "row_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for each twentieth one, in steps of 1/64."""
    vectors = table(spark, tables_dir, "embeddings").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))")
    steps = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("steps"))
    found = top_k(steps.where("vec_id % 20 = 0"), steps, 20, "vec_id", "steps")
    return found.withColumnRenamed("row_id", "vec_id")
