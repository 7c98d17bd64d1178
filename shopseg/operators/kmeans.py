"""Distributed k-means (Lloyd's algorithm) for one table or for many groups at once.

Rows never leave their tasks in a single fit. Each round ships the ``k`` centres to
every task as literals, assigns each row to its nearest centre with native arithmetic,
and sums the rows by cluster with a partial-then-final aggregate; only those sums
reach the driver. A grouped fit may have any number of groups, so its centres lie in a
written table that is joined by group key. Spark knows that table's size and
broadcasts it while it is small.

Start centres are drawn by squared distance, with a hash of the row id as the
random number, so the draw does not depend on partitioning. A single fit draws
many candidates in each of a few passes, counts the rows near each, and chooses
among the candidates; the passes do not grow with ``k``. A grouped fit draws one
centre of each group at a time. Or the centres are the first distinct vectors in a given
order. Only distinct vectors become centres, so a group with fewer distinct vectors
gets fewer clusters.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.operators.preparation import z_score
from shopseg.session import written

GROUP = "_g"
VEC = "_z"
CENTRES = "_cents"
NEAR = "_near"

CENTRE_LIST = T.ArrayType(T.StructType([T.StructField("cid", T.IntegerType()),
                                        T.StructField("c", T.ArrayType(T.DoubleType()))]))


@dataclass
class KMeansResult:
    assignments: DataFrame   # input columns + cluster INT + distance DOUBLE
    centres: DataFrame       # group columns + cluster INT + centre ARRAY<DOUBLE> + n_rows BIGINT
    rounds: int
    converged: bool
    scaler: DataFrame | None = None  # group columns + scaler_mean, scaler_std ARRAY<DOUBLE>


def squared_distance_sql(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (acc, v) -> acc + v)"


def squared_distance(a: str, b: str) -> Column:
    """Squared Euclidean distance of two equally long double arrays, given as SQL expressions."""
    return F.expr(squared_distance_sql(a, b))


def nearest_centre(centres: str = CENTRES, vec: str = VEC) -> Column:
    """Struct (d2, cid) of the nearest centre; ties go to the lowest id."""
    d2 = squared_distance_sql("e.c", vec)
    return F.expr(f"array_min(transform({centres}, e -> named_struct('d2', {d2}, 'cid', e.cid)))")


def _uniform(seed: int, step: int, id_cols: list[str]) -> Column:
    """A number in (0, 1) from a hash of the row id: the same on every run and partitioning."""
    h = F.xxhash64(F.lit(seed), F.lit(step), *[F.col(c) for c in id_cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") + 0.5) / float(1 << 53)


def _double_sql(v: float) -> str:
    return f"{float(v)!r}D"


def nearest_of(cents: list[tuple[int, list[float]]]) -> Column:
    """Struct (d2, cid) of the nearest of a few known centres, as plain arithmetic; ties go to the lowest id."""
    near = []
    for cid, centre in cents:
        gaps = [f"({VEC}[{i}] - {_double_sql(v)})" for i, v in enumerate(centre)]
        near.append(f"named_struct('d2', {' + '.join(f'{g} * {g}' for g in gaps)}, 'cid', {int(cid)})")
    return F.expr(f"array_min(array({', '.join(near)}))")


def literal_centres(cents: list[tuple[int, list[float]]]) -> str:
    """The centres as one constant array, for when there are too many to spell out as arithmetic."""
    held = (f"named_struct('cid', {cid}, 'c', array({', '.join(map(_double_sql, c))}))" for cid, c in cents)
    return f"array({', '.join(held)})"


class _DriverCentres:
    """The centres of a single fit, held on the driver between rounds."""

    def __init__(self):
        self.cents: list[tuple[int, list[float]]] = []

    def near(self, rows: DataFrame) -> DataFrame:
        """Rows with the struct ``_near`` (d2, cid) of their nearest centre; none while there is no centre."""
        if self.cents:
            return rows.withColumn(NEAR, nearest_of(self.cents))
        return rows.withColumn(NEAR, F.expr("named_struct('d2', 0D, 'cid', 0)")).where(F.lit(False))


class _TableCentres:
    """The centres of a grouped fit, in a written table joined by group key."""

    def __init__(self):
        self.table: DataFrame | None = None

    def near(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.table, GROUP).withColumn(NEAR, nearest_centre()).drop(CENTRES)


def kmeans(df: DataFrame, features: list[str], id_cols: list[str], group_cols: list[str] | None = None,
           k: int = 3, max_rounds: int | None = 20, seed: int = 42, init: str = "k-means++",
           order_col: str | None = None, standardize: bool = True, tol: float = 0.0,
           relabel: bool = True, start: list[list[float]] | None = None) -> KMeansResult:
    """Cluster ``df`` on ``features`` (per group when ``group_cols`` is given).

    Rows must have no null or NaN feature. With ``standardize`` the vectors are
    z-scores over each group's rows (sample standard deviation; 0 where it is 0
    or undefined). Rounds stop once no centre moves by more than ``tol``, or after
    ``max_rounds``, of which there may be any number if it is None. With ``tol=0`` the
    end is a fixed point, where every row's cluster mean is its nearest mean. With ``relabel``, empty clusters are dropped and the ids
    renumbered 0..m-1 per group. ``init`` is ``"k-means++"`` or ``"first"``
    (the first distinct vectors by ``order_col``). ``start`` gives a single fit its first
    centres; only those missing from ``k`` are chosen.
    """
    spark = df.sparkSession
    group_cols = list(group_cols or [])
    dim = len(features)
    # A struct key is never null, so groups whose key columns are null still match themselves.
    gkey = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.struct(F.lit(0).alias("all"))
    # Whatever it takes to compute the rows is done once, and kept out of the distance formulas.
    base = written(df.withColumn(GROUP, gkey), "kmeans-rows")
    group_type = base.schema[GROUP].dataType

    stats = base.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(features)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(features)])
    first = None
    if group_cols:
        stats = written(stats, "kmeans-scalers")
    else:
        stat_rows = stats.collect()
        stats = spark.createDataFrame(stat_rows, stats.schema)
        first = stat_rows[0] if stat_rows else None
    scaler = stats.select(*[F.col(GROUP)[c].alias(c) for c in group_cols],
                          F.array(*[F.col(f"_m{i}") for i in range(dim)]).alias("scaler_mean"),
                          F.array(*[F.col(f"_s{i}") for i in range(dim)]).alias("scaler_std"))
    if standardize:
        if first:
            vec = F.array(*[z_score(c, first[f"_m{i}"], first[f"_s{i}"]) for i, c in enumerate(features)])
            base = base.withColumn(VEC, vec)
        else:
            joined = base.join(stats, GROUP)
            vec = F.array(*[z_score(c, F.col(f"_m{i}"), F.col(f"_s{i}")) for i, c in enumerate(features)])
            base = joined.withColumn(VEC, vec).drop("_n", *[f"_m{i}" for i in range(dim)],
                                                    *[f"_s{i}" for i in range(dim)])
    else:
        base = base.withColumn(VEC, F.array(*[F.col(c).cast("double") for c in features]))

    keep = [GROUP, VEC] + [c for c in id_cols if c not in (GROUP, VEC)]
    if order_col and order_col not in keep:
        keep.append(order_col)
    rows = base.select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    store = _TableCentres() if group_cols else _DriverCentres()
    if start:
        store.cents = list(enumerate(start))
    try:
        _seed_centres(rows, store, k, init, seed, id_cols, order_col, dim)
        rounds, converged = 0, False
        while not converged and (max_rounds is None or rounds < max_rounds):
            moved = _lloyd_round(rows, store, dim)
            rounds, converged = rounds + 1, moved is None or moved <= tol * tol
        assigned = (store.near(base).withColumn("cluster", F.col(NEAR)["cid"])
                    .withColumn("distance", F.sqrt(F.col(NEAR)["d2"])).drop(NEAR))
        assignments, centres = _finish(spark, assigned, store, group_type, group_cols, relabel)
        assignments = assignments.select(*df.columns, "cluster", "distance")
        return KMeansResult(assignments, centres, rounds, converged, scaler)
    finally:
        rows.unpersist()


#: Passes that draw candidates, and candidates that each draws for every centre asked for.
SEED_PASSES, SEED_CANDIDATES = 2, 2


def _seed_in_parallel(rows: DataFrame, k: int, seed: int, id_cols: list[str]) -> list[tuple[int, list[float]]]:
    """Up to ``k`` distinct start centres, after as many passes for few centres as for many.

    Ordering rows by ``log(u) / weight`` and taking the first ones is a weighted draw without replacement.
    """
    def draw(step: int, n: int, near: DataFrame, weight: Column) -> None:
        found = near.orderBy(F.desc(F.log(_uniform(seed, step, id_cols)) / weight)).select(VEC).limit(n).collect()
        held.update(dict.fromkeys(tuple(r[0]) for r in found))

    def nearest() -> DataFrame:
        return rows.withColumn(NEAR, nearest_centre(literal_centres(list(enumerate(held)))))

    held: dict[tuple, None] = {}
    draw(0, 1, rows, F.lit(1.0))
    if not held:
        return []
    for step in range(1, SEED_PASSES + 1):
        draw(step, SEED_CANDIDATES * k, nearest().where(F.col(NEAR)["d2"] > 0), F.col(NEAR)["d2"])
    near = dict(nearest().groupBy(F.col(NEAR)["cid"]).count().collect())
    candidates = [(c, near.get(i, 0)) for i, c in enumerate(held)]

    dice, chosen = random.Random(seed), []
    gaps = [1.0] * len(candidates)
    while len(chosen) < k and any(gaps):
        # Each candidate stands for the rows near it, and for one at least.
        chosen.append(dice.choices(candidates, [g * max(n, 1) for g, (_, n) in zip(gaps, candidates, strict=True)])[0][0])
        gaps = [min(sum((x - y) ** 2 for x, y in zip(c, other, strict=True)) for other in chosen) for c, _ in candidates]
    return [(i, list(c)) for i, c in enumerate(chosen)]


def _seed_centres(rows, store, k, init, seed, id_cols, order_col, dim) -> None:
    if isinstance(store, _DriverCentres) and not store.cents and init != "first":
        store.cents = _seed_in_parallel(rows, k, seed, id_cols)
    chosen = len(store.cents) if isinstance(store, _DriverCentres) else 0
    for j in range(chosen, k):
        if j == 0:
            cand, weight = rows, F.lit(1.0)
        else:
            cand = store.near(rows).withColumn("_d2", F.col(NEAR)["d2"]).where(F.col("_d2") > 0)
            weight = F.col("_d2")
        if init == "first":
            pick = cand.groupBy(GROUP).agg(F.min_by(VEC, F.col(order_col)).alias("_c"))
        else:
            pick = cand.groupBy(GROUP).agg(F.max_by(VEC, F.log(_uniform(seed, j, id_cols)) / weight).alias("_c"))
        if isinstance(store, _DriverCentres):
            store.cents += [(j, list(r["_c"])) for r in pick.collect()]
        else:
            entry = F.array(F.struct(F.lit(0).alias("cid"), F.col("_c").alias("c"))).cast(CENTRE_LIST)
            if store.table is None:
                nxt = pick.select(GROUP, entry.alias(CENTRES))
            else:
                grown = F.concat(F.col(CENTRES), F.array(F.struct(F.size(CENTRES).cast("int").alias("cid"),
                                                                  F.col("_c").alias("c"))))
                nxt = (store.table.join(pick, GROUP, "left")
                       .select(GROUP, F.when(F.col("_c").isNull(), F.col(CENTRES)).otherwise(grown)
                               .cast(CENTRE_LIST).alias(CENTRES)))
            store.table = written(nxt, "kmeans-centres")


def _lloyd_round(rows: DataFrame, store, dim: int) -> float | None:
    """One assign-and-average round; returns the largest squared move of any centre."""
    assigned = store.near(rows).select(GROUP, F.col(NEAR)["cid"].alias("cid"), VEC)
    means = assigned.groupBy(GROUP, "cid").agg(F.array(*[F.avg(F.col(VEC)[i]) for i in range(dim)]).alias("_m"))
    if isinstance(store, _DriverCentres):
        new = {r["cid"]: list(r["_m"]) for r in means.collect()}
        updated = [(cid, new.get(cid, old)) for cid, old in store.cents]  # a centre without rows stays where it is
        moved = max((sum((a - b) ** 2 for a, b in zip(m, old, strict=True))
                     for (_, m), (_, old) in zip(updated, store.cents, strict=True)), default=0.0)
        store.cents = updated
        return moved
    old = store.table.select(GROUP, F.inline(CENTRES))
    merged = old.join(means, [GROUP, "cid"], "left").select(
        GROUP, "cid", F.coalesce("_m", "c").alias("c"),
        squared_distance("coalesce(_m, c)", "c").alias("_mv"))
    nxt = written(merged.groupBy(GROUP).agg(
        F.array_sort(F.collect_list(F.struct("cid", "c"))).cast(CENTRE_LIST).alias(CENTRES),
        F.max("_mv").alias("_moved")), "kmeans-centres")
    store.table = nxt.select(GROUP, CENTRES)
    return nxt.agg(F.max("_moved")).first()[0]


def _finish(spark, assigned: DataFrame, store, group_type, group_cols: list[str], relabel: bool):
    """Counts per cluster, optional relabelling to 0..m-1 without empty clusters, and the centre table."""
    counts = assigned.groupBy(GROUP, "cluster").agg(F.count(F.lit(1)).alias("n_rows"))
    schema = T.StructType([T.StructField(GROUP, group_type), T.StructField("cluster", T.IntegerType()),
                           T.StructField("centre", T.ArrayType(T.DoubleType())),
                           T.StructField("n_rows", T.LongType()), T.StructField("_new", T.IntegerType())])
    if isinstance(store, _DriverCentres):
        n = {r["cluster"]: r["n_rows"] for r in counts.collect()}
        held = [(cid, vec) for cid, vec in store.cents if n.get(cid) or not relabel]
        out = [((0,), cid, vec, n.get(cid, 0), i if relabel else cid) for i, (cid, vec) in enumerate(held)]
        table = spark.createDataFrame(out, schema)
        mapping = F.broadcast(table.select(GROUP, "cluster", "_new"))  # k rows
    else:
        flat = store.table.select(GROUP, F.inline(CENTRES)).withColumnRenamed("cid", "cluster").withColumnRenamed(
            "c", "centre")
        table = flat.join(counts, [GROUP, "cluster"], "left").fillna(0, ["n_rows"])
        if relabel:
            table = table.where(F.col("n_rows") > 0)
            table = table.withColumn("_new", F.expr(f"cast(rank() over (partition by {GROUP} order by cluster) - 1 as int)"))
        else:
            table = table.withColumn("_new", F.col("cluster"))
        table = written(table, "kmeans-clusters")
        mapping = table.select(GROUP, "cluster", "_new")
    if relabel:
        assigned = assigned.join(mapping, [GROUP, "cluster"]).drop("cluster").withColumnRenamed("_new", "cluster")
    centres = table.select(*[F.col(GROUP)[c].alias(c) for c in group_cols], F.col("_new").alias("cluster"),
                           "centre", F.col("n_rows").cast("bigint"))
    return assigned, centres
