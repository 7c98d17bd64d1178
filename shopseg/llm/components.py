"""Connected components of links between ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.llm.common import stored


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that the links name, and the least id that each is connected to."""
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(ids))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return ids, ids[root]


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the least id it is connected to, for ids with a smaller one in their component.

    ``links`` has the id columns ``a`` and ``b``. Each round links every id's neighbours to the
    least of them, first the larger ones, then the smaller ones, until each id is linked
    to its root alone; the rounds grow with the logarithm of a component's size. An
    id with very many links costs no task more than others: its least neighbour
    is found with partial sums, and joined from a written table.
    """
    turned = F.col("a") < F.col("b")
    edges = stored(links.where("a != b").select(F.when(turned, F.col("b")).otherwise(F.col("a")).alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while (now := edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        edges = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .distinct(), "links")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
        rest = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(rest.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
