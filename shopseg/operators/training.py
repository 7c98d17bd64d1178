"""Training and profiling of segment models on prepared features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.operators.kmeans import KMeansResult, kmeans
from shopseg.schema import TRAINING_FEATURES

PROFILE_FEATURES = TRAINING_FEATURES


def profile_clusters(assignments: DataFrame, features: list[str] = PROFILE_FEATURES,
                     group_cols: list[str] | None = None) -> DataFrame:
    """Per cluster: row count and the mean of each feature in original units (one partial+final aggregate)."""
    keys = list(group_cols or []) + ["cluster"]
    return assignments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in features])


def train_segments(prepared: DataFrame, id_cols: list[str], features: list[str] = TRAINING_FEATURES,
                   group_cols: list[str] | None = None, k: int = 3, seed: int = 42,
                   max_rounds: int | None = None, tol: float = 1e-6) -> tuple[DataFrame, KMeansResult]:
    """Standardise, cluster and profile; returns one row per (group, cluster) and the fit.

    The rounds continue until no centre moves by more than ``tol``, however many that takes
    unless ``max_rounds`` is given, so every centre is the mean of its rows.
    """
    group_cols = list(group_cols or [])
    fit = kmeans(prepared, features, id_cols, group_cols=group_cols, k=k, max_rounds=max_rounds, seed=seed,
                 tol=tol)
    profile = profile_clusters(fit.assignments, features, group_cols)
    keys = group_cols + ["cluster"]
    result = (profile.join(fit.centres.select(*keys, "centre"), keys)
              .select(*group_cols, F.col("cluster").cast("int"), F.col("n_rows").cast("bigint"), "centre",
                      *[f"avg_{c}" for c in features]))
    return result, fit
