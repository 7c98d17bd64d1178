"""Scoring rows with saved models: standardise with the model's scaler and take the nearest centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.sources.models import SavedModel


def _d(v: float) -> str:
    return f"{float(v)!r}D"


def score_expr(model: SavedModel) -> Column:
    """Struct (d2, cluster, distance) of a row under ``model``; null fields when a feature is null or NaN.

    z_i = (x_i - mean_i) / std_i (0 where std_i is 0), in the model's feature
    order; the nearest centre wins, ties to the lowest cluster id.
    """
    xs = [f"CAST(`{f}` AS DOUBLE)" for f in model.features]
    valid = " AND ".join(f"({x} IS NOT NULL AND NOT isnan({x}))" for x in xs)
    zs = ["0D" if not s else f"(({x} - {_d(m)}) / {_d(s)})" for x, m, s in zip(xs, model.mean, model.std, strict=True)]
    near = []
    for cid, centre in model.centres:
        gaps = [f"({z} - {_d(v)})" for z, v in zip(zs, centre, strict=True)]
        d2 = " + ".join(f"{g} * {g}" for g in gaps)
        near.append(f"named_struct('d2', {d2}, 'cluster', {int(cid)}, 'distance', sqrt({d2}))")
    return F.expr(f"CASE WHEN {valid} THEN array_min(array({', '.join(near)})) END")


def score_all_models(df: DataFrame, models: dict[str, SavedModel], keep: list[str]) -> DataFrame:
    """One row per (input row, model): ``keep`` columns, model_name, cluster and distance."""
    scores = F.array(*[F.struct(F.lit(name).alias("model_name"), score_expr(m).alias("s"))
                       for name, m in sorted(models.items())])
    return (df.select(*keep, F.explode(scores).alias("_m"))
            .select(*keep, F.col("_m.model_name").alias("model_name"),
                    F.col("_m.s.cluster").alias("cluster"), F.col("_m.s.distance").alias("distance")))


def score_one_model(df: DataFrame, model: SavedModel, keep: list[str]) -> DataFrame:
    return df.select(*keep, score_expr(model).alias("_s")).select(
        *keep, F.col("_s.cluster").alias("cluster"), F.col("_s.distance").alias("distance"))
