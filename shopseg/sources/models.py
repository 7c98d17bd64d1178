"""Saved k-means models as a table: one row per (model_name, cluster) with the scaler and centre.

A fitted model is tiny (k centres plus one scaler), so jobs bring the models
that they name to the driver and score rows with the centres as literals
inside a native expression: no join with the data is needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.sources.tables import MODEL_CENTRES, read_table

MODEL_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("cluster", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("scaler_mean", T.ArrayType(T.DoubleType())),
    T.StructField("scaler_std", T.ArrayType(T.DoubleType())),
    T.StructField("centre", T.ArrayType(T.DoubleType())),
    T.StructField("k", T.IntegerType()), T.StructField("seed", T.LongType()),
    T.StructField("max_iter", T.IntegerType()), T.StructField("tol", T.DoubleType()),
    T.StructField("trained_at", T.TimestampType()),
])


@dataclass
class SavedModel:
    name: str
    features: list[str]
    mean: list[float]
    std: list[float]
    centres: list[tuple[int, list[float]]]  # (cluster, centre in standardised units), sorted by cluster

    def centre_in_units(self, cluster: int) -> list[float]:
        c = dict(self.centres)[cluster]
        return [v * s + m for v, s, m in zip(c, self.std, self.mean)]


def load_models(table: DataFrame) -> dict[str, SavedModel]:
    """The models of a table, one ``SavedModel`` per model name; it should hold only those a job needs."""
    rows = table.select("model_name", "cluster", "features", "scaler_mean", "scaler_std", "centre").collect()
    models: dict[str, SavedModel] = {}
    for r in sorted(rows, key=lambda r: (r["model_name"], r["cluster"])):
        m = models.get(r["model_name"])
        if m is None:
            m = models[r["model_name"]] = SavedModel(r["model_name"], list(r["features"]), list(r["scaler_mean"]),
                                                     list(r["scaler_std"]), [])
        if all(cid != r["cluster"] for cid, _ in m.centres):
            m.centres.append((r["cluster"], list(r["centre"])))
    return models


def read_models(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, SavedModel]:
    """The saved models that ``names`` lists, or all."""
    table = read_table(spark, tables_dir, MODEL_CENTRES)
    return load_models(table.where(table.model_name.isin(*names)) if names else table)


def model_rows(spark: SparkSession, name: str, features: list[str], scaler: tuple[list[float], list[float]],
               centres: list[tuple[int, list[float]]], k: int, seed: int, max_iter: int, tol: float,
               trained_at: dt.datetime | None = None) -> DataFrame:
    """A fitted model as rows of the model table."""
    when = trained_at or dt.datetime.now(dt.timezone.utc)
    data = [(name, int(cid), list(features), [float(x) for x in scaler[0]],
             [float(x) if x is not None else 0.0 for x in scaler[1]], [float(x) for x in c], int(k), int(seed),
             int(max_iter), float(tol), when) for cid, c in centres]
    return spark.createDataFrame(data, MODEL_SCHEMA)


def save_model_table(rows: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save model rows as Parquet; an existing model is only replaced when ``overwrite`` is set."""
    rows.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def write_json_documents(df: DataFrame, key_col: str, doc_col: str, folder: str) -> None:
    """Write one JSON text file per key value (``folder/<key_col>=<value>/part-*``)."""
    (df.select(key_col, doc_col).repartition(key_col).write.mode("overwrite")
     .partitionBy(key_col).text(folder))
