"""Jobs that train lasting models on the catalogue: refreshing saved ones, and answering requests with them."""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopseg.functions.labels import route_label
from shopseg.operators.kmeans import kmeans
from shopseg.operators.preparation import standard_scaler_stats, standardize_with
from shopseg.operators.scoring import score_expr
from shopseg.plans.log_jobs import prepared_features
from shopseg.plans.request_jobs import answerable_elements, reject_invalid_requests
from shopseg.schema import REQUEST_FEATURES, ROUTE_FEATURES
from shopseg.session import scratch_path, written
from shopseg.sources.models import SavedModel, load_models, model_rows, save_model_table
from shopseg.sources.tables import MODEL_CENTRES, read_table

REFRESHED = ("model_name string, cluster int, n_rows bigint, scaler_mean array<double>, scaler_std array<double>, "
             "centre array<double>, moved double")
#: Models that are fitted at the same time.
SIDE_BY_SIDE = 4


def refresh_model(prepared: DataFrame, model: SavedModel, settings: Row, path: str, overwrite: bool = False) -> list[tuple]:
    """Refit ``model`` on ``prepared`` rows from its own centres, and save it at ``path`` with its new scaler.

    A segment keeps its id even if it ends without rows. Rounds go on until no centre moves by more than the
    model's tolerance. Gives a row of ``REFRESHED`` for each segment.
    """
    stats = standard_scaler_stats(prepared, model.features)
    mean, std = ([stats[c][i] for c in model.features] for i in (0, 1))
    start = [[(x - m) / s if s else 0.0 for x, m, s in zip(model.centre_in_units(cid), mean, std, strict=True)]
             for cid, _ in model.centres]
    zcols = [f"z_{c}" for c in model.features]
    fit = kmeans(standardize_with(prepared, stats).select("arrival_seq", *zcols), zcols, ["arrival_seq"], k=len(start),
                 max_rounds=None, standardize=False, tol=settings["tol"], relabel=False, start=start)
    ids = [cid for cid, _ in model.centres]
    found = [(ids[r["cluster"]], r["n_rows"], list(r["centre"]), start[r["cluster"]]) for r in fit.centres.collect()]
    save_model_table(model_rows(prepared.sparkSession, model.name, model.features, (mean, std), [(x[0], x[2]) for x in found],
                                settings["k"], settings["seed"], fit.rounds, settings["tol"]), path, overwrite)
    return [(model.name, cid, n, mean, std, centre, sum((a - b) ** 2 for a, b in zip(centre, old, strict=True)) ** 0.5)
            for cid, n, centre, old in found]


def refresh_saved_models(spark: SparkSession, tables_dir: str, folder: str | None = None, overwrite: bool = False) -> DataFrame:
    """Every saved model retrained on the whole log from its own centres, so that its segment ids keep their meaning.

    The models are saved under ``folder``, a new one if none is given, each in a folder of its name. One that is
    there already is replaced only with ``overwrite``.
    """
    folder = folder or scratch_path(spark, "refreshed-models")
    table = read_table(spark, tables_dir, MODEL_CENTRES)
    settings = {r["model_name"]: r for r in table.select("model_name", "k", "seed", "tol").dropDuplicates(["model_name"]).collect()}
    prepared = written(prepared_features(spark, tables_dir), "prepared")

    def refresh(model: SavedModel) -> list[tuple]:
        return refresh_model(prepared, model, settings[model.name], f"{folder}/{quote(model.name, safe='')}", overwrite)

    with ThreadPoolExecutor(SIDE_BY_SIDE) as side_by_side:
        rows = [row for part in side_by_side.map(refresh, load_models(table).values()) for row in part]
    return spark.createDataFrame(rows, REFRESHED)


def train_route_models(prepared: DataFrame, folder: str, k: int = 3, seed: int = 42, tol: float = 1e-6) -> dict[str, str]:
    """Fit one model for each request route on its features, and save it; returns where each lies."""
    paths = {route: f"{folder}/{route.rsplit('/', 1)[-1]}" for route in ROUTE_FEATURES}

    def train(route: str) -> None:
        features = ROUTE_FEATURES[route]
        fit = kmeans(prepared.select("arrival_seq", *features), features, ["arrival_seq"], k=k, seed=seed, max_rounds=None, tol=tol)
        scaler = fit.scaler.first()
        centres = [(r["cluster"], list(r["centre"])) for r in fit.centres.collect()]
        save_model_table(model_rows(prepared.sparkSession, route, features, (scaler["scaler_mean"], scaler["scaler_std"]),
                                    centres, k, seed, fit.rounds, tol), paths[route])

    with ThreadPoolExecutor(SIDE_BY_SIDE) as side_by_side:
        list(side_by_side.map(train, paths))
    return paths


def answer_with_models(elements: DataFrame, models: dict[str, SavedModel]) -> DataFrame:
    """Each request element with its nearest centre under the model of its ``route``, and that centre's description."""
    spark = elements.sparkSession
    units = {route: [m.centre_in_units(cid) for cid, _ in m.centres] for route, m in models.items()}
    rows = [(route, i, units[route], *(dict(zip(m.features, centre, strict=True)).get(f) for f in REQUEST_FEATURES))
            for route, m in models.items() for i, centre in enumerate(units[route])]
    described = spark.createDataFrame(rows, "route string, cluster int, centres array<array<double>>, "
                                      + ", ".join(f"{f} double" for f in REQUEST_FEATURES))
    described = described.select("route", "cluster", "centres", route_label("route").alias("description"))

    def by_route(value: Callable[[SavedModel], Column]) -> Column:
        return F.coalesce(*[F.when(F.col("route") == route, value(m)) for route, m in models.items()])

    scored = elements.withColumn("cluster", by_route(lambda m: score_expr(m)["cluster"])).withColumn(
        "features", by_route(lambda m: F.array(*m.features)))
    # A row for each centre of each route: small however many requests there are.
    return scored.join(F.broadcast(described), ["route", "cluster"]).select(
        "request_id", "position", "features", "centres", "cluster", "description")


def answer_requests_with_trained_models(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Answers to all requests by models trained once on the catalogue, so that equal products get equal answers.

    ``folder`` (a new one if not given) gets the model of each route, and the refused requests with their reason in ``rejected``.
    """
    folder = folder or scratch_path(spark, "trained-answers")
    reject_invalid_requests(spark, tables_dir).write.parquet(f"{folder}/rejected")
    paths = train_route_models(written(prepared_features(spark, tables_dir), "prepared"), f"{folder}/models")
    saved = functools.reduce(DataFrame.unionByName, (spark.read.parquet(path) for path in paths.values()))
    return answer_with_models(answerable_elements(spark, tables_dir), load_models(saved))
