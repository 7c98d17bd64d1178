"""Clustering jobs: training and profiling segment models, and segmenting listings on chosen features."""

from __future__ import annotations

import functools
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.functions.labels import discount_label, price_rating_label, rating_count_label, top_category
from shopseg.operators import preparation as prep
from shopseg.operators.cleaning import clean_listings as clean_lines
from shopseg.operators.cleaning import to_listing_records
from shopseg.operators.kmeans import kmeans
from shopseg.operators.scoring import score_one_model
from shopseg.operators.sequencing import assign_positions, positions_and_total, third_cutoffs
from shopseg.operators.training import train_segments
from shopseg.plans.export_jobs import encode_records
from shopseg.plans.log_jobs import STANDARDIZE_FEATURES_SQL, prepared_features
from shopseg.plans.model_jobs import cluster_stats_documents
from shopseg.plans.topic_jobs import accepted_messages
from shopseg.schema import TRAINING_FEATURES, require_columns
from shopseg.session import scratch_path, written
from shopseg.sources.models import SavedModel, model_rows, save_model_table, write_json_documents
from shopseg.sources.tables import LISTING_EXPORT, LISTING_RECORDS, TOPIC_MESSAGES, read_table, table_path
from shopseg.sources.topic import envelope_file_stream, publish_to_files
from shopseg.streaming.ingest import IngestPaths, finalize_snapshots, run_ingest

FEATURES = TRAINING_FEATURES
PROFILE_COLUMNS = ["cluster", "n_rows", "centre"] + [f"avg_{c}" for c in FEATURES]
SNAPSHOT_PROFILE = ("snapshot string, cluster int, n_rows bigint, centre array<double>, "
                    + ", ".join(f"avg_{c} double" for c in FEATURES))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_RECORDS)


def fit_kmeans_fixed_rounds(spark: SparkSession, tables_dir: str, k: int = 3, rounds: int = 5) -> DataFrame:
    """Reproducible k-means on the standardised training features.

    Start centres are the first k distinct z vectors by arrival, then a fixed
    number of assign-and-average rounds (ties to the lowest id, a centre
    without rows stays), then a final assignment.
    """
    z = prep.standardize(prepared_features(spark, tables_dir), FEATURES)
    zcols = [f"z_{c}" for c in FEATURES]
    fit = kmeans(z.select("arrival_seq", *zcols), zcols, ["arrival_seq"], k=k, max_rounds=rounds, init="first",
                 order_col="arrival_seq", standardize=False, tol=0.0, relabel=False)
    return fit.assignments.select("arrival_seq", F.col("cluster").cast("int"), "distance")


def _fixed_rounds_sql(k: int = 3, rounds: int = 5) -> str:
    zc = [f"z_{c}" for c in FEATURES]
    d2 = " + ".join(f"power(r.{z} - c.{z}, 2)" for z in zc)
    ctes = [f"zr AS ({STANDARDIZE_FEATURES_SQL})",
            f"c0 AS (SELECT CAST(row_number() OVER (ORDER BY s) - 1 AS INTEGER) AS cid, {', '.join(zc)} FROM "
            f"(SELECT {', '.join(zc)}, min(arrival_seq) AS s FROM zr GROUP BY {', '.join(zc)} ORDER BY s LIMIT {k}))"]
    for i in range(1, rounds + 1):
        ctes.append(f"a{i} AS (SELECT arrival_seq, cid FROM (SELECT r.arrival_seq, c.cid, row_number() OVER "
                    f"(PARTITION BY r.arrival_seq ORDER BY {d2}, c.cid) AS rk FROM zr r, c{i - 1} c) WHERE rk = 1)")
        ctes.append(f"m{i} AS (SELECT a.cid, " + ", ".join(f"avg(r.{z}) AS {z}" for z in zc)
                    + f" FROM a{i} a JOIN zr r USING (arrival_seq) GROUP BY a.cid)")
        ctes.append(f"c{i} AS (SELECT o.cid, " + ", ".join(f"coalesce(m.{z}, o.{z}) AS {z}" for z in zc)
                    + f" FROM c{i - 1} o LEFT JOIN m{i} m USING (cid))")
    final = (f"SELECT arrival_seq, cid AS cluster, sqrt(d2) AS distance FROM (SELECT r.arrival_seq, c.cid, {d2} AS d2, "
             f"row_number() OVER (PARTITION BY r.arrival_seq ORDER BY {d2}, c.cid) AS rk FROM zr r, c{rounds} c) "
             "WHERE rk = 1")
    return "WITH " + ", ".join(ctes) + " " + final


FIT_KMEANS_FIXED_ROUNDS_SQL = _fixed_rounds_sql()


def _valid_rows(df: DataFrame, features: list[str], on_invalid: str) -> DataFrame:
    """Drop rows with a null or NaN feature (``skip``), or fail naming the columns that have one (``fail``)."""
    bad = {c: F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in features}
    if on_invalid == "fail":
        counts = df.agg(*[F.count_if(cond).alias(c) for c, cond in bad.items()]).first()
        missing = [c for c in features if counts[c]]
        if missing:
            raise ValueError(f"null or NaN values in feature columns {missing}; pass on_invalid='skip' to leave "
                             "those rows out")
        return df
    if on_invalid != "skip":
        raise ValueError("on_invalid must be 'fail' or 'skip'")
    keep = None
    for cond in bad.values():
        keep = ~cond if keep is None else keep & ~cond
    return df.where(keep)


def cluster_listings(df: DataFrame, features: list[str], id_cols: list[str], on_invalid: str = "fail",
                     k: int = 3, seed: int = 42, max_rounds: int = 20) -> DataFrame:
    """k-means on any feature list of the rows given, standardised over them; no imputation or filter."""
    require_columns(df, features + id_cols)
    rows = _valid_rows(df.select(*id_cols, *features), features, on_invalid)
    rows = rows.withColumns({c: F.col(c).cast("double") for c in features})
    return kmeans(rows, features, id_cols, k=k, seed=seed, max_rounds=max_rounds).assignments


def cluster_table(spark: SparkSession, tables_dir: str, features: list[str] | None = None,
                  on_invalid: str = "skip") -> DataFrame:
    """Logged listings in at most three k-means groups on a chosen feature list (rows with gaps left out)."""
    out = cluster_listings(records(spark, tables_dir), list(features or FEATURES), ["arrival_seq"], on_invalid)
    return out.select("arrival_seq", F.col("cluster").cast("int"))


def segment_by_price_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments on discounted price and rating, each listing described by the price-rating rule."""
    out = cluster_listings(records(spark, tables_dir), ["discounted_price", "rating"], ["arrival_seq"], "skip")
    return out.select("arrival_seq", "discounted_price", "rating", F.col("cluster").cast("int"),
                      price_rating_label("discounted_price", "rating").alias("description"))


def segment_by_rating_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments on rating and review count, each listing described by the rating-reviews rule."""
    out = cluster_listings(records(spark, tables_dir), ["rating", "rating_count"], ["arrival_seq"], "skip")
    return out.select("arrival_seq", "rating", F.col("rating_count").cast("double"), F.col("cluster").cast("int"),
                      rating_count_label("rating", "rating_count").alias("description"))


def segment_by_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments on the discount percentage, each listing described by the discount band."""
    out = cluster_listings(records(spark, tables_dir), ["discount_percentage"], ["arrival_seq"], "skip")
    return out.select("arrival_seq", "discount_percentage", F.col("cluster").cast("int"),
                      discount_label("discount_percentage").alias("description"))


def segment_within_category(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Prepared listings clustered separately inside each top-level category (all categories in one grouped fit)."""
    df = records(spark, tables_dir).select("arrival_seq", top_category("category").alias("top_category"), *FEATURES)
    prepared = prep.prepare_features(df, FEATURES)
    fit = kmeans(prepared, FEATURES, ["arrival_seq"], group_cols=["top_category"], k=k, seed=seed)
    return fit.assignments.select("arrival_seq", "top_category", F.col("cluster").cast("int"))


def _first_rows(log: DataFrame, p: int | None) -> DataFrame:
    if p is None:
        return log
    return assign_positions(log, ["arrival_seq"], "_pos").where(F.col("_pos") <= p).drop("_pos")


def train_snapshot(log: DataFrame, p: int | None = None, k: int = 3, seed: int = 42, max_rounds: int | None = None,
                   tol: float = 1e-6, model_path: str | None = None, profile_path: str | None = None,
                   overwrite: bool = False, name: str = "snapshot"):
    """Prepare the first ``p`` logged rows, standardise, fit k segments, profile them; optionally save.

    Returns the profile (one row per cluster). The fitted scaler and centres
    are saved as model rows at ``model_path`` (replacing an old model only
    with ``overwrite``), the profile as JSON at ``profile_path``.
    """
    require_columns(log, ["arrival_seq"] + FEATURES)
    rows = _first_rows(log.select("arrival_seq", *FEATURES), p)
    prepared = prep.prepare_features(rows, FEATURES)
    profile, fit = train_segments(prepared, ["arrival_seq"], FEATURES, k=k, seed=seed, max_rounds=max_rounds,
                                  tol=tol)
    profile = profile.checkpoint(eager=True)
    if model_path:
        scaler = fit.scaler.first()
        centres = [(r["cluster"], list(r["centre"])) for r in fit.centres.collect()]
        save_model_table(model_rows(log.sparkSession, name, FEATURES, (scaler["scaler_mean"], scaler["scaler_std"]),
                                    centres, k, seed, fit.rounds, tol), model_path, overwrite)
    if profile_path:
        docs = cluster_stats_documents(profile.withColumn("model_name", F.lit(name)))
        write_json_documents(docs, "model_name", "stats_json", profile_path)
    return profile.select(*PROFILE_COLUMNS)


def train_snapshot_segments(spark: SparkSession, tables_dir: str, p: int | None = None,
                            folder: str | None = None, overwrite: bool = False) -> DataFrame:
    """One snapshot (first ``p`` rows, default all) trained into three profiled segments, model and profile saved."""
    folder = folder or scratch_path(spark, "snapshot-model")
    return train_snapshot(records(spark, tables_dir), p, model_path=os.path.join(folder, "model"),
                          profile_path=os.path.join(folder, "profile"), overwrite=overwrite)


def train_snapshots(snapshots: dict[str, DataFrame], folder: str, overwrite: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """Train each snapshot by jobs of its own, all side by side; returns the profiles and a status for each.

    Whatever fails for one snapshot, fit or write, becomes its status and leaves the others alone.
    Models, profiles and the table of statuses lie under ``folder``.
    """
    spark = next(iter(snapshots.values())).sparkSession

    def train(name: str) -> tuple[DataFrame | None, str]:
        try:
            profile = train_snapshot(snapshots[name], model_path=f"{folder}/models/{name}", overwrite=overwrite, name=name,
                                     profile_path=f"{folder}/profiles/{name}")
            return profile.select(F.lit(name).alias("snapshot"), "*"), "trained"
        except Exception as error:
            return None, f"failed: {error}"

    with ThreadPoolExecutor(len(snapshots)) as side_by_side:
        results = dict(zip(snapshots, side_by_side.map(train, snapshots), strict=True))
    status = {name: state for name, (_, state) in results.items()}
    spark.createDataFrame(list(status.items()), "snapshot string, status string").write.mode("overwrite").parquet(f"{folder}/status")
    profiles = [profile for profile, _ in results.values() if profile is not None]
    return functools.reduce(DataFrame.unionByName, profiles, spark.createDataFrame([], SNAPSHOT_PROFILE)), status


def train_progressive_segments(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Separate three-segment models for the small, medium and full snapshots of the log."""
    rows, n = positions_and_total(records(spark, tables_dir).select("arrival_seq", *FEATURES), ["arrival_seq"])
    snapshots = {name: rows.where(F.col("position") <= cut).drop("position") for name, cut in third_cutoffs(n).items()}
    return train_snapshots(snapshots, folder or scratch_path(spark, "progressive"))[0]


def train_while_ingesting(spark: SparkSession, topic_path: str, expected: int,
                          folder: str) -> tuple[DataFrame, dict[str, int]]:
    """Streams stored messages into a log and trains on each snapshot when it is written.

    Gives the profile of each snapshot's segments and how many records each snapshot has.
    """
    profiles: dict[str, DataFrame] = {}

    def train(name: str, path: str) -> None:
        rows = spark.read.parquet(path).withColumnRenamed("seq", "arrival_seq")
        rows = rows.withColumn("rating_count", F.col("rating_count").cast("double"))
        profiles[name] = train_snapshot(rows, model_path=f"{folder}/models/{name}", overwrite=True, name=name,
                                        profile_path=f"{folder}/profiles/{name}-{uuid.uuid4().hex[:8]}")

    paths = IngestPaths.under(scratch_path(spark, "ingest"))
    run_ingest(envelope_file_stream(spark, topic_path), paths, limit=expected, expected=expected, on_snapshot=train)
    sizes = finalize_snapshots(spark, paths, expected, on_snapshot=train)
    named = [profile.select(F.lit(name).alias("snapshot"), "*") for name, profile in profiles.items()]
    return functools.reduce(DataFrame.unionByName, named, spark.createDataFrame([], SNAPSHOT_PROFILE)), sizes


def train_on_milestones(spark: SparkSession, tables_dir: str, expected: int | None = None,
                        folder: str | None = None) -> DataFrame:
    """Snapshots cut while streaming the topic, each trained, profiled and saved when it is written.

    A snapshot that the final count changes is written and trained again. Models and
    profiles lie under ``folder``, by snapshot. Without accepted records there is no row.
    """
    expected = expected or accepted_messages(spark, tables_dir)
    return train_while_ingesting(spark, table_path(tables_dir, TOPIC_MESSAGES), expected,
                                 folder or scratch_path(spark, "milestones"))[0]


def run_export_to_models(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The whole flow on a raw export: publish it, ingest the topic, cut three snapshots and train on each.

    The topic has one partition, so records arrive in the order of the export's lines.
    Topic, models and profiles lie under ``folder``, a new one if none is given.
    """
    folder = folder or scratch_path(spark, "export-to-models")
    export = read_table(spark, tables_dir, LISTING_EXPORT)
    messages = encode_records(to_listing_records(clean_lines(export), None)).select("row_no", "key", "value")
    publish_to_files(messages, f"{folder}/topic", "listings", "row_no", partitions=1)
    profile, sizes = train_while_ingesting(spark, f"{folder}/topic", export.count(), folder)
    rows = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("snapshot")] if sizes else F.lit(None)
    return profile.select("snapshot", "cluster", rows.cast("bigint").alias("snapshot_rows"), *PROFILE_COLUMNS[1:])


def squared_gap(cols: list[str], centre: list[float]) -> Column:
    """Squared distance of a row's ``cols`` to a known centre."""
    return functools.reduce(Column.__add__, ((F.col(c) - v) * (F.col(c) - v) for c, v in zip(cols, centre, strict=True)))


def choose_segment_count(spark: SparkSession, tables_dir: str, most: int = 8, seed: int = 42,
                         max_rounds: int = 300) -> DataFrame:
    """Cost and silhouette of the training features in 2 to ``most`` segments; ``best`` has the highest silhouette.

    Each fit starts from the centres of the one before and one more, so that the cost never
    rises. A row's mean squared distance to a cluster's rows is that to the centre plus
    the cluster's own mean squared distance, so no rows are paired.
    """
    zcols = [f"z_{c}" for c in FEATURES]
    z = written(prep.standardize(prepared_features(spark, tables_dir), FEATURES).select("arrival_seq", *zcols), "z-scores")
    centres, rows = None, []
    for k in range(2, most + 1):
        fit = kmeans(z, zcols, ["arrival_seq"], k=k, seed=seed, max_rounds=max_rounds, standardize=False, tol=1e-6,
                     start=centres)
        centres = [list(r["centre"]) for r in fit.centres.orderBy("cluster").collect()]
        d2 = F.col("distance") * F.col("distance")
        held = {r["cluster"]: r for r in fit.assignments.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), F.avg(d2).alias("spread"), F.sum(d2).alias("cost")).collect()}
        score = None
        if len(centres) > 1:
            to_rows = [squared_gap(zcols, c) + held[i]["spread"] for i, c in enumerate(centres)]
            own, other = F.lit(None).cast("double"), [F.when(F.col("cluster") != i, x) for i, x in enumerate(to_rows)]
            for i, x in enumerate(to_rows):
                n = held[i]["n"]
                own = F.when(F.col("cluster") == i, x * n / (n - 1) if n > 1 else F.lit(None)).otherwise(own)
            pairs = fit.assignments.select(own.alias("a"), (F.least(*other)).alias("b"))
            # A row alone in its cluster has no ``a`` and counts 0.
            score = pairs.agg(F.avg(F.when(F.greatest("a", "b") > 0, F.coalesce(
                (F.col("b") - F.col("a")) / F.greatest("a", "b"), F.lit(0.0))).otherwise(0.0))).first()[0]
        rows.append((k, sum(r["n"] for r in held.values()), centres, sum(r["cost"] for r in held.values()), score))
    best = max((r for r in rows if r[4] is not None), key=lambda r: (r[4], -r[0]), default=None)
    return spark.createDataFrame([(*r, r is best) for r in rows], "k int, n_rows bigint, centres array<array<double>>, "
                                 "cost double, silhouette double, best boolean")


def fit_ml_pipeline(log: DataFrame, p: int | None = None, k: int = 3, seed: int = 42) -> PipelineModel:
    """Imputing means, standardiser and clusters of the first ``p`` records as one model of Spark ML.

    The discount filter holds for training only, so the model scores every row.
    """
    require_columns(log, ["arrival_seq", *FEATURES])
    rows = _first_rows(log.select("arrival_seq", *(F.col(c).cast("double").alias(c) for c in FEATURES)), p)
    filled = [f"{c}_filled" for c in FEATURES]
    imputer = Imputer(inputCols=FEATURES, outputCols=filled).fit(rows)
    prepared = written(prep.filter_valid_discount(imputer.transform(rows), "discount_percentage_filled"), "prepared")
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=filled, outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        # Many steps of seeding find every distinct vector where there are few.
        KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed, maxIter=300, tol=1e-6, initSteps=10),
    ]).fit(prepared)
    return PipelineModel([imputer, *fitted.stages])


def train_with_spark_ml(spark: SparkSession, tables_dir: str, p: int | None = None, path: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Segments of every logged listing by a saved Spark ML model, which loads without this library.

    The model is saved at ``path``, a new one if none is given; an older one is only replaced with ``overwrite``.
    """
    log = records(spark, tables_dir)
    path = path or scratch_path(spark, "ml-model")
    writer = fit_ml_pipeline(log, p).write()
    (writer.overwrite() if overwrite else writer).save(path)
    rows = log.select("arrival_seq", *(F.col(c).cast("double").alias(c) for c in FEATURES))
    return PipelineModel.load(path).transform(rows).select("arrival_seq", "cluster")


def fit_kmeans_on_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42,
                         k: int = 3) -> DataFrame:
    """Fit segments on a seeded random sample of the prepared log, then assign every logged listing.

    The sample's scaler and centres form a model that scores all rows in one
    pass, so the fit's cost follows the sample size, not the log size.
    """
    prepared = prepared_features(spark, tables_dir)
    sample = prepared.sample(fraction=fraction, seed=seed)
    fit = kmeans(sample, FEATURES, ["arrival_seq"], k=k, seed=seed)
    scaler = fit.scaler.first()
    model = SavedModel("sample", FEATURES, list(scaler["scaler_mean"]),
                       [s or 0.0 for s in scaler["scaler_std"]],
                       sorted((r["cluster"], list(r["centre"])) for r in fit.centres.collect()))
    log = records(spark, tables_dir).select("arrival_seq", *FEATURES)
    return score_one_model(prep.impute_means(log, FEATURES), model, ["arrival_seq"])
