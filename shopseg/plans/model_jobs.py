"""Jobs that apply the saved k-means models to the arrival log and the export, and compare the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.functions.labels import discount_label, price_rating_label, rating_count_label
from shopseg.operators.cleaning import clean_listings as clean_lines
from shopseg.operators.scoring import score_all_models, score_expr, score_one_model
from shopseg.operators.sequencing import with_previous
from shopseg.plans import sqltext as S
from shopseg.schema import TRAINING_FEATURES
from shopseg.sources.models import read_models, write_json_documents
from shopseg.sources.tables import LISTING_EXPORT, LISTING_RECORDS, read_table

FEATURES = TRAINING_FEATURES


def scored_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = read_models(spark, tables_dir)
    log = read_table(spark, tables_dir, LISTING_RECORDS)
    return score_all_models(log, models, ["arrival_seq", *FEATURES])


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged listing's nearest segment under each saved model, with the model's own scaling."""
    return scored_log(spark, tables_dir).select("arrival_seq", "model_name", "cluster", "distance")


def _valid(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"


_Z = " + ".join(
    f"power(CASE WHEN m.scaler_std[{i + 1}] = 0 THEN 0 ELSE (CAST(r.{c} AS DOUBLE) - m.scaler_mean[{i + 1}]) "
    f"/ m.scaler_std[{i + 1}] END - m.centre[{i + 1}], 2)" for i, c in enumerate(FEATURES))
_SCORED_CTE = (
    "d AS (SELECT r.arrival_seq, m.model_name, m.cluster, " + _Z + " AS d2, "
    + " AND ".join(_valid(f"r.{c}") for c in FEATURES) + " AS ok FROM listing_records r, model_centres m), "
    "best AS (SELECT arrival_seq, model_name, cluster, d2, ok, row_number() OVER "
    "(PARTITION BY arrival_seq, model_name ORDER BY d2, cluster) AS rk FROM d), "
    "scored AS (SELECT b.arrival_seq, b.model_name, CASE WHEN ok THEN b.cluster END AS cluster, "
    "CASE WHEN ok THEN sqrt(d2) END AS distance FROM best b WHERE rk = 1)")
SCORE_WITH_SAVED_MODEL_SQL = f"WITH {_SCORED_CTE} SELECT arrival_seq, model_name, cluster, distance FROM scored"


def profile_saved_model_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and feature means in original units per (model, segment) over the log."""
    scored = scored_log(spark, tables_dir).where(F.col("cluster").isNotNull())
    return scored.groupBy("model_name", "cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in FEATURES])


_PROFILE_CTE = (
    f"{_SCORED_CTE}, prof AS (SELECT s.model_name, s.cluster, count(*) AS n_rows, "
    + ", ".join(f"avg(CAST(r.{c} AS DOUBLE)) AS avg_{c}" for c in FEATURES)
    + " FROM scored s JOIN listing_records r USING (arrival_seq) WHERE s.cluster IS NOT NULL "
    "GROUP BY s.model_name, s.cluster)")
PROFILE_SAVED_MODEL_CLUSTERS_SQL = f"WITH {_PROFILE_CTE} SELECT * FROM prof"


def describe_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words for each saved segment: the three label rules applied to the segment's average features."""
    prof = profile_saved_model_clusters(spark, tables_dir)
    return prof.select(
        "model_name", "cluster",
        price_rating_label("avg_discounted_price", "avg_rating").alias("price_rating"),
        rating_count_label("avg_rating", "avg_rating_count").alias("rating_count_label"),
        discount_label("avg_discount_percentage").alias("discount_label"))


DESCRIBE_CLUSTERS_SQL = (
    f"WITH {_PROFILE_CTE} SELECT model_name, cluster, "
    f"{S.price_rating('avg_discounted_price', 'avg_rating')} AS price_rating, "
    f"{S.rating_count('avg_rating', 'avg_rating_count')} AS rating_count_label, "
    f"{S.discount('avg_discount_percentage')} AS discount_label FROM prof")


def cluster_stats_documents(profile: DataFrame, group_col: str = "model_name") -> DataFrame:
    """One JSON document per model, keyed by cluster id, in the training job's statistics shape."""
    value = F.struct(F.col("cluster").alias("prediction"),
                     *[F.col(f"avg_{c}").alias(f"avg({c})") for c in FEATURES])
    return profile.groupBy(group_col).agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
            F.struct(F.col("cluster").cast("string"), value))))).alias("stats_json"))


def export_cluster_stats(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each saved model's segment profile as one JSON document, also written one file per model under ``folder``."""
    from shopseg.session import scratch_path
    docs = cluster_stats_documents(profile_saved_model_clusters(spark, tables_dir)).checkpoint(eager=True)
    write_json_documents(docs, "model_name", "stats_json", folder or scratch_path(spark, "cluster-stats"))
    return docs


def saved_model_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored and skipped, sum of squared distances and mean distance per saved model."""
    scored = scored_log(spark, tables_dir)
    d = F.col("distance")
    return scored.groupBy("model_name").agg(
        F.count("cluster").alias("n_scored"), F.count_if(F.col("cluster").isNull()).alias("n_skipped"),
        F.sum(d * d).alias("cost"), F.avg(d).alias("mean_distance"))


SAVED_MODEL_COST_SQL = (
    f"WITH {_SCORED_CTE} SELECT model_name, count(cluster) AS n_scored, "
    "count(*) FILTER (WHERE cluster IS NULL) AS n_skipped, sum(distance * distance) AS cost, "
    "avg(distance) AS mean_distance FROM scored GROUP BY model_name")


def compare_model_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of the small, medium and full models' segments over the same listings."""
    models = read_models(spark, tables_dir)
    log = read_table(spark, tables_dir, LISTING_RECORDS)
    df = log.select(*[score_expr(models[n])["cluster"].alias(f"{n}_cluster") for n in ("small", "medium", "full")])
    df = df.where(F.col("small_cluster").isNotNull() & F.col("medium_cluster").isNotNull()
                  & F.col("full_cluster").isNotNull())
    return df.groupBy("small_cluster", "medium_cluster", "full_cluster").agg(F.count(F.lit(1)).alias("n_rows"))


COMPARE_MODEL_ASSIGNMENTS_SQL = (
    f"WITH {_SCORED_CTE}, p AS (SELECT arrival_seq, "
    "max(cluster) FILTER (WHERE model_name = 'small') AS small_cluster, "
    "max(cluster) FILTER (WHERE model_name = 'medium') AS medium_cluster, "
    "max(cluster) FILTER (WHERE model_name = 'full') AS full_cluster FROM scored GROUP BY arrival_seq) "
    "SELECT small_cluster, medium_cluster, full_cluster, count(*) AS n_rows FROM p "
    "WHERE small_cluster IS NOT NULL AND medium_cluster IS NOT NULL AND full_cluster IS NOT NULL GROUP BY 1, 2, 3")

PREVIOUS_MODEL = {"medium": "small", "full": "medium"}


def model_centre_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each medium and full segment, the nearest segment of the previous model and the distance moved.

    Centres go back to original units with each model's own scaler; distances
    are scaled by the later model's standard deviations.
    """
    from shopseg.sources.tables import MODEL_CENTRES
    table = read_table(spark, tables_dir, MODEL_CENTRES).dropDuplicates(["model_name", "cluster"])
    units = table.select("model_name", "cluster", "scaler_std", F.zip_with(
        F.zip_with("centre", "scaler_std", lambda c, s: c * s), "scaler_mean", lambda a, m: a + m).alias("x"))
    prev_map = F.create_map(*[x for k, v in PREVIOUS_MODEL.items() for x in (F.lit(k), F.lit(v))])
    later = units.where(F.col("model_name").isin(list(PREVIOUS_MODEL))).withColumn(
        "prev_model", F.element_at(prev_map, F.col("model_name")))
    prev = units.select(F.col("model_name").alias("prev_model"), F.col("cluster").alias("prev_cluster"),
                        F.col("x").alias("px"))
    pairs = later.join(F.broadcast(prev), "prev_model")
    d2 = F.aggregate(F.zip_with(F.arrays_zip("x", "px"), "scaler_std",
                                lambda xy, s: F.when(s == 0, F.lit(0.0)).otherwise(
                                    F.pow((xy["x"] - xy["px"]) / s, 2))), F.lit(0.0), lambda a, v: a + v)
    best = pairs.groupBy("model_name", "cluster", "prev_model").agg(
        F.min(F.struct(d2.alias("d2"), F.col("prev_cluster").alias("pc"))).alias("b"))
    return best.select("model_name", "cluster", "prev_model", F.col("b.pc").alias("nearest_prev_cluster"),
                       F.sqrt("b.d2").alias("distance"))


_UNITS = ", ".join(f"centre[{i + 1}] * scaler_std[{i + 1}] + scaler_mean[{i + 1}] AS x{i}" for i in range(5))
MODEL_CENTRE_DRIFT_SQL = (
    f"WITH u AS (SELECT DISTINCT ON (model_name, cluster) model_name, cluster, scaler_std, {_UNITS} FROM model_centres), "
    "pairs AS (SELECT a.model_name, a.cluster, b.model_name AS prev_model, b.cluster AS prev_cluster, "
    + " + ".join(f"CASE WHEN a.scaler_std[{i + 1}] = 0 THEN 0 ELSE power((a.x{i} - b.x{i}) / a.scaler_std[{i + 1}], 2) END"
                 for i in range(5))
    + " AS d2 FROM u a JOIN u b ON (a.model_name = 'medium' AND b.model_name = 'small') OR "
    "(a.model_name = 'full' AND b.model_name = 'medium')), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY model_name, cluster ORDER BY d2, prev_cluster) AS rk FROM pairs) "
    "SELECT model_name, cluster, prev_model, prev_cluster AS nearest_prev_cluster, sqrt(d2) AS distance FROM r WHERE rk = 1")


def score_listing_export(spark: SparkSession, tables_dir: str, model: str = "full") -> DataFrame:
    """Each raw export line cleaned and assigned to its nearest segment of one saved model."""
    models = read_models(spark, tables_dir)
    clean = clean_lines(read_table(spark, tables_dir, LISTING_EXPORT)).withColumn(
        "rating_count", F.col("rating_count").cast("double"))
    return score_one_model(clean, models[model], ["row_no", "product_id"])


def _export_scored_sql() -> str:
    from shopseg.plans.export_jobs import CLEAN_LISTINGS_SQL
    z = " + ".join(
        f"power(CASE WHEN m.scaler_std[{i + 1}] = 0 THEN 0 ELSE (CAST(r.{c} AS DOUBLE) - m.scaler_mean[{i + 1}]) "
        f"/ m.scaler_std[{i + 1}] END - m.centre[{i + 1}], 2)" for i, c in enumerate(FEATURES))
    return (f"WITH clean AS ({CLEAN_LISTINGS_SQL}), d AS (SELECT r.row_no, r.product_id, m.cluster, {z} AS d2 "
            "FROM clean r, model_centres m WHERE m.model_name = 'full'), "
            "b AS (SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY d2, cluster) AS rk FROM d) "
            "SELECT row_no, product_id, cluster, sqrt(d2) AS distance FROM b WHERE rk = 1")


SCORE_LISTING_EXPORT_SQL = _export_scored_sql()


def segment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often products move from one segment of a saved model to another, from record to record."""
    log = read_table(spark, tables_dir, LISTING_RECORDS)
    scored = score_all_models(log, read_models(spark, tables_dir), ["arrival_seq", "product_id"]).where(
        "cluster IS NOT NULL AND product_id IS NOT NULL")
    moves = with_previous(scored, ["model_name", "product_id"], "cluster", "from_cluster").where("from_cluster IS NOT NULL")
    counts = moves.groupBy("model_name", "from_cluster", F.col("cluster").alias("to_cluster")).agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("product_id").alias("products"))
    return counts.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("model_name", "from_cluster")))


SEGMENT_MOVES_SQL = (
    f"WITH {_SCORED_CTE}, o AS (SELECT model_name, product_id, cluster AS to_cluster, lag(cluster) OVER (PARTITION BY "
    "model_name, product_id ORDER BY arrival_seq) AS from_cluster FROM scored JOIN listing_records USING (arrival_seq) "
    "WHERE cluster IS NOT NULL) SELECT model_name, from_cluster, to_cluster, count(*) AS steps, "
    "count(DISTINCT product_id) AS products, count(*) / sum(count(*)) OVER (PARTITION BY model_name, from_cluster) AS share "
    "FROM o WHERE from_cluster IS NOT NULL GROUP BY 1, 2, 3")
