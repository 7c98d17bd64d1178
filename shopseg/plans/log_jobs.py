"""Jobs over the typed arrival log: labels, feature preparation, snapshots, batches and category reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.functions.labels import discount_label, price_rating_label, rating_count_label, top_category
from shopseg.operators import preparation as prep
from shopseg.operators.cleaning import clean_listings
from shopseg.operators.reviews import REVIEW_FIELDS, reviews_of
from shopseg.operators.sequencing import (SNAPSHOT_NAMES, batch_numbers, explode_snapshots, positions_and_total,
                                          third_cutoffs, with_previous)
from shopseg.plans import sqltext as S
from shopseg.plans.export_jobs import CLEAN_LISTINGS_SQL, encode_records
from shopseg.schema import EXPORT_COLUMNS, RECORD_FIELDS, TEXT_FIELDS, TRAINING_FEATURES
from shopseg.session import scratch_path
from shopseg.sources.snapshots import read_snapshot_csv, write_snapshot_csv, write_snapshots
from shopseg.sources.tables import LISTING_EXPORT, LISTING_RECORDS, read_table
from shopseg.sources.topic import publish_to_files

FEATURES = TRAINING_FEATURES


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_RECORDS)


def label_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three threshold labels of every logged listing (null where an input is null or NaN)."""
    return records(spark, tables_dir).select(
        "arrival_seq",
        price_rating_label("discounted_price", "rating").alias("price_rating"),
        rating_count_label("rating", "rating_count").alias("rating_count_label"),
        discount_label("discount_percentage").alias("discount_label"))


LABEL_LISTINGS_SQL = (
    f"SELECT arrival_seq, {S.price_rating('discounted_price', 'rating')} AS price_rating, "
    f"{S.rating_count('rating', 'rating_count')} AS rating_count_label, "
    f"{S.discount('discount_percentage')} AS discount_label FROM listing_records")


def count_missing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and nulls per numeric feature, as reported before imputation (NaN is not null)."""
    return prep.count_missing(records(spark, tables_dir), FEATURES)


COUNT_MISSING_FEATURES_SQL = ("SELECT count(*) AS n_rows, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in FEATURES) + " FROM listing_records")


def feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each numeric feature over all logged rows, ignoring null and NaN."""
    return prep.feature_means(records(spark, tables_dir), FEATURES)


def _nan_null(c: str) -> str:
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


FEATURE_MEANS_SQL = "SELECT " + ", ".join(f"avg({_nan_null(c)}) AS mean_{c}" for c in FEATURES) + " FROM listing_records"

_MEANS_CTE = "means AS (" + FEATURE_MEANS_SQL + ")"
_FILLED = ", ".join(f"coalesce({_nan_null(c)}, mean_{c}) AS {c}" for c in FEATURES)


def impute_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five features with null and NaN replaced by the feature's mean over the whole log."""
    df = records(spark, tables_dir).select("arrival_seq", *FEATURES)
    return prep.impute_means(df, FEATURES).select("arrival_seq", *FEATURES)


IMPUTE_FEATURE_MEANS_SQL = f"WITH {_MEANS_CTE} SELECT arrival_seq, {_FILLED} FROM listing_records, means"


def filter_valid_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged listings with a discount between 0 and 100 inclusive."""
    df = records(spark, tables_dir).select("arrival_seq", "discount_percentage")
    return prep.filter_valid_discount(df)


FILTER_VALID_DISCOUNT_SQL = ("SELECT arrival_seq, discount_percentage FROM listing_records "
                             "WHERE discount_percentage BETWEEN 0 AND 100 AND NOT isnan(discount_percentage)")


def prepared_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = records(spark, tables_dir).select("arrival_seq", *FEATURES)
    return prep.prepare_features(df, FEATURES).select("arrival_seq", *FEATURES)


def prepare_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute with means over all rows, then keep rows whose filled discount lies in 0..100."""
    return prepared_features(spark, tables_dir)


_PREPARED_CTE = (f"{_MEANS_CTE}, filled AS (SELECT arrival_seq, {_FILLED} FROM listing_records, means), "
                 "prepared AS (SELECT * FROM filled WHERE discount_percentage BETWEEN 0 AND 100)")
PREPARE_TRAINING_FEATURES_SQL = f"WITH {_PREPARED_CTE} SELECT * FROM prepared"


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the prepared features (mean and sample standard deviation over the prepared rows)."""
    z = prep.standardize(prepared_features(spark, tables_dir), FEATURES)
    return z.select("arrival_seq", *[f"z_{c}" for c in FEATURES])


_STATS = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in FEATURES)
_Z = ", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}"
               for c in FEATURES)
STANDARDIZE_FEATURES_SQL = (f"WITH {_PREPARED_CTE}, stats AS (SELECT {_STATS} FROM prepared) "
                            f"SELECT arrival_seq, {_Z} FROM prepared, stats")


def snapshot_rows(log: DataFrame, order_col: str = "arrival_seq") -> DataFrame:
    """One row per (snapshot, log row) of the cumulative thirds, with the row's 1-based position."""
    positioned, n = positions_and_total(log, [order_col])
    if n == 0:
        return positioned.withColumn("snapshot", F.lit(None).cast("string")).where(F.lit(False))
    return explode_snapshots(positioned, third_cutoffs(n))


def snapshot_listing_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The small, medium and full cumulative snapshots of the log (first third, two thirds, all).

    Each is written with all record fields to ``folder``, a new one if none is given, in place of the older one.
    """
    snaps = snapshot_rows(records(spark, tables_dir).select("arrival_seq", *RECORD_FIELDS))
    write_snapshots(snaps, folder or scratch_path(spark, "snapshots"))
    return snaps.select("snapshot", "arrival_seq", "position", "product_id")


_SNAP_CTE = ("pos AS (SELECT *, row_number() OVER (ORDER BY arrival_seq) AS position FROM listing_records), "
             "cut AS (SELECT count(*) AS n, CAST(ceil(count(*) / 3.0) AS BIGINT) AS t FROM listing_records), "
             "names AS (SELECT * FROM (VALUES ('small'), ('medium'), ('full')) v(snapshot)), "
             "snaps AS (SELECT names.snapshot, pos.* FROM pos, cut, names WHERE "
             "(names.snapshot = 'small' AND position <= t) OR (names.snapshot = 'medium' AND position <= least(2 * t, n)) "
             "OR names.snapshot = 'full')")
SNAPSHOT_LISTING_LOG_SQL = f"WITH {_SNAP_CTE} SELECT snapshot, arrival_seq, position, product_id FROM snaps"


def summarize_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and first and last product id by arrival of each cumulative snapshot."""
    snaps = snapshot_rows(records(spark, tables_dir).select("arrival_seq", "product_id"))
    return snaps.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("product_id", "arrival_seq").alias("first_product_id"),
        F.max_by("product_id", "arrival_seq").alias("last_product_id"))


SUMMARIZE_SNAPSHOTS_SQL = (f"WITH {_SNAP_CTE} SELECT snapshot, count(*) AS n_rows, "
                           "arg_min(product_id, arrival_seq) AS first_product_id, "
                           "arg_max(product_id, arrival_seq) AS last_product_id FROM snaps GROUP BY snapshot")


def snapshot_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and feature: rows, nulls, mean, and rows kept by preparing that snapshot alone.

    One grouped aggregate gives every snapshot's counts and means; the kept
    count needs the snapshot's own discount mean, so a second grouped pass
    counts rows whose filled discount lies in 0..100.
    """
    snaps = snapshot_rows(records(spark, tables_dir).select("arrival_seq", *FEATURES))
    stats = snaps.groupBy("snapshot").agg(*prep.missing_and_mean_columns(FEATURES))
    d = F.col("discount_percentage")
    filled = F.coalesce(F.when(~F.isnan(d), d), F.col("mean_discount_percentage"))
    kept = (snaps.join(F.broadcast(stats.select("snapshot", "mean_discount_percentage")), "snapshot")
            .groupBy("snapshot").agg(F.count_if(filled.between(0, 100)).alias("n_kept")))
    stats = stats.join(kept, "snapshot", "left")
    long = stats.select("snapshot", "n_rows", "n_kept", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"null_{c}").alias("n_null"), F.col(f"mean_{c}").alias("mean"))
        for c in FEATURES])).alias("f"))
    return long.select("snapshot", F.col("f.feature").alias("feature"), F.col("n_rows").cast("bigint"),
                       F.col("f.n_null").cast("bigint").alias("n_null"), F.col("f.mean").alias("mean"),
                       F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint").alias("n_kept"))


SNAPSHOT_FEATURE_STATS_SQL = (
    f"WITH {_SNAP_CTE}, st AS (SELECT snapshot, count(*) AS n_rows, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}, avg({_nan_null(c)}) AS mean_{c}" for c in FEATURES)
    + " FROM snaps GROUP BY snapshot), kept AS (SELECT s.snapshot, count(*) FILTER (WHERE coalesce("
    + _nan_null("s.discount_percentage") + ", st.mean_discount_percentage) BETWEEN 0 AND 100) AS n_kept "
    "FROM snaps s JOIN st USING (snapshot) GROUP BY s.snapshot) "
    + " UNION ALL ".join(
        f"SELECT st.snapshot, '{c}' AS feature, n_rows, null_{c} AS n_null, mean_{c} AS mean, n_kept "
        f"FROM st JOIN kept USING (snapshot)" for c in FEATURES))


def batch_by_count(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    """Consecutive fixed-size batches of the log by arrival, with size and first and last record."""
    positioned, _ = positions_and_total(records(spark, tables_dir).select("arrival_seq", "product_id"),
                                        ["arrival_seq"])
    return (positioned.withColumn("batch_no", batch_numbers("position", size))
            .groupBy("batch_no").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.min("arrival_seq").alias("first_seq"), F.max("arrival_seq").alias("last_seq"),
                F.min_by("product_id", "arrival_seq").alias("first_product_id"),
                F.max_by("product_id", "arrival_seq").alias("last_product_id")))


BATCH_BY_COUNT_SQL = (
    "WITH pos AS (SELECT *, row_number() OVER (ORDER BY arrival_seq) AS position FROM listing_records) "
    "SELECT CAST(floor((position - 1) / 1000) + 1 AS BIGINT) AS batch_no, count(*) AS n_rows, "
    "min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq, "
    "arg_min(product_id, arrival_seq) AS first_product_id, arg_max(product_id, arrival_seq) AS last_product_id "
    "FROM pos GROUP BY 1")


def category_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct products per top-level category and price-rating label."""
    df = records(spark, tables_dir).select(
        top_category("category").alias("top_category"),
        price_rating_label("discounted_price", "rating").alias("price_rating"), "product_id")
    return df.groupBy("top_category", "price_rating").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("product_id").alias("n_products"))


CATEGORY_SEGMENT_MIX_SQL = (
    f"SELECT {S.top_category('category')} AS top_category, {S.price_rating('discounted_price', 'rating')} AS price_rating, "
    "count(*) AS n_rows, count(DISTINCT product_id) AS n_products FROM listing_records GROUP BY 1, 2")


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the discounted price per top-level category (mergeable sketches, no sort)."""
    df = records(spark, tables_dir).select(top_category("category").alias("top_category"), "discounted_price")
    df = df.where(F.col("discounted_price").isNotNull() & ~F.isnan("discounted_price"))
    agg = df.groupBy("top_category").agg(
        F.percentile_approx("discounted_price", QUANTILES, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n_values"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select("top_category", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("p"),
                      "n_values").select("top_category", F.col("p.q").alias("q"), F.col("p.value").alias("value"),
                                         F.col("n_values").cast("bigint"))


def encode_listing_messages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each logged record as a topic message: product id key and UTF-8 JSON value of its 17 fields.

    The messages are published by arrival to the topic's files in ``folder``, a new one if none is given.
    """
    messages = encode_records(records(spark, tables_dir)).select("arrival_seq", "key", "value")
    publish_to_files(messages, folder or scratch_path(spark, "topic"), "listings", "arrival_seq")
    return messages


def export_snapshot_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the three cumulative snapshots as header CSV sets and read them back.

    Each snapshot replaces the older CSV set in ``folder/<snapshot>`` (a new
    folder under the checkpoint root by default). The rows read back are
    returned, so a reader can compare them with the log.
    """
    folder = folder or scratch_path(spark, "snapshot-csv")
    log = records(spark, tables_dir)
    snaps = snapshot_rows(log.select("arrival_seq", *RECORD_FIELDS)).drop("position").cache()
    try:
        from pyspark.sql import types as T
        from shopseg.schema import RECORD_SCHEMA
        schema = T.StructType([T.StructField("arrival_seq", T.LongType())] + RECORD_SCHEMA.fields)
        parts = []
        for name in SNAPSHOT_NAMES:
            rows = snaps.where(F.col("snapshot") == name).select("arrival_seq", *RECORD_FIELDS)
            path = os.path.join(folder, name)
            if write_snapshot_csv(rows, path):
                parts.append(read_snapshot_csv(spark, path, schema).withColumn("snapshot", F.lit(name)))
        if not parts:
            return snaps.select("snapshot", "arrival_seq", *RECORD_FIELDS).where(F.lit(False))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("snapshot", "arrival_seq", *RECORD_FIELDS)
    finally:
        snaps.unpersist()


EXPORT_SNAPSHOT_CSV_SQL = (f"WITH {_SNAP_CTE} SELECT snapshot, arrival_seq, " + ", ".join(RECORD_FIELDS)
                           + " FROM snaps")


WATCHED = ["discounted_price", "actual_price", "discount_percentage", "rating", "rating_count"]


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a price, discount, rating or review count that the log records for a product."""
    fields = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value"))
                                 for c in WATCHED))).alias("f")
    log = records(spark, tables_dir).where("product_id IS NOT NULL")
    values = (log.select("product_id", "arrival_seq", "timestamp", fields)
              .select("product_id", "arrival_seq", "timestamp", "f.field", "f.value")
              .where("value IS NOT NULL AND NOT isnan(value)"))
    changes = with_previous(values, ["product_id", "field"], "value", "old_value")
    return changes.where("old_value <> value").select("arrival_seq", "field", "product_id", "timestamp", "old_value",
                                                      F.col("value").alias("new_value"))


PRODUCT_HISTORY_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT arrival_seq, '{c}' AS field, product_id, timestamp, CAST({c} AS DOUBLE) AS value FROM listing_records"
        for c in WATCHED) + "), o AS (SELECT *, lag(value) OVER (PARTITION BY product_id, field ORDER BY arrival_seq) AS "
    "old_value FROM v WHERE value IS NOT NULL AND NOT isnan(value)) SELECT arrival_seq, field, product_id, timestamp, "
    "old_value, value AS new_value FROM o WHERE old_value <> value")


COMPARED = EXPORT_COLUMNS[1:]


def compare_export_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a new export would change: each product is new, gone, changed or the same, and in which fields.

    A product's last export line is held against its last record. A number that the log
    lacks counts as 0, since cleaning stores missing numbers so.
    """
    def latest(rows: DataFrame, order: str) -> DataFrame:
        fields = F.struct(*(F.col(c) if c in TEXT_FIELDS else F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)),
                                                                         F.lit(0.0)).alias(c) for c in COMPARED))
        return rows.groupBy("product_id").agg(F.max(order).alias(order), F.max_by(fields, order).alias(f"_{order}"))

    export = latest(clean_listings(read_table(spark, tables_dir, LISTING_EXPORT)), "row_no")
    both = export.join(latest(records(spark, tables_dir), "arrival_seq"), "product_id", "full")
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"_row_no.{c}").eqNullSafe(F.col(f"_arrival_seq.{c}")), F.lit(c)) for c in COMPARED)))
    both = both.withColumn("changed_fields", F.when(F.col("row_no").isNotNull() & F.col("arrival_seq").isNotNull(),
                                                    differing))
    status = (F.when(F.col("arrival_seq").isNull(), "new").when(F.col("row_no").isNull(), "gone")
              .when(F.size("changed_fields") > 0, "changed").otherwise("same"))
    return both.select("product_id", "row_no", "arrival_seq", status.alias("status"), "changed_fields")


def _differs(c: str) -> str:
    if c in TEXT_FIELDS:
        return f"e.{c} IS DISTINCT FROM l.{c}"
    return f"e.{c} <> coalesce({_nan_null(f'CAST(l.{c} AS DOUBLE)')}, 0)"


COMPARE_EXPORT_WITH_LOG_SQL = (
    f"WITH c AS ({CLEAN_LISTINGS_SQL}), e AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY "
    "row_no DESC) = 1), l AS (SELECT * FROM listing_records QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY "
    "arrival_seq DESC) = 1), b AS (SELECT coalesce(e.product_id, l.product_id) AS product_id, row_no, arrival_seq, "
    "CASE WHEN row_no IS NOT NULL AND arrival_seq IS NOT NULL THEN list_filter(["
    + ", ".join(f"CASE WHEN {_differs(c)} THEN '{c}' END" for c in COMPARED)
    + "], lambda x: x IS NOT NULL) END AS changed_fields FROM e FULL JOIN l ON e.product_id = l.product_id) "
    "SELECT product_id, row_no, arrival_seq, CASE WHEN arrival_seq IS NULL THEN 'new' WHEN row_no IS NULL THEN 'gone' "
    "WHEN len(changed_fields) > 0 THEN 'changed' ELSE 'same' END AS status, changed_fields FROM b")


def build_review_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product and review, out of the comma-joined lists of reviewers, titles and texts in the log."""
    return reviews_of(records(spark, tables_dir)).select("product_id", "review_id", *REVIEW_FIELDS, "first_seq", "last_seq")


def _part_sql(c: str) -> str:
    return f"nullif(nullif({S.strip(c)}, ''), 'nan')"


BUILD_REVIEW_TABLE_SQL = (
    "WITH l AS (SELECT product_id, arrival_seq, list_transform(string_split(review_id, ','), "
    f"lambda x: coalesce({_part_sql('x')}, '')) AS ids, "
    + ", ".join(f"string_split({c}, ',') AS {c}s" for c in REVIEW_FIELDS)
    + " FROM listing_records), r AS (SELECT *, unnest(list_distinct(ids)) AS review_id FROM l), "
    "v AS (SELECT product_id, review_id, arrival_seq, "
    + ", ".join(f"CASE WHEN len({c}s) = len(ids) THEN {_part_sql(f'{c}s[list_position(ids, review_id)]')} END AS {c}"
                for c in REVIEW_FIELDS)
    + " FROM r WHERE review_id <> '') SELECT product_id, review_id, "
    + ", ".join(f"arg_max({c}, arrival_seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in REVIEW_FIELDS)
    + ", min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq FROM v GROUP BY 1, 2")
