"""Jobs over the raw listing export: reading, parsing, cleaning, publishing and scoring its lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.functions.parsing import parse_count, parse_percent, parse_price, parse_rating
from shopseg.operators.cleaning import cast_snapshot_features as cast_features
from shopseg.operators.cleaning import clean_listings as clean_lines
from shopseg.operators.cleaning import to_listing_records
from shopseg.operators.preparation import filter_valid_discount
from shopseg.operators.training import train_segments
from shopseg.plans import sqltext as S
from shopseg.schema import EXPORT_COLUMNS, TEXT_FIELDS, TRAINING_FEATURES
from shopseg.session import scratch_path
from shopseg.sources.export import raw_listings
from shopseg.sources.log import export_fingerprint
from shopseg.sources.topic import publish_to_files
from shopseg.sources.tables import LISTING_EXPORT, LISTING_RECORDS, read_table
from shopseg.streaming.ingest import IngestPaths, load_export


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_listings(read_table(spark, tables_dir, LISTING_EXPORT))


def read_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line as text, missing-value tokens as nulls, all other text unchanged."""
    return export_lines(spark, tables_dir)


READ_RAW_LISTINGS_SQL = (
    "SELECT row_no, " + ", ".join(f"{S.missing(c)} AS {c}" for c in EXPORT_COLUMNS) + " FROM listing_export")


def parse_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rupee prices of each line as numbers, 0.0 when missing or invalid."""
    raw = read_table(spark, tables_dir, LISTING_EXPORT)
    return raw.select("row_no", parse_price("discounted_price").alias("discounted_price"),
                      parse_price("actual_price").alias("actual_price"))


PARSE_PRICE_SQL = (f"SELECT row_no, {S.price('discounted_price')} AS discounted_price, "
                   f"{S.price('actual_price')} AS actual_price FROM listing_export")


def parse_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's discount on a 0-100 scale, unclamped, 0.0 when missing or invalid."""
    raw = read_table(spark, tables_dir, LISTING_EXPORT)
    return raw.select("row_no", parse_percent("discount_percentage").alias("discount_percentage"))


PARSE_PERCENT_SQL = f"SELECT row_no, {S.percent('discount_percentage')} AS discount_percentage FROM listing_export"


def parse_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's review count as a whole number, 0 when missing or invalid."""
    raw = read_table(spark, tables_dir, LISTING_EXPORT)
    return raw.select("row_no", parse_count("rating_count").alias("rating_count"))


PARSE_COUNT_SQL = f"SELECT row_no, {S.count('rating_count')} AS rating_count FROM listing_export"


def parse_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's rating as a number, 0.0 when missing or invalid."""
    raw = read_table(spark, tables_dir, LISTING_EXPORT)
    return raw.select("row_no", parse_rating("rating").alias("rating"))


PARSE_RATING_SQL = f"SELECT row_no, {S.rating('rating')} AS rating FROM listing_export"


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line as a typed 16-field listing record; no column is null."""
    return clean_lines(read_table(spark, tables_dir, LISTING_EXPORT))


def _clean_select() -> str:
    parts = ["row_no"]
    for c in EXPORT_COLUMNS:
        if c in TEXT_FIELDS:
            parts.append(f"{S.text_or_nan(c)} AS {c}")
        elif c in ("discounted_price", "actual_price"):
            parts.append(f"{S.price(c)} AS {c}")
        elif c == "discount_percentage":
            parts.append(f"{S.percent(c)} AS {c}")
        elif c == "rating":
            parts.append(f"{S.rating(c)} AS {c}")
        else:
            parts.append(f"{S.count(c)} AS {c}")
    return ", ".join(parts)


CLEAN_LISTINGS_SQL = f"SELECT {_clean_select()} FROM listing_export"


def cast_snapshot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five numeric columns cast straight from raw text, null where the text is no plain number."""
    return cast_features(read_table(spark, tables_dir, LISTING_EXPORT))


CAST_SNAPSHOT_FEATURES_SQL = ("SELECT row_no, " + ", ".join(
    f"{S.plain_double(S.missing(c))} AS {c}" for c in TRAINING_FEATURES) + " FROM listing_export")


def encode_records(records: DataFrame) -> DataFrame:
    """Key (product id as UTF-8) and value (the 17-field record as UTF-8 JSON) of each record.

    Timestamps are written as ``yyyy-MM-ddTHH:mm:ss.ffffff``; NaN becomes JSON null.
    """
    fields = []
    for c in EXPORT_COLUMNS:
        if c in ("discounted_price", "actual_price", "discount_percentage", "rating"):
            fields.append(F.when(~F.isnan(c), F.col(c)).alias(c))
        else:
            fields.append(F.col(c))
    fields.append(F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return records.select(F.encode(F.col("product_id"), "UTF-8").alias("key"),
                          F.encode(value, "UTF-8").alias("value"), *[c for c in records.columns
                                                                     if c not in RECORD_COLUMNS])


RECORD_COLUMNS = set(EXPORT_COLUMNS) | {"timestamp"}


def publish_listing_export(spark: SparkSession, tables_dir: str, send_time: dt.datetime | None = None,
                           folder: str | None = None) -> DataFrame:
    """Each export line cleaned, shaped into a 17-field record and encoded as a keyed JSON message.

    ``send_time`` (local time) stamps every record; by default the job's local
    time. The messages are published in ``row_no`` order to the topic's files in ``folder``, a new one
    if none is given; ``sources.topic.publish`` sends them to a broker instead.
    """
    export = read_table(spark, tables_dir, LISTING_EXPORT)
    records = to_listing_records(clean_lines(export), send_time)
    messages = encode_records(records).select("row_no", "key", "value")
    publish_to_files(messages, folder or scratch_path(spark, "topic"), "listings", "row_no")
    return messages


def backfill_log_from_export(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None,
                             folder: str | None = None) -> DataFrame:
    """Export lines cleaned, stamped with ``load_time`` and numbered after the existing arrival log.

    They are appended to the log in ``folder``, a new one if none is given, which a topic stream may
    write too. Loading the same export again appends nothing; another one is numbered after it.
    """
    export = read_table(spark, tables_dir, LISTING_EXPORT)
    last = read_table(spark, tables_dir, LISTING_RECORDS).agg(F.max("arrival_seq")).first()[0] or 0
    records = to_listing_records(clean_lines(export), load_time or dt.datetime.now())
    paths = IngestPaths.under(folder or scratch_path(spark, "backfill"))
    return load_export(spark, records, paths, export_fingerprint(export), last).select(
        "row_no", "seq", *EXPORT_COLUMNS, "timestamp")


def segment_catalogue_from_export(spark: SparkSession, tables_dir: str, k: int = 3,
                                  seed: int = 42) -> DataFrame:
    """Flagship: clean the export's numbers, keep valid discounts, standardise, cluster into segments, profile.

    Missing numbers were already cleaned to 0.0 / 0, so nothing is imputed.
    """
    clean = clean_lines(read_table(spark, tables_dir, LISTING_EXPORT))
    features = clean.select("row_no", *[F.col(c).cast("double").alias(c) for c in TRAINING_FEATURES])
    kept = filter_valid_discount(features)
    profile, _ = train_segments(kept, ["row_no"], TRAINING_FEATURES, k=k, seed=seed)
    return profile
