"""Schemas, column lists and column checks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The five numeric listing features, in training order.
TRAINING_FEATURES = ["discounted_price", "actual_price", "discount_percentage", "rating", "rating_count"]

# Text fields of a listing record, in record order around the numbers.
LEADING_TEXT = ["product_id", "product_name", "category"]
TRAILING_TEXT = ["about_product", "user_id", "user_name", "review_id", "review_title", "review_content",
                 "img_link", "product_link"]
TEXT_FIELDS = LEADING_TEXT + TRAILING_TEXT
PRICE_FIELDS = ["discounted_price", "actual_price"]
DOUBLE_FIELDS = ["discounted_price", "actual_price", "discount_percentage", "rating"]

# The 16 columns of the raw export (all text), in record order.
EXPORT_COLUMNS = LEADING_TEXT + ["discounted_price", "actual_price", "discount_percentage", "rating",
                                 "rating_count"] + TRAILING_TEXT

# The 17 fields of a listing record, in order.
RECORD_FIELDS = EXPORT_COLUMNS + ["timestamp"]

RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LEADING_TEXT]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_FIELDS]
    + [T.StructField("rating_count", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TRAILING_TEXT]
    + [T.StructField("timestamp", T.TimestampNTZType())]
)

RAW_EXPORT_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
)

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Segmentation routes of the request service and the features each clusters on.
ROUTE_FEATURES = {
    "/api/cluster_products_by_price_rating": ["discounted_price", "rating"],
    "/api/cluster_products_by_rating_count": ["rating", "rating_count"],
    "/api/cluster_products_by_discount": ["discount_percentage"],
}
REQUEST_FEATURES = ["discounted_price", "rating", "rating_count", "discount_percentage"]


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail before any work when columns are absent, naming every missing one (case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
