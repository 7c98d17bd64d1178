"""Reviews out of the comma-joined lists that listing records carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.functions.parsing import strip_white_space

REVIEW_FIELDS = ["user_id", "user_name", "review_title", "review_content"]


def _given(part: Column) -> Column:
    """The part without white space around it; null if that leaves nothing or ``nan``."""
    text = strip_white_space(part)
    return F.when(~text.isin("", "nan"), text)


def reviews_of(records: DataFrame, order_col: str = "arrival_seq") -> DataFrame:
    """One row per product and review, with the first and last record that list it.

    A field's list counts only if it is as long as the list of ids, since names and texts may hold
    commas themselves. Each field is taken from the latest record that has a value for the review,
    so one record with a broken list does not erase what an earlier one told.
    """
    lists = records.select("product_id", order_col, F.split("review_id", ",").alias("_parts"),
                           *[F.split(c, ",").alias(c) for c in REVIEW_FIELDS])
    lists = lists.withColumn("_ids", F.transform("_parts", _given))
    listed = lists.withColumn("review_id", F.explode(F.array_distinct(F.array_compact("_ids"))))
    place = F.array_position("_ids", F.col("review_id")).cast("int")
    values = {c: F.when(F.size(c) == F.size("_ids"), _given(F.element_at(c, place))) for c in REVIEW_FIELDS}
    rows = listed.select("product_id", order_col, "review_id", *[v.alias(c) for c, v in values.items()])
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(order_col, c)))[c].alias(c) for c in REVIEW_FIELDS]
    return rows.groupBy("product_id", "review_id").agg(
        *latest, F.min(order_col).alias("first_seq"), F.max(order_col).alias("last_seq"))
