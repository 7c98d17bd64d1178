"""Estimates stay within their stated error of exact brute-force answers."""

import math

from pyspark.sql import functions as F
from shopseg.plans import topic_jobs as T
from tests.conftest import tables


def test_distinct_products_within_tolerance(spark):
    est = {r.day: r.approx_products for r in T.approx_distinct_products(spark, tables("sf0.01")).collect()}
    acc = T.decoded_topic(spark, tables("sf0.01")).where("accepted").select(
        F.to_date("broker_ts").alias("day"), "product_id")
    exact = {r.day: r.n for r in acc.groupBy("day").agg(F.count_distinct("product_id").alias("n")).collect()}
    exact[None] = acc.select(F.count_distinct("product_id")).first()[0]
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / max(exact[d], 1) for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
