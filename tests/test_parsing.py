"""Parsers and labels on hand-made values, including dirty and boundary cases."""



import pytest
from pyspark.sql import functions as F
from shopseg.functions.parsing import (cast_plain_double, missing_to_null, parse_count, parse_percent, parse_price,
                                       parse_rating)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


PRICE = [("₹1,099", 1099.0), (" ₹1,39,900.50 ", 139900.5), ("-₹5", -5.0), ("$10", 0.0), ("₹", 0.0),
         (None, 0.0), ("call us", 0.0), ("₹１２３", 0.0), ("NA", 0.0), ("\t₹223", 223.0), ("₹451.00", 451.0),
         ("1e999", 0.0), ("inf", 0.0)]
PERCENT = [("64%", 64.0), (" 12.5 % ", 12.5), ("150%", 150.0), ("1,000%", 0.0), (None, 0.0), ("-5%", -5.0),
           ("<NA>", 0.0)]
COUNT = [("24,269", 24269), ("1,14,925", 114925), ("+7", 7), ("12.0", 0), ("1e3", 0), ("1_000", 0), (None, 0),
         (" 35 ", 35), ("99999999999999999999", 0)]
RATING = [("\t4.2\n", 4.2), ("1e3", 1000.0), ("4,2", 0.0), ("NAN", 0.0), ("1d", 0.0), ("", 0.0), ("|", 0.0),
          ("4.5 out of 5", 0.0), (" 4.0 ", 4.0), (".5", 0.5), ("5.", 5.0)]


@pytest.mark.parametrize("fn,cases", [(parse_price, PRICE), (parse_percent, PERCENT), (parse_count, COUNT),
                                      (parse_rating, RATING)], ids=["price", "percent", "count", "rating"])
def test_parsers(spark, fn, cases):
    got = _eval(spark, [c[0] for c in cases], fn)
    assert got == [c[1] for c in cases]


def test_cast_plain_double_removes_nothing(spark):
    got = _eval(spark, ["₹1,099", "24,269", "64%", " 4.2 ", "1e3", None, "nan", "0x1p3"], cast_plain_double)
    assert got == [None, None, None, 4.2, 1000.0, None, None, None]


def test_missing_tokens_are_exact(spark):
    got = _eval(spark, ["NA", " NA", "na", "#N/A N/A", "None", "none", "", "|"], missing_to_null)
    assert got == [None, " NA", "na", None, None, "none", None, "|"]
