"""Parsers that turn the export's dirty text into numbers, as native column expressions.

Every parser is a ``Column -> Column`` function, so it runs inside whole-stage
code generation on executors and works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the export uses for "missing" (the CSV reader's default NA tokens plus the empty text).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
                  "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# Characters with the Unicode White_Space property, as a regex class (Java and RE2 syntax).
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                     r"\x{202F}\x{205F}\x{3000}]")

# A plain decimal or scientific number with ASCII digits, and a plain integer.
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null when the text is null or one of the missing-value tokens (exact match); else unchanged."""
    c = as_column(c)
    return F.when(c.isNull() | c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(as_column(c), f"^{ws}+|{ws}+$", "")


def plain_double(c: Column | str) -> Column:
    """Double of a plain number text after stripping white space; null when not a finite plain number."""
    t = strip_white_space(c)
    value = F.when(t.rlike(FLOAT_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def plain_long(c: Column | str) -> Column:
    """64-bit integer of a plain integer text after stripping white space; null when invalid or too big."""
    t = strip_white_space(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_price(c: Column | str, default: float | None = 0.0) -> Column:
    """Rupee price text to a number: drop every ``₹`` and comma, then parse; ``default`` when missing or invalid."""
    value = plain_double(F.translate(missing_to_null(c), "₹,", ""))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def parse_percent(c: Column | str, default: float | None = 0.0) -> Column:
    """Discount text such as ``64%`` to a number on a 0-100 scale, unclamped; ``default`` when missing or invalid."""
    value = plain_double(F.translate(missing_to_null(c), "%", ""))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def parse_count(c: Column | str, default: int | None = 0) -> Column:
    """Review-count text such as ``24,269`` to a whole number; ``default`` when missing or invalid."""
    value = plain_long(F.translate(missing_to_null(c), ",", ""))
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def parse_rating(c: Column | str, default: float | None = 0.0) -> Column:
    """Rating text to a number; ``default`` when missing, empty, ``nan`` in any case or otherwise invalid."""
    value = plain_double(missing_to_null(c))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def cast_plain_double(c: Column | str) -> Column:
    """Straight cast of raw text to a double, with nothing removed first: null when missing or not a plain number."""
    return plain_double(missing_to_null(c))


def text_or_nan(c: Column | str) -> Column:
    """Text as stored, or the text ``nan`` where it is missing."""
    return F.coalesce(missing_to_null(c), F.lit("nan"))
