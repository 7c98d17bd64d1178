"""Listing messages: decode a JSON value into a typed record with a reject reason, and encode one.

Decoding parses the value once into a VARIANT and checks each record field's
JSON type there, so booleans never pass as numbers, counts must be integers
and text must be JSON strings. All of it is native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.functions.parsing import parse_count, parse_percent, parse_price, parse_rating
from shopseg.schema import DOUBLE_FIELDS, RECORD_FIELDS, RECORD_SCHEMA, TEXT_FIELDS

# Reasons a message is rejected, in the order they are tested.
NULL_VALUE, NOT_UTF8, NOT_JSON, NOT_OBJECT, WRONG_TYPE = "null_value", "not_utf8", "not_json", "not_object", "wrong_type"

# ISO-8601 local date-time without a zone, as a sender's clock writes it.
LOCAL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"

# How the catalogue export writes each number of a record.
NUMBER_PARSERS = {"discounted_price": parse_price, "actual_price": parse_price, "discount_percentage": parse_percent,
                  "rating": parse_rating, "rating_count": parse_count}

_INTEGER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_NUMBER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"


def utf8_text(c: str) -> Column:
    """Binary as text when it is valid UTF-8, else null."""
    return F.expr(f"CASE WHEN is_valid_utf8({c}) THEN CAST({c} AS STRING) END")


def _field_type(v: str, field: str) -> str:
    return f"schema_of_variant(variant_get({v}, '$.{field}'))"


def _ok(v: str, field: str, numbers_as_text: bool = False) -> str:
    t = _field_type(v, field)
    absent = f"({t} IS NULL OR {t} = 'VOID')"
    if numbers_as_text and field in NUMBER_PARSERS:
        return f"({t} = 'STRING' OR {_ok(v, field)})"
    if field in TEXT_FIELDS:
        return f"({absent} OR {t} = 'STRING')"
    if field in DOUBLE_FIELDS:
        return f"({absent} OR {t} IN {_NUMBER_TYPES} OR {t} LIKE 'DECIMAL%')"
    if field == "rating_count":
        return f"({absent} OR {t} IN {_INTEGER_TYPES})"
    ts = f"variant_get({v}, '$.timestamp', 'string')"
    return (f"({absent} OR ({t} = 'STRING' AND {ts} RLIKE '{LOCAL_TIMESTAMP_PATTERN}' "
            f"AND try_cast({ts} AS TIMESTAMP_NTZ) IS NOT NULL))")


def parsed_json(text: str) -> str:
    """The JSON value that ``text`` holds, and nothing after it, as a VARIANT; else null.

    The parser ignores what follows a value. Put first in an array of two, the
    value is followed by nothing else only if the array still has two elements.
    """
    pair = f"CAST(try_parse_json(concat('[', {text}, ',0]')) AS ARRAY<VARIANT>)"
    return f"transform(array({pair}), _p -> CASE WHEN size(_p) = 2 THEN _p[0] END)[0]"


def allow_repeated_keys(df: DataFrame) -> None:
    """JSON objects may repeat a key, of which the last counts. Spark has only a session setting for that."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_decoded(df: DataFrame, value: str = "value", numbers_as_text: bool = False) -> DataFrame:
    """Add ``reason`` (null when accepted), ``accepted`` and the 17 record fields (null when rejected).

    With ``numbers_as_text`` a number may also be JSON text, which is read as in the catalogue
    export: ``"\u20b91,099"`` is 1099, and invalid or empty text is 0.
    A generator makes the columns, so a filter on them does not parse the value again.
    """
    allow_repeated_keys(df)
    text = f"CASE WHEN is_valid_utf8({value}) THEN CAST({value} AS STRING) END"
    all_ok = " AND ".join(_ok("_v", f, numbers_as_text) for f in RECORD_FIELDS)
    reason = (f"CASE WHEN {value} IS NULL THEN '{NULL_VALUE}' WHEN NOT is_valid_utf8({value}) THEN '{NOT_UTF8}' "
              f"WHEN _v IS NULL THEN '{NOT_JSON}' WHEN coalesce(schema_of_variant(_v), '') NOT LIKE 'OBJECT%' "
              f"THEN '{NOT_OBJECT}' WHEN NOT ({all_ok}) THEN '{WRONG_TYPE}' END")
    fields = ["_s.reason AS reason"]
    for f in RECORD_FIELDS:
        if f == "timestamp":
            e = "try_cast(variant_get(_s.v, '$.timestamp', 'string') AS TIMESTAMP_NTZ)"
        else:
            e = f"variant_get(_s.v, '$.{f}', '{RECORD_SCHEMA[f].dataType.simpleString()}')"
        if numbers_as_text and f in NUMBER_PARSERS:
            is_text = f"_s.reason IS NULL AND {_field_type('_s.v', f)} = 'STRING'"
            fields.append(f"CASE WHEN {is_text} THEN variant_get(_s.v, '$.{f}', 'string') END AS _text_{f}")
            e = f"CASE WHEN NOT coalesce({is_text}, false) THEN {e} END"
        fields.append(f"CASE WHEN _s.reason IS NULL THEN {e} END AS {f}")
    decoded = (f"inline(transform(transform(array({parsed_json(text)}), _v -> struct(_v AS v, {reason} AS reason)), "
               f"_s -> struct({', '.join(fields)})))")
    out = df.select("*", F.expr(decoded)).withColumn("accepted", F.col("reason").isNull())
    if numbers_as_text:
        out = out.withColumns({f: F.when(F.col(f"_text_{f}").isNotNull(), parse(f"_text_{f}")).otherwise(F.col(f))
                               for f, parse in NUMBER_PARSERS.items()}).drop(*[f"_text_{f}" for f in NUMBER_PARSERS])
    return out
