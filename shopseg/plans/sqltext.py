"""SQL text (DuckDB dialect) for the parsing and label rules, used to state jobs' results as SQL."""

from __future__ import annotations

from shopseg.functions import labels as L
from shopseg.functions.parsing import FLOAT_PATTERN, INTEGER_PATTERN, MISSING_TOKENS, WHITE_SPACE_CLASS


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def missing(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({', '.join(q(t) for t in MISSING_TOKENS)}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    ws = WHITE_SPACE_CLASS
    return f"regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g')"


def plain_double(c: str) -> str:
    t = strip(c)
    v = f"(CASE WHEN regexp_matches({t}, {q(FLOAT_PATTERN)}) THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def plain_long(c: str) -> str:
    t = strip(c)
    return f"(CASE WHEN regexp_matches({t}, {q(INTEGER_PATTERN)}) THEN TRY_CAST({t} AS BIGINT) END)"


def price(c: str) -> str:
    return f"coalesce({plain_double(f'replace(replace({missing(c)}, {q(chr(0x20B9))}, {q("")}), {q(",")}, {q("")})')}, 0.0)"


def percent(c: str) -> str:
    return f"coalesce({plain_double(f'replace({missing(c)}, {q("%")}, {q("")})')}, 0.0)"


def count(c: str) -> str:
    return f"coalesce({plain_long(f'replace({missing(c)}, {q(",")}, {q("")})')}, CAST(0 AS BIGINT))"


def rating(c: str) -> str:
    return f"coalesce({plain_double(missing(c))}, 0.0)"


def text_or_nan(c: str) -> str:
    return f"coalesce({missing(c)}, 'nan')"


def absent(c: str) -> str:
    return f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"


def price_rating(p: str, r: str) -> str:
    return (f"(CASE WHEN {absent(p)} OR {absent(r)} THEN NULL "
            f"WHEN {p} > {L.PRICE_THRESHOLD} AND {r} < {L.LOW_RATING} THEN {q(L.HIGH_PRICE_LOW_RATING)} "
            f"WHEN {p} < {L.PRICE_THRESHOLD} AND {r} > {L.HIGH_RATING} THEN {q(L.LOW_PRICE_HIGH_RATING)} "
            f"ELSE {q(L.MID_PRICE_MID_RATING)} END)")


def rating_count(r: str, n: str) -> str:
    return (f"(CASE WHEN {absent(r)} OR {absent(n)} THEN NULL "
            f"WHEN {r} > {L.HIGH_RATING} AND {n} > {L.HIGH_REVIEWS} THEN {q(L.HIGH_RATING_HIGH_REVIEWS)} "
            f"WHEN {r} < {L.LOW_RATING} AND {n} < {L.LOW_REVIEWS} THEN {q(L.LOW_RATING_LOW_REVIEWS)} "
            f"ELSE {q(L.MID_RATING_MID_REVIEWS)} END)")


def discount(d: str) -> str:
    return (f"(CASE WHEN {absent(d)} THEN NULL WHEN {d} > {L.HIGH_DISCOUNT_ABOVE} THEN {q(L.HIGH_DISCOUNT)} "
            f"WHEN {d} BETWEEN {L.MEDIUM_DISCOUNT_FROM} AND {L.HIGH_DISCOUNT_ABOVE} THEN {q(L.MEDIUM_DISCOUNT)} "
            f"ELSE {q(L.LOW_DISCOUNT)} END)")


def top_category(c: str) -> str:
    return f"split_part({c}, '|', 1)"
