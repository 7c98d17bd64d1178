"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None) if v.utcoffset().total_seconds() == 0 else v
        return v.isoformat()
    return v


def rows_of(records, columns, places):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], places) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, sql: str, tables_dir: str, places: int = 6):
    """Same columns, same number of rows and the same values (doubles rounded) in both engines."""
    cur = duck(tables_dir).execute(sql)
    exp_cols = [d[0] for d in cur.description]
    exp_rows = [dict(zip(exp_cols, t)) for t in cur.fetchall()]
    got = spark_df.collect()
    cols = list(spark_df.columns)
    assert cols == exp_cols, (cols, exp_cols)
    a = rows_of([r.asDict() for r in got], cols, places)
    b = rows_of(exp_rows, cols, places)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:3]
