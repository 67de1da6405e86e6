"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Used by the test suite: each deterministic job has a reference SQL statement
beside its code, and the two results must agree as multisets of rows
(doubles compared after rounding, timestamps as UTC microseconds).
"""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def duckdb_rows(sql: str, data_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def _sort_key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 3), v)
        if isinstance(v, tuple):
            return (2, tuple(part(x) for x in v))
        return (3, str(v))

    return tuple(part(v) for v in row)


def diff(spark_df: DataFrame, sql: str, data_dir: str, digits: int = 9, tol: float = 1e-6, tables=None) -> str | None:
    """None when equal, else a short description of the first differences.

    Rows are compared as multisets: both sides are sorted (doubles by a
    coarse rounding first) and paired, and doubles must agree within a
    relative tolerance, so a sum added in another order still matches.
    """
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir, tables)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} sql={d_cols}"
    a = sorted((tuple(_norm(v, digits) for v in r) for r in s_rows), key=_sort_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in d_rows), key=_sort_key)
    if len(a) != len(b):
        extra_s = list((Counter(a) - Counter(b)).elements())[:5]
        extra_d = list((Counter(b) - Counter(a)).elements())[:5]
        return f"row counts differ: spark={len(a)} sql={len(b)}; only in spark {extra_s}; only in sql {extra_d}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    if not bad:
        return None
    return f"rows differ: {len(bad)} of {len(a)}; first pairs {bad[:3]}"
