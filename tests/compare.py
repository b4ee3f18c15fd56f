"""Compare a Spark result with rows from DuckDB: same columns, same row
count, and the same multiset of rows with doubles equal to a relative
tolerance.  Used by the tests and by anyone validating a deployment."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

import duckdb

from tripcube.sources.tables import TABLE_SCHEMAS, table_path


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def same_rows(left: list[tuple], right: list[tuple], digits: int = 9) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    a = sorted((tuple(_norm(v, digits) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in right), key=_key)
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} != {y}"
    return True, "ok"
