"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDED_VIEWS = ("agg_files", "map_files", "top_files", "boundary_files", "region_names")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def same_value(a, b, rel: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple]) -> str | None:
    """None when both row multisets agree (floats within tolerance); else a description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    rs = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(same_value(x, y) for x, y in zip(a, b)):
            return f"first difference: {a} vs {b}"
    return None
