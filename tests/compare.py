"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("customers", "products", "shop_orders", "order_items", "promotions", "flights",
          "airports")


def duck(root: str):
    """A DuckDB connection with each table of ``root`` registered as a view.

    A table is ``<root>/<name>.parquet``, either one file or a folder of files.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if math.isfinite(v) else ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    return (type(v).__name__, v)


def _key(row):
    return tuple((v is None, _norm(v) if v is not None else ("", 0)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, Decimal)) and isinstance(b, (int, Decimal)):
        return Decimal(a) == Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_match(spark_rows, duck_rows) -> tuple[bool, str]:
    """True when both row lists hold the same multiset of rows (floats to 1e-9)."""
    s = sorted((tuple(r) for r in spark_rows), key=_key)
    d = sorted((tuple(r) for r in duck_rows), key=_key)
    if len(s) != len(d):
        return False, f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for x, y in zip(s, d):
        if len(x) != len(y) or not all(_same(a, b) for a, b in zip(x, y)):
            return False, f"first difference: spark {x} duckdb {y}"
    return True, ""


def check_against_sql(df, sql: str, root: str) -> None:
    con = duck(root)
    rel = con.execute(sql)
    names = [c[0] for c in rel.description]
    want = rel.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    ok, msg = rows_match(df.collect(), want)
    assert ok, msg
