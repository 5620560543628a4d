"""Compare a Spark result with a DuckDB result as bags of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "customers", "sellers", "products", "geolocation", "shop_orders", "order_items", "order_payments",
    "order_reviews", "postal_regions", "generation_runs",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_bag(left: list[tuple], right: list[tuple], rel: float = 1e-6) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left), sorted(right)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for p, q in zip(x, y):
            if p == q:
                continue
            if p[0] == 2 and q[0] == 2 and math.isclose(p[1], q[1], rel_tol=rel, abs_tol=1e-6):
                continue
            return False, f"first difference: {x} vs {y}"
    return True, ""
