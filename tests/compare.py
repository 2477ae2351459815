"""Order-insensitive comparison of Spark results with DuckDB reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["departments", "aisles", "grocery_products", "product_vectors", "basket_orders", "prior_lines",
          "train_lines", "user_vectors", "int8_user_vectors", "catalog_exports", "group_assignments", "raw_events",
          "request_log"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "%.6g" % v if math.isfinite(v) else str(v)))
        elif isinstance(v, tuple):
            out.append((2, repr(tuple(("%.6g" % x) if isinstance(x, float) else x for x in v))))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, columns) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b):
            diffs = [f"{c}: {x!r} != {y!r}" for c, x, y in zip(columns, a, b) if not _close(x, y)]
            problems.append(f"row {i}: " + "; ".join(diffs))
            if len(problems) > 5:
                break
    return problems
