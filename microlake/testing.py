"""Helpers to compare query results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "plans" / "sql"


def reference_sql(name: str) -> str | None:
    """The reference SQL kept beside the library for query ``name``, if any."""
    p = SQL_DIR / f"{name}.sql"
    return p.read_text(encoding="utf-8") if p.exists() else None


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<data_dir>/*.parquet`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "as_integer_ratio"):
        return round(float(v), digits) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    """Rows as a bag with floats rounded, NaN as NULL and dates as ISO text."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff_rows(left_rows, right_rows, digits: int = 6, show: int = 5) -> str | None:
    """None when both bags of rows are equal after rounding floats to ``digits``; else a report."""
    a, b = normalise(left_rows, digits), normalise(right_rows, digits)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"{sum(a.values())} vs {sum(b.values())} rows; only left: {only_a}; only right: {only_b}"


def spark_rows(df) -> list[tuple]:
    """A DataFrame's rows as plain tuples."""
    return [tuple(r) for r in df.collect()]
