"""Order-insensitive comparison of Spark results with rows from DuckDB or Python."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row) -> str:
    # floats enter the order rounded coarsely, so last-digit noise cannot reorder rows
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def canonical(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_sort_key)


def same(a, b) -> bool:
    """Equal rows, with floats equal to nine significant digits."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return len(got) == len(expected) and all(same(g, e) for g, e in zip(got, expected))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return canonical(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, canonical(cur.fetchall())
