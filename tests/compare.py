"""Multiset comparison of a Spark result with rows from an independent statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ("listen_log", "song_files", "storm_events", "temperature_readings", "state_population")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _exact_part(row: tuple) -> tuple:
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _close(x: tuple, y: tuple, rel: float, step: float) -> bool:
    """Equal apart from floats one rounding step (or a relative ``rel``) apart."""
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not (u == v or abs(u - v) <= 1.01 * step + rel * max(1.0, abs(u), abs(v))):
                return False
        elif u != v:
            return False
    return True


def diff(spark_rows, other_rows, digits: int = 6, rel: float = 1e-9) -> tuple[Counter, Counter]:
    """Rows only in the first and only in the second input, as multisets.

    Values are first compared rounded; rows left over are then paired by
    their non-float fields and accepted when their floats agree within
    ``rel`` (rounding alone can split two nearly equal values).
    """
    a, b = normalize(spark_rows, digits), normalize(other_rows, digits)
    extra, missing = a - b, b - a
    if not extra or not missing:
        return extra, missing
    pool: dict[tuple, list] = {}
    for row, n in missing.items():
        pool.setdefault(_exact_part(row), []).extend([row] * n)
    still_extra = Counter()
    for row, n in extra.items():
        for _ in range(n):
            candidates = pool.get(_exact_part(row), [])
            match = next((i for i, other in enumerate(candidates) if _close(row, other, rel, 10.0 ** -digits)), None)
            if match is None:
                still_extra[row] += 1
            else:
                candidates.pop(match)
    still_missing = Counter(r for rows in pool.values() for r in rows)
    return still_extra, still_missing
