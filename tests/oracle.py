"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("news", "search_requests", "topics", "publisher_stems")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("m", tuple(sorted((_norm(k), _norm(v)) for k, v in value.items())))
    return ("s", value)


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(exact part, float part) of a normalised row."""
    exact = tuple(("f", None) if v[0] == "f" else v for v in row)
    floats = tuple(v[1] for v in row if v[0] == "f")
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    # Sums of doubles differ in their last bits with the order of addition.
    return all(
        (x is None and y is None)
        or (x is not None and y is not None and (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))))
        for x, y in zip(a, b)
    )


def canonical(rows) -> dict[tuple, list[tuple]]:
    groups: dict[tuple, list[tuple]] = {}
    for row in rows:
        exact, floats = _split(tuple(_norm(v) for v in row))
        groups.setdefault(exact, []).append(floats)
    for values in groups.values():
        values.sort(key=lambda t: tuple((v is None, v if v is not None else 0.0) for v in t))
    return groups


def differences(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Empty when the Spark frame and the SQL give the same rows (floats to 1e-9 relative)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
    got = canonical(got_rows)
    want = canonical(expected)
    bad = []
    for key in set(got) | set(want):
        a, b = got.get(key, []), want.get(key, [])
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((key, a[:2], b[:2]))
    if bad:
        problems.append(
            f"{len(got_rows)} rows vs {len(expected)}; {len(bad)} groups differ, e.g. {bad[:limit]}"
        )
    return problems
