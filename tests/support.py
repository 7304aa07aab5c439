"""Helpers to compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from catchgrid.operators.reference_sql import reference_sql
from catchgrid.schemas import INPUT_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{Path(root) / name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(exact part, float part) of a row; floats are compared with a tolerance."""
    exact = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def rows_of_spark(df, drop=()) -> list[tuple]:
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def rows_of_sql(con, sql: str, drop=()) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    data = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return cols, [tuple(_norm(row[i]) for i in idx) for row in data]


def same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[list, list]:
    """Rows only in ``expected`` and rows only in ``got``, floats within ``rel``."""
    def groups(rows):
        out: dict[tuple, list[tuple]] = {}
        for row in rows:
            exact, floats = _split(row)
            out.setdefault(exact, []).append(floats)
        return out

    g, e = groups(got), groups(expected)
    missing, extra = [], []
    for key in set(g) | set(e):
        a, b = sorted(g.get(key, [])), sorted(e.get(key, []))
        if len(a) != len(b):
            missing += [(key, x) for x in b[len(a):]] or [(key, "count")]
            extra += [(key, x) for x in a[len(b):]] or [(key, "count")]
            continue
        for x, y in zip(a, b):
            if not all(math.isclose(u, v, rel_tol=rel, abs_tol=1e-9) for u, v in zip(x, y)):
                missing.append((key, y))
                extra.append((key, x))
    return missing, extra


def assert_same(df, con, name: str, drop=()) -> None:
    cols, expected = rows_of_sql(con, reference_sql(name), drop)
    got_cols = [c for c in df.columns if c not in drop]
    assert got_cols == cols, f"{name}: columns {got_cols} != {cols}"
    got = rows_of_spark(df, drop)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, expected {len(expected)}"
    missing, extra = same_rows(got, expected)
    assert not missing and not extra, (
        f"{name}: {len(missing)} rows differ; e.g. expected {missing[:3]} got {extra[:3]}")
