"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ridership_counts", "collision_persons", "counting_points", "felony_counts", "transit_safety")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def _sortable(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 6):.6f}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def assert_same_rows(spark_rows, sql_result, rel_tol: float = 1e-9, abs_tol: float = 1e-9):
    """Same multiset of rows, floats equal within a tolerance."""
    columns, expected = sql_result
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_sortable)
    exp.sort(key=_sortable)
    for g, e in zip(got, exp):
        assert len(g) == len(e), f"width {len(g)} != {len(e)}: {g} vs {e}"
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{g} != {e}"
                elif isinstance(a, str) or isinstance(b, str):
                    assert a == b, f"{g} != {e}"
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), f"{g} != {e}"
            else:
                assert a == b, f"{g} != {e}"


def compare(df, source_dir: str, sql: str, **tol):
    assert_same_rows(df.collect(), sql_rows(source_dir, sql), **tol)
