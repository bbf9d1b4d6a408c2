"""Comparison of a Spark result with the reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from hearthgrid.plans import sql as oracle_sql
from hearthgrid.sources.raw import BULK_TABLES, FORM_TABLES


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*BULK_TABLES, *FORM_TABLES):
        path = Path(raw_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_rows(con: duckdb.DuckDBPyConnection, name: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(oracle_sql.statement(name))
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, columns: list[str], rows: list[tuple], rel_tol: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and oracle rows, as text (empty when equal as multisets)."""
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in columns]:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {columns}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    mism = 0
    for g, w in zip(got, want):
        same = all((a == b) or (isinstance(a, float) and isinstance(b, float)
                                and math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6)) for a, b in zip(g, w))
        if not same:
            mism += 1
            if mism <= 5:
                problems.append(f"spark {g}\n      sql {w}")
    if mism:
        problems.append(f"{mism} differing rows")
    return problems
