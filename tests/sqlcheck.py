"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def spark_rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    finally:
        con.close()


def assert_same(df, tables_dir: str, sql: str):
    got, want = spark_rows(df), sql_rows(tables_dir, sql)
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows, expected {len(want)}; spark-only {sorted(g - w, key=repr)[:3]}; "
            f"sql-only {sorted(w - g, key=repr)[:3]}")
