"""Run a DuckDB statement over the test tables and compare with a DataFrame."""

from __future__ import annotations

import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from cabflow.plans.star_jobs import staged_trips

TABLES = ["taxi_trips_raw", "landing_files", "landing_lines", "load_history"]


def duck_rows(data_dir: str, sql: str, staged: DataFrame | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    if staged is not None:
        trips = staged.toArrow()
        con.register("staged_trips", trips)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(v)
    return v


def same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> tuple[bool, str]:
    staged = staged_trips(df.sparkSession, data_dir) if "staged_trips" in sql else None
    cols, expected = duck_rows(data_dir, sql, staged)
    actual = [tuple(r) for r in df.collect()]
    if df.columns != cols:
        return False, f"columns {df.columns} != {cols}"
    a = [tuple(_norm(x) for x in r) for r in actual]
    b = [tuple(_norm(x) for x in r) for r in expected]
    if ordered:
        return a == b, f"first difference: {next(((x, y) for x, y in zip(a, b) if x != y), None)}"
    ca, cb = Counter(a), Counter(b)
    extra, missing = ca - cb, cb - ca
    return not extra and not missing, f"only spark: {list(extra)[:3]} only duckdb: {list(missing)[:3]}"
