"""Run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = ("participants", "programs", "services", "service_grants", "staff_assignments",
          "case_sessions", "linkages", "assessments", "service_plans", "custody_statuses",
          "court_cases", "critical_incidents")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def assert_same(spark_df, con, sql: str):
    columns = spark_df.columns
    got = as_bag(tuple(r) for r in spark_df.collect())
    want = as_bag(duck_rows(con, sql, columns))
    if got != want:
        extra = got - want
        missing = want - got
        raise AssertionError(
            f"Spark and reference differ: {sum(extra.values())} extra, "
            f"{sum(missing.values())} missing\nextra: {list(extra.items())[:5]}\n"
            f"missing: {list(missing.items())[:5]}")
