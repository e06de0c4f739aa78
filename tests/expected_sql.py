"""Run reference SQL in DuckDB over a scale's raw tables and compare rows."""

from __future__ import annotations

import math
import os

import duckdb

from podium.plans import sql as reference_sql

TABLES = ["athlete_events", "noc_regions", "host_cities"]


def duckdb_rows(folder: str, name: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(reference_sql.statement(name))
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
