"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("locations", "vaccinations", "vaccination_reports", "populations")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when the results agree (as multisets, or in order), else a short description."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs reference {cols}"
    got = spark_rows(spark_df)
    if ordered:
        if got != expected:
            for i, (a, b) in enumerate(zip(got, expected)):
                if a != b:
                    return f"row {i} differs: spark {a} vs reference {b}"
            return f"row counts differ: spark {len(got)} vs reference {len(expected)}"
        return None
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        extra = list((cg - ce).elements())[:3]
        missing = list((ce - cg).elements())[:3]
        return f"{len(got)} vs {len(expected)} rows; only in spark {extra}; only in reference {missing}"
    return None
