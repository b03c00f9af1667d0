"""Helpers to compare a Spark result with DuckDB result SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "tickwise" / "plans" / "sql"
TABLES = ("listings", "daily_prices", "bar_updates", "price_lines", "update_publishers")


def result_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        source = os.path.join(root, t) + ".parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        # Dates arrive as midnight datetimes from DuckDB and as dates from Spark.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(x) -> str:
    return f"{x:.6g}" if isinstance(x, float) else str(x)


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got.itertuples(index=False, name=None)]
        e = [tuple(_norm(x) for x in r) for r in expected.itertuples(index=False, name=None)]
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"{a} != {b}"
