"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import pandas as pd


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item())
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return _norm_value(ts)
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (isinstance(x, float) and x != x) or x is pd.NaT or x is pd.NA
                                      else x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str) -> int:
    expected = duckdb_rows(sql, tables_dir)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = normalise(actual), normalise(expected)
    if a != e:
        missing = [r for r in e if r not in set(a)][:5]
        extra = [r for r in a if r not in set(e)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
    return len(a)
