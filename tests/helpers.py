"""Comparing Spark results with DuckDB expected-result SQL and with expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return norm_rows(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, norm_rows(cur.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    if actual != expected:
        a, e = set(actual), set(expected)
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; "
            f"only in actual: {sorted(a - e, key=_sort_key)[:5]}; only in expected: {sorted(e - a, key=_sort_key)[:5]}"
        )


def assert_matches_sql(df, sql: str, tables_dir: str):
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    assert_same_rows(spark_rows(df), expected)
