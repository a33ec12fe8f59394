"""Compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from lendlake.sources.schema import ALL_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def assert_same(df, sql: str, folder: str, ordered_by: str | None = None) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same rows (as multisets)."""
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == names, (df.columns, names)
    got = df.collect()
    g, e = rows(got), rows(expected)
    if g != e:
        extra = list((g - e).items())[:5]
        missing = list((e - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}")
    if ordered_by is not None:
        keys = [r[ordered_by] for r in got]
        assert all(a is None or b is None or a >= b for a, b in zip(keys, keys[1:])), "not in order"
