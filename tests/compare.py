"""Compare a Spark result with a DuckDB statement over the same raw tables."""

import datetime
import math
from collections import Counter

import duckdb

from tests.conftest import RAW_TABLES


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def assert_same_rows(df, folder: str, sql: str, digits: int = 6, ignore=()):
    """The Spark DataFrame and the SQL give the same multiset of rows and columns."""
    cols, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = Counter(tuple(_norm(r[i], digits) for i in keep) for r in df.collect())
    want = Counter(tuple(_norm(r[i], digits) for i in keep) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra;"
        f" e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
