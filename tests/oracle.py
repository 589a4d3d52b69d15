"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

FEEDS = ["movie_lines", "credit_lines", "keyword_lines", "movie_links", "ratings"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(df, root: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    """The DataFrame holds exactly the rows of the SQL (as a multiset; in
    order when ``ordered``), with the same column names."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        norm_s = [tuple(_norm(v, digits) for v in r) for r in s_rows]
        norm_d = [tuple(_norm(v, digits) for v in r) for r in d_rows]
        assert norm_s == norm_d
        return
    ms, md = multiset(s_rows, digits), multiset(d_rows, digits)
    if ms != md:
        extra = list((ms - md).items())[:5]
        missing = list((md - ms).items())[:5]
        raise AssertionError(f"rows differ: {len(s_rows)} vs {len(d_rows)}; "
                             f"only in spark {extra}; only in duckdb {missing}")
