"""Run reference SQL with DuckDB over a table folder and compare with Spark results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["ontime_raw", "ontime_typed", "input_files", "train_requests"]


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else (0.0 if v == 0 else float(f"{v:.{digits}g}"))
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(df, table_dir: str, sql: str, digits: int = 9) -> None:
    names, expected = duckdb_rows(table_dir, sql)
    assert list(df.columns) == names
    got = as_multiset([tuple(r) for r in df.collect()], digits)
    want = as_multiset(expected, digits)
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
