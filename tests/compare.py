"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("customers", "purchases", "customer_updates")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v, digits: int = 9):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    return v


def canon_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(canon(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, source_dir: str, sql: str, digits: int = 9, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        assert [tuple(canon(v, digits) for v in r) for r in got] == [
            tuple(canon(v, digits) for v in r) for r in expected
        ]
    g, e = canon_rows(got, digits), canon_rows(expected, digits)
    if g != e:
        diffs = [(a, b) for a, b in zip(g, e) if a != b][:5]
        raise AssertionError(f"{len(diffs)}+ rows differ, first: {diffs}")
