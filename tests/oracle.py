"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0)
                 for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(got, want, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Bag equality with a float tolerance; returns (ok, message)."""
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(got, want)):
        if len(a) != len(b):
            return False, f"row {i}: width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"row {i}: {a} != {b}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {a} != {b}"
            elif x != y:
                return False, f"row {i}: {a} != {b}"
    return True, ""


def assert_matches(df, data_dir, sql, ordered=False, **tol):
    got = rows_of_spark(df)
    want = rows_of_duck(duck(data_dir), sql)
    ok, msg = same_rows(got, want, ordered=ordered, **tol)
    assert ok, msg
    return got
