"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

EXPORTS = ("uid_cells", "data_cells", "row_cells", "series_requests", "tag_lookups")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each export registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXPORTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def row_bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in rows)


def spark_bag(df) -> Counter:
    return row_bag(tuple(r) for r in df.collect())


def duckdb_bag(con, sql: str) -> Counter:
    return row_bag(con.execute(sql).fetchall())


def difference(left: Counter, right: Counter, shown: int = 5) -> str:
    """Empty when equal, else a short report of rows only on one side."""
    if left == right:
        return ""
    only_left = list((left - right).elements())[:shown]
    only_right = list((right - left).elements())[:shown]
    return (f"{sum(left.values())} vs {sum(right.values())} rows; "
            f"only left: {only_left}; only right: {only_right}")
