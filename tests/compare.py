"""Helpers that compare Spark results with DuckDB statements as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

GRAPH_TABLES = ("repos", "actors", "relationships", "edge_dump", "network_requests")


def duck_rows(sql: str, folder: str) -> list[tuple]:
    """Rows of ``sql`` over the tables of ``folder``, with structs as tuples and maps as dicts."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in GRAPH_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    relation = con.sql(sql)
    is_map = [str(t).startswith("MAP") for t in relation.types]
    return [
        tuple(
            {k: dict_structs(v) for k, v in value.items()} if flag and value is not None else dict_structs(value)
            for value, flag in zip(row, is_map)
        )
        for row in relation.fetchall()
    ]


def norm(value, places: int = 6):
    """A hashable, tolerance-free form of a value: floats rounded, NaN and null told apart."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value + 1e-10, places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((norm(k, places), norm(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def struct_rows(rows) -> list[tuple]:
    out = []
    for row in rows:
        out.append(tuple(norm(v) for v in (row.values() if isinstance(row, dict) else row)))
    return out


def dict_structs(value):
    """DuckDB returns structs as dicts; turn them into tuples in field order."""
    if isinstance(value, dict):
        return tuple(dict_structs(v) for v in value.values())
    if isinstance(value, list):
        return [dict_structs(v) for v in value]
    return value


def assert_same_rows(spark_df, sql: str, folder: str, places: int = 6) -> int:
    """Assert that ``spark_df`` and the DuckDB ``sql`` give the same multiset of rows."""
    got = Counter(tuple(norm(v, places) for v in row) for row in spark_df.collect())
    want = Counter(tuple(norm(v, places) for v in row) for row in duck_rows(sql, folder))
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} from Spark, {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
    return sum(got.values())
