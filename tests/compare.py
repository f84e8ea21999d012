"""Comparing a Spark result with the rows of a DuckDB statement, as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("employees", "sport_declarations", "route_responses", "activities", "activity_inserts",
          "change_messages", "delivery_attempts")


def duck(folder: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral_value() else str(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, con, sql: str) -> None:
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = normalise(spark_rows(df))
    want = normalise(exp_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;"
        f" e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
