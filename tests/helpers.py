"""Helpers for tests: normalised multiset comparison and small table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

from milepost.sources.schemas import SCHEMAS


def norm(value):
    """A hashable, type-neutral form of a Spark or DuckDB value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value == value.to_integral() else str(value))
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.sql(sql).fetchall())


def assert_same_rows(got: Counter, expected: Counter, limit: int = 3) -> None:
    if got != expected:
        missing = list((expected - got).items())[:limit]
        extra = list((got - expected).items())[:limit]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
                             f"missing {missing}; extra {extra}")


def json_value(text: str):
    return json.loads(text)


def write_tables(spark, folder: str, **rows) -> None:
    """Write each named table from Python rows (missing tables are written empty)."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def dec(text: str) -> decimal.Decimal:
    return decimal.Decimal(text)
