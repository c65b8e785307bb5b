"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from cinespark.sources.tables import RAW_TABLES, table_path

DIGITS = 6


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, DIGITS) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in records)


def duckdb_rows(sql: str, folder: str, names=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, sql: str, folder: str, empty_as_null: bool = False):
    cols, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = spark_df.collect()
    fix = (lambda r: tuple(None if v == "" else v for v in r)) if empty_as_null else (lambda r: tuple(r))
    a, b = rows_of(fix(r) for r in got), rows_of(fix(r) for r in expected)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
