"""Comparison helpers: normalise Spark and DuckDB rows to plain comparable values."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("menu_dishes", "staff_members", "patrons", "food_orders", "order_lines", "status_log", "outbox",
          "request_keys", "order_requests", "status_commands", "line_commands", "delivery_results")


class Approx(float):
    """A float that equals another within a relative 1e-9, so summation order does not matter."""

    def __eq__(self, other):
        return isinstance(other, float) and abs(self - other) <= 1e-9 * max(1.0, abs(self), abs(other))

    def __hash__(self):
        return 0

    def __str__(self):
        return f"{float(self):.3f}"


def norm(v):
    if isinstance(v, float):
        return Approx(v)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=key)
