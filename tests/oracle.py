"""Compare a Spark job's rows with reference SQL run in DuckDB.

Rows are compared as multisets. Doubles are compared after rounding to
nine significant digits, timestamps as UTC instants, dates as ISO text.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from cartstar import jobs
from cartstar.warehouse import Warehouse

SOURCE_TABLES = ["behavior_log", "ip_locations", "product_catalog", "currency_rates", "product_categories"]


def connect(source_dir: str, spark=None) -> duckdb.DuckDBPyConnection:
    """DuckDB over the source tables; with a session, also over the sale lines and models that have no statement."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    for name in ("dim_location", "fact_behavior") if spark else ():
        con.register(name, getattr(jobs, name)(spark, source_dir).toArrow())
    if spark:
        con.register("sale_lines", Warehouse(spark, source_dir).sale_lines().toArrow())
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def diff(spark_result, duck_result, limit: int = 5) -> str:
    a, b = normalize(spark_result), normalize(duck_result)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
