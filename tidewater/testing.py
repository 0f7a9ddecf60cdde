"""Helpers to compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

SOURCE_TABLES = ("txn_landing", "cust_landing", "txn_messages", "cust_source", "source_params", "run_events")


def duckdb_connection(source_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir.rstrip('/')}/{t}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """Whether the Spark rows equal the SQL rows (as multisets); a short report otherwise."""
    got = normalized(spark_rows(spark_df), digits)
    want = normalized(con.execute(sql).fetchall(), digits)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    missing = want - got
    extra = got - want
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
