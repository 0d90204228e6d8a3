"""Compare a Spark job's result with its SQL statement evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from cohortlink.sources.tables import SOURCE_TABLES, table_path


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every source table of ``source_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def differences(spark_cols, spark_rows, sql_cols, sql_rows, limit: int = 5) -> str:
    """Empty when both sides hold the same columns and the same multiset of rows."""
    if list(spark_cols) != list(sql_cols):
        return f"columns differ: spark {list(spark_cols)} vs sql {list(sql_cols)}"
    a, b = normalised(spark_rows), normalised(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}; "
            f"only in spark {only_a}; only in sql {only_b}")
