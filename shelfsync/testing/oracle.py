"""Compare a Spark result with the rows reference SQL gives on the same Parquet tables.

The SQL is run by DuckDB with every ``<name>.parquet`` of the snapshot folder registered as
a view ``<name>``. Rows are compared as multisets after normalising values: timestamps to
naive UTC, nested rows and structs to tuples, lists to tuples.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df: DataFrame, sql: str, folder: str, max_shown: int = 5) -> str | None:
    """None if the Spark rows equal the SQL rows (as multisets, by column name), else a
    short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    o_cols, o_rows = duckdb_rows(sql, folder)
    if [c.lower() for c in s_cols] != [c.lower() for c in o_cols]:
        idx = {c.lower(): i for i, c in enumerate(s_cols)}
        missing = [c for c in o_cols if c.lower() not in idx]
        if missing:
            return f"columns differ: spark {s_cols} vs sql {o_cols}"
        s_rows = [tuple(r[idx[c.lower()]] for c in o_cols) for r in s_rows]
    a, b = Counter(s_rows), Counter(o_rows)
    if a == b:
        return None
    only_s, only_o = list((a - b).elements()), list((b - a).elements())
    return (f"{len(s_rows)} spark rows vs {len(o_rows)} sql rows; "
            f"{len(only_s)} only in spark e.g. {only_s[:max_shown]}; {len(only_o)} only in sql e.g. {only_o[:max_shown]}")
