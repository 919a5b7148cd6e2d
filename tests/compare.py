"""Helpers to compare a Spark result with the DuckDB reference SQL of the same job."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "var_dictionary", "wave_metadata", "value_labels", "variable_groups", "countries", "answer_cells",
    "crosswalk_edits", "dictionary_updates", "stored_crosswalk", "missing_codes",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the survey tables of ``base`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the first differences."""
    if spark_rows == duck_rows:
        return ""
    only_s = list((spark_rows - duck_rows).items())[:limit]
    only_d = list((duck_rows - spark_rows).items())[:limit]
    return (f"spark {sum(spark_rows.values())} rows, sql {sum(duck_rows.values())} rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}")
