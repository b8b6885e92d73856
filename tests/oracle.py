"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalised_rows(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
          "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN", "date": "DATE"}


def _spark_type(simple: str) -> str:
    if simple.startswith("decimal"):
        return simple.upper()
    return _TYPES.get(simple, simple.upper())


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> str | None:
    """None when both results hold the same rows (floats to ``digits`` decimals), else a message."""
    rel = con.sql(sql)
    sql_types = [str(t) for t in rel.types]
    expected = rel.fetchall()
    cols = list(rel.columns)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    spark_types = [_spark_type(t) for _, t in spark_df.dtypes]
    if spark_types != sql_types:
        return f"types differ: spark {spark_types} vs sql {sql_types}"
    a, b = normalised_rows(got, digits), normalised_rows(expected, digits)
    if len(a) != len(b):
        return f"row count differs: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs sql {bad[0][1]}"
    return None
