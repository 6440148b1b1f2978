"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from orderwise.sources.tables import OPTIONAL_SCHEMAS, TABLE_NAMES

_DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
    "DOUBLE": "double", "BOOLEAN": "boolean",
}


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *OPTIONAL_SCHEMAS):
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(base: str, sql: str):
    con = duck(base)
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    data = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return cols, types, data


def spark_type(duck_type: str) -> str:
    if duck_type.startswith("DECIMAL"):
        return duck_type.lower().replace(" ", "")
    return _DUCK_TO_SPARK.get(duck_type, duck_type.lower())


def assert_matches(df, base: str, sql: str, float_tol: float = 1e-9):
    cols, types, expected = sql_rows(base, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert got_types == [spark_type(t) for t in types], f"types {got_types} != {types}"
    got = rows_of(df)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
