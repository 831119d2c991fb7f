"""Helpers comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = ["transaction_data", "product", "hh_demographic", "store_lookup", "csv_deliveries"]


def _connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duckdb_rows(data_dir: str, sql: str):
    return [tuple(r) for r in _connect(data_dir).sql(sql).fetchall()]


def duckdb_schema(data_dir: str, sql: str):
    rel = _connect(data_dir).sql(sql)
    return list(zip(rel.columns, [str(t).upper() for t in rel.types]))


_SPARK_TO_DUCK = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "double": "DOUBLE",
                  "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP"}


def spark_schema(df):
    out = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        out.append((f.name, t.upper() if t.startswith("decimal") else _SPARK_TO_DUCK.get(t, t.upper())))
    return out


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, (datetime.datetime,)) else v.isoformat()) for v in row)


def normalize(rows, drop=()):
    out = []
    for r in rows:
        out.append(tuple(_norm(v) for i, v in enumerate(r) if i not in drop))
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, data_dir, sql, drop=()):
    assert spark_schema(df) == duckdb_schema(data_dir, sql), "column names or types differ"
    got = normalize(spark_rows(df), drop)
    want = normalize(duckdb_rows(data_dir, sql), drop)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
