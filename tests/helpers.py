"""Test helpers: result normalisation, DuckDB comparison, small table folders."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import DataFrame

from cohortlens.sources import tables as T

TABLES = ["estudiantes", "cohortes", "sesiones", "trabajos", "sesiones_densas", "trabajos_densos", "recepciones"]


def norm(value):
    """Comparable form of a result cell: floats to 6 decimals, nested values to tuples."""
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{T.table_path(folder, table)}'")
    result = con.execute(sql)
    columns = [c[0] for c in result.description]
    return columns, sorted((tuple(norm(v) for v in r) for r in result.fetchall()), key=repr)


def assert_same(df: DataFrame, sql: str, folder: str) -> None:
    columns, expected = duckdb_rows(sql, folder)
    assert df.columns == columns
    got = rows_of(df)
    if got != expected:
        got_set, expected_set = set(got), set(expected)
        missing = [r for r in expected if r not in got_set][:3]
        extra = [r for r in got if r not in expected_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing} extra {extra}")


def write_tables(spark, folder: str, **tables) -> str:
    """Write small in-memory tables (lists of tuples) with the declared schemas."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, T.TABLE_SCHEMAS[name]).write.parquet(
            T.table_path(folder, name))
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
