"""Helpers to compare Spark results with DuckDB reference queries over the same tables."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from playlog.queries import Query
from playlog.schemas import TABLES


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with each table in `folder` registered as a view."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that columns, types and rows match, including duplicates. Doubles are rounded to nine decimals."""
    with connect_duckdb(folder) as conn:
        conn.from_arrow(result_df.toArrow()).create("actual")
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual = conn.table("actual")
        expected = conn.table("expected")
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert list(zip(actual.columns, map(str, actual.types))) == expected_schema

        select_list = ", ".join(
            f"round({name}, 9)" if dtype == "DOUBLE" else name
            for name, dtype in expected_schema
        )

        def fetch_unmatched_rows(left: str, right: str) -> list[tuple]:
            diff_sql = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            return conn.sql(diff_sql).limit(5).fetchall()

        differences = {
            "missing": fetch_unmatched_rows("expected", "actual"),
            "extra": fetch_unmatched_rows("actual", "expected"),
        }
        assert differences == {"missing": [], "extra": []}, differences
