"""Helpers to create and collect small DataFrames. Both use Arrow, which ignores the system time zone."""

import contextlib
import io
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlog.schemas import TABLES, to_ddl


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and dict or tuple rows."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, to_ddl(TABLES[table_name]), rows)


def add_parquet_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to the named input table under `folder`."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(to_ddl(TABLES[table_name]), rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def in_order(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, preserving row order."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in arrow_table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def _nulls_first_key(value):
    if isinstance(value, tuple | list):
        return (1, [_nulls_first_key(item) for item in value])
    return (0,) if value is None else (1, value)


def sort_nulls_first(rows: Iterable) -> list:
    """Sort scalars or tuples with nulls first."""
    return sorted(rows, key=_nulls_first_key)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows with `in_order` and sort them with nulls first."""
    return sort_nulls_first(in_order(df, *columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
