"""Helpers for selecting columns and adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def select_with_aliases(
    df: DataFrame, *kept: str, **aliases: Column | str
) -> DataFrame:
    """Select the ``kept`` columns unchanged, plus each column or expression aliased to its keyword."""
    columns = {
        name: col(column) if isinstance(column, str) else column
        for name, column in aliases.items()
    }
    return df.select(*kept, *(column.alias(name) for name, column in columns.items()))


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown so that each is evaluated once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would reparse
    a response body for every predicate on the result. Wrapping the expressions in a generator prevents this.
    """
    kept = [name for name in df.columns if name not in columns]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*kept, inline(array(computed)))
