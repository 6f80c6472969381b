"""Flatten arbitrarily nested JSON objects into fields with dotted names.

A field is a path of keys that ends at a scalar, an array or null. Arrays are kept intact as JSON text.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    format_string,
    from_json,
    inline,
    json_array_length,
    lit,
    map_from_arrays,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from playlog.functions.json_text import entries, is_nested
from playlog.operators.columns import with_columns_no_pushdown
from playlog.sources.scratch import materialize_with_total

DEPTH_PER_PASS = 5


def _make_field_array(
    path: Column, text: Column, n_items: Column | None = None, too_deep: bool = False
) -> Column:
    parts = {
        "path": path,
        "text": text,
        "n_items": lit(n_items).cast("int"),
        "too_deep": lit(too_deep),
    }
    return array(struct(*(column.alias(name) for name, column in parts.items())))


def _extract_fields(
    json_object: Column, prefix: Column, depth: int, array_paths: Sequence[str]
) -> Column:
    """Extract an object's fields. Objects nested beyond ``depth`` stay as JSON, flagged ``too_deep``."""

    def extract_entry(entry: Column) -> Column:
        path = concat(prefix, entry["key"])
        text = entry["value"]
        if depth > 1:
            nested = _extract_fields(
                text, concat(path, lit(".")), depth - 1, array_paths
            )
        else:
            nested = _make_field_array(path, text, too_deep=True)
        return (
            when(~is_nested(json_object, entry), _make_field_array(path, text))
            .when(
                text.startswith("["),
                _make_field_array(path, text, json_array_length(text)),
            )
            .when(
                path.isin(*array_paths),
                _make_field_array(path, format_string("[%s]", text), lit(1)),
            )
            .otherwise(nested)
        )

    return F.flatten(transform(entries(json_object), extract_entry))


def flatten_outer_fields(df: DataFrame, array_paths: Sequence[str] = ()) -> DataFrame:
    """Replace the JSON text in ``raw`` with its ``fields``, flattened up to `DEPTH_PER_PASS` levels."""
    fields = coalesce(
        _extract_fields(col("raw"), lit(""), DEPTH_PER_PASS, array_paths), array()
    )
    return with_columns_no_pushdown(df, fields=fields).drop("raw")


def flatten_deep_fields(
    fields_df: DataFrame, array_paths: Sequence[str] = ()
) -> DataFrame:
    """Materialize the output of `flatten_outer_fields`, then expand ``too_deep`` fields until none remain."""

    def expand_field(field: Column) -> Column:
        nested = _extract_fields(
            field["text"], concat(field["path"], lit(".")), DEPTH_PER_PASS, array_paths
        )
        return when(field["too_deep"], nested).otherwise(array(field))

    has_unexpanded = array_contains("fields.too_deep", True)
    fields_df, n_unexpanded = materialize_with_total(
        fields_df, has_unexpanded.cast("int")
    )
    if not n_unexpanded:
        return fields_df
    completed_dfs = []
    expanded_fields = F.flatten(transform("fields", expand_field))
    while n_unexpanded:
        completed_dfs.append(fields_df.filter(~has_unexpanded))
        expanded_df = fields_df.filter(has_unexpanded).withColumn(
            "fields", expanded_fields
        )
        fields_df, n_unexpanded = materialize_with_total(
            expanded_df, has_unexpanded.cast("int")
        )
    return reduce(DataFrame.union, completed_dfs, fields_df)


def flatten_fields(df: DataFrame, array_paths: Sequence[str] = ()) -> DataFrame:
    """Replace the JSON text in ``raw`` with ``fields``: each field's ``path``, ``text`` and ``n_items``.

    An object at any of ``array_paths`` is wrapped in a single-element array. The result is materialized.
    """
    return flatten_deep_fields(flatten_outer_fields(df, array_paths), array_paths)


def _deduplicate_paths(fields_df: DataFrame) -> DataFrame:
    """Keep the first field per path, since a key containing a dot can collide with a nested path."""
    paths = col("fields.path")
    deduped = F.filter(
        "fields", lambda field, index: array_position(paths, field["path"]) == index + 1
    )
    has_duplicates = size(array_distinct(paths)) < size("fields")
    return with_columns_no_pushdown(
        fields_df, fields=when(has_duplicates, deduped).otherwise(col("fields"))
    )


def explode_fields(fields_df: DataFrame) -> DataFrame:
    """Explode ``fields`` into one ``field`` row per object and distinct path."""
    return (
        _deduplicate_paths(fields_df)
        .withColumn("field", explode("fields"))
        .drop("fields")
    )


def discover_schemas(
    fields_df: DataFrame, day: str
) -> dict[tuple[str, ...], list[date]]:
    """Map each schema (the sorted set of all paths seen on a day) to the days that have it."""
    paths_by_day = fields_df.select(
        day, explode_outer("fields.path").alias("path")
    ).groupBy(day)
    days_by_schema: dict[tuple[str, ...], list[date]] = {}
    for day_value, paths in sorted(paths_by_day.agg(collect_set("path")).collect()):
        days_by_schema.setdefault(tuple(sorted(paths)), []).append(day_value)
    return days_by_schema


def flatten(
    fields_df: DataFrame, paths: Sequence[str], array_paths_column: str
) -> DataFrame:
    """Replace ``fields`` with a JSON list of the row's array-valued paths and one string column per path.

    The JSON round trip resolves each field with one hash lookup and keeps the query plan small for any
    number of paths.
    """
    other_columns = [name for name in fields_df.columns if name != "fields"]
    array_paths_json = to_json(
        F.filter("fields", lambda field: field["n_items"].isNotNull())["path"]
    )
    deduped_df = _deduplicate_paths(fields_df).withColumn(
        array_paths_column, array_paths_json
    )
    schema = StructType([StructField(path, StringType()) for path in paths])
    values = from_json(to_json(map_from_arrays("fields.path", "fields.text")), schema)
    return deduped_df.select(
        *other_columns, array_paths_column, *([inline(array(values))] if paths else [])
    )
