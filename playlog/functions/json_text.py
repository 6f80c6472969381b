"""Column expressions for parsing API response bodies, which may be truncated, invalid JSON or vary in schema."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    greatest,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from playlog.functions.text import parse_integer

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _parse_wrapped(body: Column, data_type: str | None) -> Column:
    """Parse the body as the ``document`` field of an envelope. Without a data type, only check its syntax.

    The trailing sentinel field, ``whole``, is reached only if the body is complete. Extra fields after the body
    would be mistaken for envelope fields, so the body must also parse as the only element of an array.
    """
    is_single_value = json_array_length(concat(lit("["), body, lit("]"))) == 1
    wrapped = when(
        is_single_value, concat(lit('{"document":'), body, lit(',"whole":true}'))
    )
    document_ddl = f"document {data_type}, " if data_type else ""
    return from_json(
        wrapped, f"{document_ddl}whole boolean, misfit string", _STRICT_JSON_OPTIONS
    )


def _matches_schema(envelope: Column) -> Column:
    return envelope["whole"] & envelope["misfit"].isNull()


def _value_if(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if it satisfies the predicate, else null. Unlike CASE, this evaluates the value once."""
    return get(F.filter(array(value), predicate), 0)


def parse_document(body: Column, data_type: str) -> Column:
    """Parse the body as ``data_type``, returning null unless the entire body is valid JSON.

    A field that does not match the schema becomes null without affecting other fields. Spark flags both schema
    mismatches and syntax errors as corrupt, so flagged bodies are reparsed with no fields to distinguish them.
    """
    is_valid = _value_if(_parse_wrapped(body, None), _matches_schema).isNotNull()
    return _value_if(
        _parse_wrapped(body, data_type),
        lambda parsed: _matches_schema(parsed) | is_valid,
    )["document"]


def _parse_tracks_field(body: Column, data_type: str) -> Column:
    return parse_document(body, f"struct<recenttracks: struct<track: {data_type}>>")[
        "recenttracks"
    ]["track"]


def extract_track_json(body: Column) -> Column:
    """Return a page's tracks as JSON strings, or null if unparseable. A single object counts as one track."""
    is_object = _parse_tracks_field(body, "struct<name: string>").isNotNull()
    return coalesce(
        _parse_tracks_field(body, "array<string>"),
        when(is_object, array(_parse_tracks_field(body, "string"))),
    )


def parse_tracks(body: Column, fields: str) -> Column:
    """Parse the given fields of each track returned by `extract_track_json`.

    A page that matches the schema is parsed in a single pass. Other pages fall back to per-track parsing, so
    one malformed track does not affect the rest.
    """
    envelope = _parse_wrapped(
        body, f"struct<recenttracks: struct<track: array<struct<{fields}>>>>"
    )
    fast_path = _value_if(envelope, _matches_schema)["document"]["recenttracks"][
        "track"
    ]
    fallback = transform(
        extract_track_json(body),
        lambda track_json: from_json(track_json, f"struct<{fields}>"),
    )
    return coalesce(fast_path, fallback)


def track_count(body: Column) -> Column:
    """Return the number of tracks on a page, or null if the body is unparseable."""
    return array_size(parse_tracks(body, fields=""))


def _parse_pagination_field(body: Column, field_name: str) -> Column:
    page = parse_document(
        body, f"struct<recenttracks: struct<`@attr`: struct<{field_name}: string>>>"
    )
    value = parse_integer(page["recenttracks"]["@attr"][field_name], "int")
    return when(track_count(body).isNotNull(), greatest(value, lit(1)))


def total_pages(body: Column) -> Column:
    """Return the reported page count for the day (at least 1), or null if the body is unparseable."""
    return _parse_pagination_field(body, "totalPages")


def parse_page_number(body: Column) -> Column:
    """Return the reported page number (at least 1), or null if the body is unparseable."""
    return _parse_pagination_field(body, "page")


def extract_array_items(json_array: Column) -> Column:
    """Return array elements as JSON strings. An object yields one element, and any other input an empty array."""
    singleton = when(json_array.startswith("{"), array(json_array))
    return coalesce(singleton, from_json(json_array, "array<string>"), array())


def member(json_object: Column, key: str) -> Column:
    """Return the value for ``key`` as a string (JSON for arrays and objects), or null if it is missing."""
    return from_json(json_object, f"`{key}` string")[key]


def entries(json_object: Column) -> Column:
    """Return an object's members as ``key``/``value`` structs, with string values as in `member`."""
    return map_entries(from_json(json_object, "map<string, string>"))


def is_nested(json_object: Column, entry: Column) -> Column:
    """Check whether one of an object's `entries` is an array or object, not a string that looks like one.

    The slower variant parse is needed only if some string in the object starts with the same bracket.
    """
    first_char = substring(entry["value"], 1, 1)
    variant_map = try_variant_get(
        try_parse_json(json_object), "$", "map<string, variant>"
    )
    is_string = schema_of_variant(element_at(variant_map, entry["key"])).eqNullSafe(
        "STRING"
    )
    may_be_string = json_object.contains(concat(lit('"'), first_char))
    return when(first_char.isin("[", "{"), ~(may_be_string & is_string)).otherwise(
        False
    )


def has_path(json_object: Column, path: str) -> Column:
    """Check whether a dot-separated path exists in an object. A key set to JSON null counts as present."""
    *parents, key = path.split(".")
    keys = json_object_keys(reduce(member, parents, json_object))
    return coalesce(array_contains(keys, key), lit(False))


def item_names(json_array: Column) -> Column:
    """Return the ``name`` of each tag or artist in an array, preserving order and skipping missing names."""
    return array_compact(
        transform(extract_array_items(json_array), lambda item: member(item, "name"))
    )


def first_image(json_array: Column) -> Column:
    """Return the URL of the first image in an array, or null."""
    return member(get(extract_array_items(json_array), 0), "#text")
