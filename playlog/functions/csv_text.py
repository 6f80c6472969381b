"""Column expressions for parsing a whole CSV document stored in a single string value.

Spark's CSV reader binds columns by position and uses one header per scan, so it cannot read a batch in
which every file has its own header. Fields are comma-delimited, quotes are escaped by doubling, backslashes
are literal, and quoted fields may contain line breaks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def csv_records(document: Column) -> Column:
    """Split a CSV document into records, including the header and skipping blank lines."""
    return regexp_extract_all(
        ltrim(document, lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN), 0
    )


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    stripped = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)


def parse_csv_header(records: Column) -> Column:
    """Return the column names from the first record, or null if there are no records."""
    return transform(split_csv_fields(get(records, 0)), unquote)
