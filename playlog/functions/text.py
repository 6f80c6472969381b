"""String expressions for names, labels, integer parsing and tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    transform,
    trim,
)

LABEL_SEPARATOR = " :: "


def coalesce_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def song_label(artist: Column, album: Column, song: Column) -> Column:
    """Return the label ``artist :: album :: song``, or null if any part is null."""
    return concat(artist, lit(LABEL_SEPARATOR), album, lit(LABEL_SEPARATOR), song)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer, allowing a sign and surrounding spaces. Return null if invalid or out of range."""
    return regexp_extract(text, r"\A *([+-]?[0-9]+) *\z", 1).try_cast(data_type)


def normalized_tags(tags: Column) -> Column:
    """Trim, lowercase and deduplicate tags, dropping empty ones and preserving first-occurrence order."""
    cleaned = transform(tags, lambda tag: lower(trim(tag)))
    return array_distinct(F.filter(cleaned, lambda tag: tag != ""))


def main_tag(tags: Column) -> Column:
    """Return the first normalized tag, or null if there is none."""
    return get(normalized_tags(tags), 0)
