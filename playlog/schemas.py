"""Schemas for the tables and the service's JSON responses."""

from collections.abc import Mapping

# The columns that describe a play, in the order used to build its surrogate key.
PLAY_COLUMNS = {
    "artist_mbid": "string",
    "artist_name": "string",
    "streamable": "smallint",
    "mbid": "string",
    "album_mbid": "string",
    "album_name": "string",
    "song_name": "string",
    "song_url": "string",
    "dt_listen": "timestamp_ntz",
}

# Each play column's path in a JSON track, which is also its header in a flattened CSV file.
PLAY_PATHS = {
    "artist_mbid": "artist.mbid",
    "artist_name": "artist.#text",
    "streamable": "streamable",
    "mbid": "mbid",
    "album_mbid": "album.mbid",
    "album_name": "album.#text",
    "song_name": "name",
    "song_url": "url",
    "dt_listen": "date.#text",
}

ARTIST_IDENTITY_COLUMNS = ("artist_name", "artist_mbid", "artist_url")

ARTIST_COLUMNS = {
    **dict.fromkeys(ARTIST_IDENTITY_COLUMNS, "string"),
    "tags": "array<string>",
    "dt_published": "timestamp_ntz",
}

# Composite key identifying the request for one page of a listener-day.
PAGE_KEY = ("user_name", "window_day", "page")

PAGE_COLUMNS = {
    "response_id": "bigint",
    "user_name": "string",
    "window_day": "date",
    "page": "int",
    "fetched_at": "timestamp",
    "status": "int",
    "body": "string",
}

TABLES = {
    "listeners": {
        "user_name": "string",
        "first_day": "date",
        "utc_offset_hours": "int",
    },
    "history_responses": PAGE_COLUMNS,
    "refetch_responses": PAGE_COLUMNS,
    "artist_responses": {
        "response_id": "bigint",
        "requested_name": "string",
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    "export_runs": {
        "run_id": "bigint",
        "user_name": "string",
        "logical_time": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    "export_responses": {
        "response_id": "bigint",
        "user_name": "string",
        "from_epoch": "bigint",
        "to_epoch": "bigint",
        "page": "int",
        "status": "int",
        "body": "string",
    },
    "flat_files": {
        "file_id": "bigint",
        "user_name": "string",
        "file_name": "string",
        "csv_text": "string",
    },
    "plays_stage": {"user_name": "string", **PLAY_COLUMNS},
    "plays": {
        "surrogate_key": "string",
        "user_name": "string",
        **PLAY_COLUMNS,
        "dt_insert": "timestamp",
    },
    "artists_stage": {**ARTIST_COLUMNS, "dt_insert": "timestamp"},
    "artists": {"surrogate_key": "string", **ARTIST_COLUMNS, "dt_insert": "timestamp"},
}

TRACK_FIELDS = """
    artist: struct<mbid: string, `#text`: string>,
    streamable: string,
    mbid: string,
    album: struct<mbid: string, `#text`: string>,
    name: string,
    url: string,
    date: struct<`#text`: string>,
    `@attr`: string"""

TRACK_FIELDS_WITH_IMAGES = f"{TRACK_FIELDS}, image: array<struct<`#text`: string>>"

# An artist's arrays are declared as strings and parsed per element. The service may send a single object
# instead of an array, and one malformed element must not invalidate the others.
ARTIST_JSON = """struct<
    name: string,
    mbid: string,
    url: string,
    stats: struct<listeners: string>,
    tags: struct<tag: string>,
    similar: struct<artist: string>,
    bio: struct<published: string, content: string>>"""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so that dots and other punctuation are treated literally."""
    return "`" + name.replace("`", "``") + "`"
