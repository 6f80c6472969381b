"""Schemas, partition columns and column comments of the warehouse tables."""

from playlog.schemas import TABLES

STORED_COLUMNS = {
    "plays_stage": TABLES["plays_stage"],
    "plays": {**TABLES["plays"], "listen_date": "date"},
    "artists_stage": TABLES["artists_stage"],
    "artists": TABLES["artists"],
    "history_responses": TABLES["history_responses"],
    "export_runs": TABLES["export_runs"],
    "flat_files": TABLES["flat_files"],
    "loaded_days": {
        "window_day": "date",
        "n_staged": "bigint",
        "dt_insert": "timestamp",
    },
    "artist_refreshes": {"surrogate_key": "string", "window_day": "date"},
    "artist_audience": {
        "artist_name": "string",
        "month_start": "date",
        "n_plays": "bigint",
        "listeners": "binary",
    },
    "weekday_profile": {"year": "int", "day": "string", "cnt": "bigint"},
    "now_playing": {
        "user_name": "string",
        "response_id": "bigint",
        "seen_at": "timestamp",
        "artist_name": "string",
        "song_name": "string",
        "still_playing": "boolean",
    },
}

PARTITION_COLUMNS = {"plays": "listen_date"}

# The merge key of each table that supports upserts.
KEY_COLUMNS = {"artists": "surrogate_key", "now_playing": "user_name"}

# SQL expressions that derive the stored columns missing from external files.
DERIVED_COLUMNS = {"listen_date": "CAST(dt_listen AS date)"}

COLUMN_COMMENTS = {
    "plays": {
        "artist_mbid": "Catalog id of the artist; empty if the service has none",
        "artist_name": "Name of the artist, spelled as it was played",
        "streamable": "1 if the song can be played on the service itself, else 0",
        "mbid": "Catalog id of the song; empty if the service has none",
        "album_mbid": "Catalog id of the album; empty if the service has none",
        "album_name": "Title of the album",
        "song_name": "Title of the song",
        "song_url": "Address of the song's page",
        "dt_listen": "When the song was played, in UTC, to the minute",
        "dt_insert": "When the play was saved",
    },
    "artists": {
        "artist_name": "Name of the artist, as the service spells it",
        "artist_mbid": "Catalog id of the artist; empty if the service has none",
        "artist_url": "Address of the artist's page",
        "tags": "The artist's tags, in the service's order",
        "dt_published": "When the artist's page was last edited, in UTC",
        "dt_insert": "When the row was last written",
    },
}


def build_stored_column_exprs(table: str) -> list[str]:
    """Return the SQL expressions that project external data onto a table's storage schema."""
    return [
        f"{DERIVED_COLUMNS[name]} AS {name}" if name in DERIVED_COLUMNS else name
        for name in STORED_COLUMNS[table]
    ]
