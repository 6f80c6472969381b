"""DuckDB SQL equivalents of the parsing queries."""

from playlog.queries.shared_sql import (
    LATEST_PAGES,
    LOOKUPS,
    PLAY_COLUMNS_SQL,
    validate_tracks_sql,
    explode_tracks_sql,
)
from playlog.schemas import ARTIST_COLUMNS, PLAY_PATHS

_HAS_PLAY_KEYS = " AND ".join(
    f"json_exists(track, '/{path.replace('.', '/')}') IS TRUE"
    for path in PLAY_PATHS.values()
)

LANDED_TRACKS = f"""
    SELECT response_id, track_index, {PLAY_COLUMNS_SQL},
           coalesce(json_extract_string(track, '$.image[0]."#text"'), '') AS image_url, is_marker,
           CASE WHEN NOT ({_HAS_PLAY_KEYS}) THEN 'missing_field'
                WHEN json_extract(track, '$.image') = '[]' THEN 'no_image'
                WHEN NOT json_exists(track, '$.image[0]."#text"') THEN 'missing_field' END AS reason
    FROM {explode_tracks_sql(LATEST_PAGES)}
"""

REJECTED_TRACKS = f"""
    SELECT response_id, track_index, user_name, window_day, reason, song_name, time_text
    FROM {validate_tracks_sql(LATEST_PAGES)} WHERE reason IS NOT NULL
"""

_ARTIST_COLUMNS_IF_FOUND = ", ".join(
    f"CASE WHEN outcome = 'found' THEN {column} END AS {column}"
    for column in ARTIST_COLUMNS
)

LOOKUP_OUTCOMES = f"SELECT response_id, requested_name, outcome, {_ARTIST_COLUMNS_IF_FOUND} FROM {LOOKUPS}"
