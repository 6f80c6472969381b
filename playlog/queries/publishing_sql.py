"""DuckDB SQL equivalents of the publishing queries."""

from playlog.queries.shared_sql import ARTIST_KEY, ARTIST_COLUMNS_SQL, new_plays_sql

UNSAVED_PLAYS = f"SELECT * FROM {new_plays_sql('plays_stage')}"

UNSAVED_ARTISTS = f"""
    SELECT * FROM (SELECT {ARTIST_KEY} AS surrogate_key, {ARTIST_COLUMNS_SQL} FROM artists_stage)
    WHERE surrogate_key NOT IN (SELECT surrogate_key FROM artists)
"""

MIGRATE_WAREHOUSE = f"""
    SELECT 'unsaved_plays' AS object_name, 'view' AS kind, count(*) AS n_rows FROM ({UNSAVED_PLAYS})
    UNION ALL SELECT 'plays_stage', 'table', count(*) FROM plays_stage
    UNION ALL SELECT 'plays', 'table', count(*) FROM plays
    UNION ALL SELECT 'artists_stage', 'table', count(*) FROM artists_stage
    UNION ALL SELECT 'artists', 'table', count(*) FROM artists
"""

DATABASE_ROUND_TRIP = "SELECT * FROM artists"
