"""DuckDB SQL equivalents of the artist load queries."""

from playlog.queries.shared_sql import (
    ARTIST_KEY,
    ARTIST_COLUMNS_SQL,
    LATEST_FOUND_LOOKUPS,
    LOAD_DAY,
    NOW,
)

DISTINCT_ARTISTS = "SELECT DISTINCT artist_name AS requested_name FROM plays WHERE artist_name IS NOT NULL"

DISTINCT_ARTISTS_ON_DAY = f"{DISTINCT_ARTISTS} AND CAST(dt_listen AS DATE) = {LOAD_DAY}"


def _lookup_stage_sql(names_sql: str) -> str:
    return f"(SELECT {ARTIST_COLUMNS_SQL}, {NOW} AS dt_insert FROM {LATEST_FOUND_LOOKUPS} WHERE requested_name IN ({names_sql}))"


def _deduplicate_sql(stage_sql: str) -> str:
    return f"""(SELECT {ARTIST_KEY} AS surrogate_key, * FROM {stage_sql}
        QUALIFY row_number() OVER (PARTITION BY {ARTIST_KEY}
            ORDER BY dt_published DESC NULLS LAST, list_transform(tags, lambda tag: coalesce('+' || tag, '')),
                     dt_insert DESC, artist_name, artist_mbid) = 1)"""


def _upsert_sql(stage_sql: str) -> str:
    return f"""
        SELECT surrogate_key, coalesce(old.artist_name, new.artist_name) AS artist_name,
               coalesce(old.artist_mbid, new.artist_mbid) AS artist_mbid,
               coalesce(old.artist_url, new.artist_url) AS artist_url, coalesce(new.tags, old.tags) AS tags,
               if(new.tags IS NULL, old.dt_published, new.dt_published) AS dt_published,
               coalesce(new.dt_insert, old.dt_insert) AS dt_insert,
               CASE WHEN new.tags IS NULL THEN 'kept' WHEN old.tags IS NULL THEN 'inserted'
                    ELSE 'updated' END AS action
        FROM artists old FULL JOIN {_deduplicate_sql(stage_sql)} new USING (surrogate_key)"""


def _new_artists_sql(stage_sql: str) -> str:
    return f"SELECT * FROM {_deduplicate_sql(stage_sql)} WHERE surrogate_key NOT IN (SELECT surrogate_key FROM artists)"


_TIMESTAMPED_STAGE = (
    f"(SELECT {ARTIST_COLUMNS_SQL}, {NOW} AS dt_insert FROM artists_stage)"
)

REFRESH_DAILY_ARTISTS = _upsert_sql(_lookup_stage_sql(DISTINCT_ARTISTS_ON_DAY))

BACKFILL_ALL_ARTISTS = _new_artists_sql(_lookup_stage_sql(DISTINCT_ARTISTS))

STAGE_ARTISTS = f"SELECT * FROM {_lookup_stage_sql(DISTINCT_ARTISTS)}"

UPSERT_ARTISTS = _upsert_sql(_TIMESTAMPED_STAGE)

APPEND_NEW_ARTISTS = (
    f"SELECT * FROM artists UNION ALL {_new_artists_sql(_TIMESTAMPED_STAGE)}"
)

BOOTSTRAP_ARTISTS = f"SELECT * FROM {_deduplicate_sql('artists_stage')}"

ARTISTS_IN_STAGE = "SELECT * FROM artists SEMI JOIN artists_stage USING (artist_url)"

DUPLICATE_ARTIST_KEYS = f"""
    SELECT {ARTIST_KEY} AS surrogate_key, count(*) AS n_rows,
           count(DISTINCT (tags, dt_published)) AS n_versions
    FROM artists_stage GROUP BY ALL HAVING n_rows > 1
"""
