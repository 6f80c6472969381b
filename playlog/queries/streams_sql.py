"""DuckDB SQL that computes the final results of the streaming jobs."""

from playlog.queries.shared_sql import (
    ALL_PAGES,
    ARTIST_KEY,
    FOUND_LOOKUPS,
    SESSION_PLAYS,
    valid_plays_sql,
    explode_tracks_sql,
    new_plays_sql,
    weekday_counts_sql,
)

_READABLE_PAGES = (
    f"(SELECT * FROM {ALL_PAGES} WHERE status = 200 AND tracks IS NOT NULL)"
)

STREAM_HISTORY_INGEST = f"""
    SELECT DISTINCT user_name, surrogate_key, dt_listen FROM {new_plays_sql(valid_plays_sql(_READABLE_PAGES))}
"""

STREAM_ARTIST_UPSERT = f"""
    SELECT surrogate_key, coalesce(old.artist_name, new.artist_name) AS artist_name,
           coalesce(old.artist_mbid, new.artist_mbid) AS artist_mbid,
           coalesce(old.artist_url, new.artist_url) AS artist_url, coalesce(new.tags, old.tags) AS tags,
           if(new.tags IS NULL, old.dt_published, new.dt_published) AS dt_published,
           coalesce(fetched_at, old.dt_insert) AS dt_insert
    FROM artists old FULL JOIN (
        SELECT {ARTIST_KEY} AS surrogate_key, * FROM {FOUND_LOOKUPS}
        QUALIFY row_number() OVER (PARTITION BY {ARTIST_KEY} ORDER BY fetched_at DESC, response_id DESC) = 1
    ) new USING (surrogate_key)
"""

STREAM_NOW_PLAYING = f"""
    WITH used AS (
        SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY fetched_at DESC, response_id DESC) AS age
        FROM {_READABLE_PAGES})
    SELECT user_name, response_id, fetched_at AS seen_at, artist_name, song_name, age = 1 AS still_playing
    FROM {explode_tracks_sql("used")} WHERE track_index = 0 AND is_marker
    QUALIFY age = min(age) OVER (PARTITION BY user_name)
"""

STREAM_WEEKDAY_PROFILE = weekday_counts_sql("plays")

STREAM_DAILY_ARTIST_PLAYS = """
    SELECT CAST(dt_listen AS DATE) AS listen_date, artist_name, count(*) AS n_plays,
           min(dt_listen) AS first_play, max(dt_listen) AS last_play
    FROM plays WHERE dt_listen IS NOT NULL AND artist_name <> '' GROUP BY ALL
"""

STREAM_LISTENING_SESSIONS = f"""
    SELECT user_name, min(dt_listen) AS first_play, max(dt_listen) AS last_play, count(*) AS n_plays
    FROM {SESSION_PLAYS} GROUP BY user_name, session_no
"""
