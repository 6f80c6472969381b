"""DuckDB SQL equivalents of the audit queries."""

from playlog.queries.shared_sql import (
    ALL_PAGES,
    EXPECTED_DAYS,
    FOUND_LOOKUPS,
    LANDED_PLAYS,
    LATEST_PAGES,
    PLAY_COLUMNS_SQL,
    PLAY_KEY,
    explode_fields_sql,
)

RESPONSE_HEALTH = f"""
    SELECT window_day, count(*) AS n_responses, count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
           count(*) FILTER (status = 200 AND tracks IS NULL) AS n_unreadable,
           count(*) FILTER (status = 200 AND len(tracks) = 0) AS n_empty,
           count(*) FILTER (status = 200 AND len(tracks) > 0) AS n_with_tracks,
           count(DISTINCT (user_name, page)) AS n_requests,
           n_requests - count(DISTINCT (user_name, page)) FILTER (status = 200) AS n_unanswered
    FROM {ALL_PAGES} GROUP BY window_day
"""

TRACK_FIELD_CENSUS = f"""
    WITH answered AS (
        SELECT *, sum(len(tracks)) OVER (PARTITION BY window_day) AS n_tracks
        FROM {ALL_PAGES} WHERE status = 200)
    SELECT window_day, path AS field_path, count(*) AS n_present,
           count(*) FILTER (coalesce(text, '') = '' OR n_items = 0) AS n_blank,
           CAST(max(n_tracks) - count(*) AS BIGINT) AS n_absent
    FROM {explode_fields_sql("answered")} JOIN answered USING (response_id) GROUP BY window_day, path
"""

DAYS_TO_REFETCH = f"""
    WITH landed AS (
        SELECT user_name, window_day, bool_or(page = 1) AS answered,
               max(n_pages) FILTER (page = 1) AS expected, list(page) FILTER (tracks IS NOT NULL) AS good
        FROM {LATEST_PAGES} GROUP BY ALL),
    tried AS (SELECT user_name, window_day, count(*) AS n FROM history_responses GROUP BY ALL)
    SELECT user_name, window_day,
           CASE WHEN n IS NULL THEN 'never_fetched' WHEN answered IS NOT TRUE THEN 'failed'
                WHEN expected IS NULL THEN 'unreadable' ELSE 'missing_pages' END AS reason,
           CAST(coalesce(list_filter(generate_series(1, expected), lambda p: NOT list_contains(good, p)), [1])
                AS INT[]) AS pages_to_fetch,
           coalesce(n, 0) AS n_attempts
    FROM {EXPECTED_DAYS}
    LEFT JOIN landed USING (user_name, window_day) LEFT JOIN tried USING (user_name, window_day)
    WHERE len(pages_to_fetch) > 0
"""

RECONCILE_HISTORY = f"""
    WITH source AS (
        SELECT user_name, CAST(dt_listen AS DATE) AS listen_date, {PLAY_KEY} AS surrogate_key, count(*) AS n
        FROM {LANDED_PLAYS} GROUP BY ALL),
    covered AS (SELECT user_name, window_day AS listen_date FROM {LATEST_PAGES} WHERE tracks IS NOT NULL),
    saved AS (
        SELECT * FROM (SELECT user_name, CAST(dt_listen AS DATE) AS listen_date, surrogate_key, count(*) AS n
                       FROM plays WHERE surrogate_key IS NOT NULL GROUP BY ALL)
        SEMI JOIN covered USING (user_name, listen_date))
    SELECT user_name, listen_date, surrogate_key,
           coalesce(source.n, 0) AS n_source, coalesce(saved.n, 0) AS n_saved,
           CASE WHEN n_saved = 0 THEN 'not_saved' WHEN n_source = 0 THEN 'not_in_source'
                ELSE 'count_differs' END AS finding
    FROM source FULL JOIN saved USING (user_name, listen_date, surrogate_key) WHERE n_source <> n_saved
"""

LATE_PLAY_REPORT = """
    SELECT listen_date, count(*) AS n_plays, count(*) FILTER (lag > 2) AS n_late,
           count(DISTINCT user_name) FILTER (lag > 2) AS n_late_listeners,
           list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag_days, max(lag) AS max_lag_days
    FROM (SELECT user_name, CAST(dt_listen AS DATE) AS listen_date,
                 CAST(CAST(make_timestamp(epoch_us(dt_insert)) AS DATE) - listen_date AS INT) AS lag
          FROM plays)
    WHERE lag IS NOT NULL GROUP BY listen_date
"""

REPEATED_PLAY_KEYS = f"""
    SELECT user_name, surrogate_key, count(*) AS n_rows, count(DISTINCT ({PLAY_COLUMNS_SQL})) AS n_variants,
           if(n_variants > 1, 'collision', 'repeat') AS finding,
           min(dt_insert) AS first_insert, max(dt_insert) AS last_insert
    FROM plays WHERE surrogate_key IS NOT NULL GROUP BY user_name, surrogate_key HAVING n_rows > 1
"""

ARTIST_COVERAGE_GAPS = f"""
    SELECT artist_name, count(*) AS n_plays, count(DISTINCT user_name) AS n_listeners,
           max(dt_listen) AS last_play,
           CASE WHEN artist_name NOT IN (SELECT requested_name FROM artist_responses) THEN 'never_requested'
                WHEN artist_name NOT IN (SELECT requested_name FROM artist_responses WHERE status = 200)
                    THEN 'failed'
                WHEN artist_name NOT IN (SELECT requested_name FROM {FOUND_LOOKUPS}) THEN 'not_found'
                ELSE 'found_not_saved' END AS reason
    FROM plays WHERE artist_name <> '' AND artist_name NOT IN (SELECT artist_name FROM artists)
    GROUP BY artist_name
"""

TRAILING_WINDOW_PLAYS = """
    SELECT run_id, runs.user_name, CAST(floor(epoch(logical_time)) AS BIGINT) - 86400 AS from_epoch,
           from_epoch + 86400 AS to_epoch, strftime(logical_time, '%Y%m%d') AS file_stamp,
           count(dt_listen) AS n_plays, min(dt_listen) AS first_play, max(dt_listen) AS last_play
    FROM export_runs runs LEFT JOIN plays ON plays.user_name = runs.user_name
        AND dt_listen >= logical_time - INTERVAL 24 HOUR AND dt_listen < logical_time
    GROUP BY run_id, runs.user_name, logical_time
"""

ARTISTS_TO_REFRESH = f"""
    SELECT requested_name, last_found, min(dt_listen) AS first_play, max(dt_listen) AS last_play,
           count(*) AS n_plays
    FROM (SELECT artist_name AS requested_name, dt_listen FROM plays)
    LEFT JOIN (SELECT requested_name, max(fetched_at) AS last_found FROM {FOUND_LOOKUPS} GROUP BY ALL)
        USING (requested_name)
    WHERE requested_name IS NOT NULL AND dt_listen IS NOT NULL
      AND (last_found IS NULL OR epoch_us(dt_listen) > epoch_us(last_found))
    GROUP BY ALL
"""
