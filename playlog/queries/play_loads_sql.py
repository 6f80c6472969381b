"""DuckDB SQL equivalents of the play load queries."""

from playlog.queries.shared_sql import (
    ARTIST_KEY,
    EXPECTED_DAYS,
    LANDED_PLAYS,
    LATEST_FOUND_LOOKUPS,
    LATEST_PAGES,
    LOAD_DAY,
    LOOKUPS,
    PLAY_COLUMNS_SQL,
    NOW,
    PLAY_KEY,
    first_success_sql,
    valid_plays_sql,
    requested_pages_sql,
    new_plays_sql,
)

DAILY_LISTENING_LOAD = f"""
    WITH batch AS {LANDED_PLAYS}, appended AS {new_plays_sql("batch")},
    names AS (
        SELECT artist_name
        FROM (SELECT artist_name, dt_listen FROM plays UNION ALL SELECT artist_name, dt_listen FROM appended)
        WHERE CAST(dt_listen AS DATE) IN (SELECT CAST(dt_listen AS DATE) FROM batch))
    SELECT 'plays' AS target, user_name, surrogate_key, 'inserted' AS action, count(*) AS n_rows
    FROM appended GROUP BY ALL
    UNION ALL
    SELECT 'artists', '', key, if(key IN (SELECT surrogate_key FROM artists), 'updated', 'inserted'), 1
    FROM (SELECT DISTINCT {ARTIST_KEY} AS key FROM {LATEST_FOUND_LOOKUPS} WHERE requested_name IN (FROM names))
"""

STAGE_PLAYS = f"SELECT * FROM {LANDED_PLAYS}"

LOAD_PLAY_HISTORY = f"SELECT *, {NOW} AS dt_insert FROM {new_plays_sql(LANDED_PLAYS)}"

APPEND_NEW_PLAYS = (
    f"SELECT * FROM plays UNION ALL SELECT *, {NOW} FROM {new_plays_sql('plays_stage')}"
)

APPEND_DISTINCT_PLAYS = f"""
    SELECT *, {NOW} AS dt_insert, count(*) OVER same_play AS n_staged
    FROM {new_plays_sql("plays_stage")} WHERE surrogate_key IS NOT NULL
    WINDOW same_play AS (PARTITION BY user_name, surrogate_key)
    QUALIFY row_number() OVER (same_play ORDER BY {PLAY_COLUMNS_SQL}) = 1
"""

CATCH_UP_AFTER_STOP = f"""
    WITH batch AS {LANDED_PLAYS}, appended AS {new_plays_sql("batch")},
    counts AS (
        SELECT window_day,
               (SELECT count(*) FROM batch WHERE CAST(dt_listen AS DATE) = window_day) AS n_staged,
               (SELECT count(*) FROM plays WHERE CAST(dt_listen AS DATE) = window_day) AS n_before,
               (SELECT count(*) FROM appended WHERE CAST(dt_listen AS DATE) = window_day) AS n_appended
        FROM (SELECT DISTINCT window_day FROM history_responses))
    SELECT window_day, n_staged, n_before, n_before + n_appended AS n_after, n_appended FROM counts
"""

CATCH_UP_FROM_SERVICE = f"""
    WITH fetched AS {requested_pages_sql(EXPECTED_DAYS, "history_responses")},
    appended AS {new_plays_sql(valid_plays_sql("fetched"))},
    played AS (
        SELECT DISTINCT artist_name AS requested_name, CAST(dt_listen AS DATE) AS window_day
        FROM (SELECT artist_name, dt_listen FROM plays UNION ALL SELECT artist_name, dt_listen FROM appended)
        WHERE window_day BETWEEN DATE '2024-03-18' AND {LOAD_DAY})
    SELECT 'plays' AS target, user_name, surrogate_key, CAST(dt_listen AS DATE) AS window_day,
           count(*) AS n_rows, CAST(NULL AS VARCHAR[]) AS tags
    FROM appended GROUP BY ALL
    UNION ALL
    SELECT 'artists', '', {ARTIST_KEY} AS key, window_day, 1, tags
    FROM played JOIN {first_success_sql(LOOKUPS, "requested_name")} USING (requested_name)
    WHERE outcome = 'found'
    QUALIFY row_number() OVER (
        PARTITION BY key ORDER BY window_day DESC, dt_published DESC NULLS LAST, tags) = 1
"""


def _incomplete_days_sql(archive: str) -> str:
    """Build SQL for the expected days on which a required page is missing or unparseable in ``archive``."""
    return f"""(
        SELECT DISTINCT user_name, window_day
        FROM (SELECT user_name, window_day, unnest(range(coalesce(n_pages, 1))) + 1 AS page
              FROM {EXPECTED_DAYS} LEFT JOIN (FROM {archive} WHERE page = 1) USING (user_name, window_day))
        ANTI JOIN (FROM {archive} WHERE n_pages IS NOT NULL) USING (user_name, window_day, page))"""


REFETCH_AND_LOAD = f"""
    WITH landed AS {LATEST_PAGES}, fetched AS {requested_pages_sql(_incomplete_days_sql("landed"), "refetch_responses")},
    archive AS (
        FROM (FROM fetched WHERE attempt IS NOT NULL UNION ALL BY NAME FROM landed)
        QUALIFY row_number() OVER (PARTITION BY user_name, window_day, page ORDER BY attempt NULLS LAST) = 1),
    tries AS (SELECT user_name, window_day, sum(coalesce(attempt, 4)) AS n FROM fetched GROUP BY ALL),
    pages AS (SELECT user_name, window_day, list(response_id ORDER BY page) AS ids FROM archive GROUP BY ALL),
    appended AS (
        SELECT user_name, CAST(dt_listen AS DATE) AS window_day, list_sort(list(surrogate_key)) AS keys
        FROM {new_plays_sql(valid_plays_sql("fetched"))} GROUP BY ALL)
    SELECT user_name, window_day, CAST(coalesce(n, 0) AS INT) AS attempts, coalesce(ids, []) AS response_ids,
           gap IS NOT NULL AS has_gap, coalesce(keys, []) AS appended_keys
    FROM {EXPECTED_DAYS}
    LEFT JOIN tries USING (user_name, window_day)
    LEFT JOIN pages USING (user_name, window_day)
    LEFT JOIN appended USING (user_name, window_day)
    LEFT JOIN (SELECT *, true AS gap FROM {_incomplete_days_sql("archive")}) USING (user_name, window_day)
"""

PURGE_CLOSED_ACCOUNTS = """
    SELECT table_name, user_name, user_name NOT IN (SELECT user_name FROM listeners) AS closed,
           n_before, if(user_name IN (SELECT user_name FROM listeners), n_before, 0) AS n_after
    FROM (SELECT *, count(*) AS n_before FROM (
            SELECT 'plays' AS table_name, user_name FROM plays
            UNION ALL SELECT 'plays_stage', user_name FROM plays_stage
            UNION ALL SELECT 'history_responses', user_name FROM history_responses
            UNION ALL SELECT 'export_runs', user_name FROM export_runs
            UNION ALL SELECT 'flat_files', user_name FROM flat_files)
          GROUP BY ALL)
"""

BOOTSTRAP_PLAY_HISTORY = f"""
    SELECT {PLAY_KEY} AS surrogate_key, *, {NOW} AS dt_insert, CAST(dt_listen AS DATE) AS listen_date
    FROM plays_stage
"""

REKEY_PLAYS = f"""
    SELECT user_name, dt_listen, surrogate_key AS old_key, {PLAY_KEY} AS new_key
    FROM plays WHERE old_key IS DISTINCT FROM new_key
"""

PARTITION_BY_DAY = "SELECT *, CAST(dt_listen AS DATE) AS listen_date FROM plays"
