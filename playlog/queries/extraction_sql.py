"""DuckDB SQL equivalents of the extraction queries."""

from playlog.queries.shared_sql import (
    EXPECTED_DAYS,
    LOAD_DAY,
    LOOKUPS,
    first_success_sql,
    requested_pages_sql,
)

DAILY_REQUEST_WINDOWS = f"""
    SELECT user_name, window_day, CAST(epoch(window_day) AS BIGINT) AS from_epoch,
           from_epoch + 86400 AS to_epoch,
           strftime(window_day, '%y%m%d') AS file_stamp, window_day + 2 AS run_day
    FROM (SELECT user_name, CAST(unnest(generate_series(coalesce(first_day, DATE '2018-01-01'), {LOAD_DAY},
                                                        INTERVAL 1 DAY)) AS DATE) AS window_day
          FROM listeners)
"""

EXTRACT_HISTORY = f"""
    SELECT user_name, window_day, page, CAST(coalesce(attempt, 4) AS INT) AS attempts,
           if(attempt IS NULL, 'failed', 'landed') AS outcome, response_id, md5(body) AS body_md5
    FROM {requested_pages_sql(EXPECTED_DAYS, "history_responses")}
"""

FETCH_ARTIST_INFO = f"""
    SELECT requested_name, CAST(coalesce(attempt, 4) AS INT) AS attempts,
           coalesce(outcome, 'failed') AS outcome, response_id,
           CASE WHEN outcome = 'found' THEN artist_name END AS returned_name
    FROM (SELECT DISTINCT artist_name AS requested_name FROM plays WHERE artist_name IS NOT NULL)
    LEFT JOIN {first_success_sql(LOOKUPS, "requested_name")} USING (requested_name)
"""

RELAND_AND_SCAN_RAW = """
    SELECT user_name, window_day, page, strftime(window_day, '%y%m%d') AS file_stamp,
           strlen(body) AS n_bytes, md5(body) AS body_md5
    FROM history_responses WHERE status = 200 AND body IS NOT NULL
    WINDOW request AS (PARTITION BY user_name, window_day, page)
    QUALIFY row_number() OVER (request ORDER BY fetched_at, response_id)
        = if(window_day < DATE '2024-03-25', 1, count(*) OVER request)
"""
