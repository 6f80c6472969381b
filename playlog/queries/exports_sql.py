"""DuckDB SQL equivalents of the export queries."""

from playlog.plans.flat_exports import PROFILE_PATHS
from playlog.queries.parsing_sql import LANDED_TRACKS
from playlog.queries.shared_sql import (
    FOUND_LOOKUPS,
    LATEST_PAGES,
    PLAY_COLUMNS_SQL,
    explode_fields_sql,
    json_items_sql,
    parse_pages_sql,
    json_text_sql,
    explode_tracks_sql,
)

EXPORT_PLAYS_CSV = f"""
    SELECT user_name, window_day, {PLAY_COLUMNS_SQL}, image_url
    FROM ({LANDED_TRACKS}) JOIN history_responses USING (response_id) WHERE reason IS NULL AND NOT is_marker
"""

EXPORT_TRAILING_DAY_CSV = f"""
    SELECT user_name, strftime(logical_time, '%Y%m%d') AS file_stamp, {PLAY_COLUMNS_SQL.replace("streamable, ", "")}
    FROM {explode_tracks_sql(parse_pages_sql("export_runs"))} WHERE NOT (is_marker AND track_index = 0)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY user_name, file_stamp)
"""

FETCH_TRAILING_DAY = f"""
    WITH answers AS (
        FROM {parse_pages_sql("export_responses")}
        QUALIFY response_id = min(response_id) OVER (PARTITION BY user_name, from_epoch, to_epoch, page)),
    runs AS (
        SELECT run_id, user_name, strftime(logical_time, '%Y%m%d') AS file_stamp,
               CAST(floor(epoch(logical_time)) AS BIGINT) AS to_epoch, to_epoch - 86400 AS from_epoch
        FROM export_runs),
    requested AS (
        SELECT runs.*, CAST(unnest(range(coalesce(n_pages, 1))) + 1 AS INT) AS page
        FROM runs LEFT JOIN (FROM answers WHERE page = 1) USING (user_name, from_epoch, to_epoch)),
    fetched AS (FROM requested LEFT JOIN answers USING (user_name, from_epoch, to_epoch, page)),
    failed AS (SELECT run_id, user_name, file_stamp, page AS failed_page FROM fetched WHERE tracks IS NULL)
    FROM failed
    UNION ALL BY NAME
    SELECT run_id, user_name, file_stamp, {PLAY_COLUMNS_SQL.replace("streamable, ", "")}
    FROM {explode_tracks_sql("fetched")} ANTI JOIN failed USING (run_id) WHERE NOT (is_marker AND track_index = 0)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY user_name, file_stamp)
"""

EXPORT_FLAT_CSV = f"""
    SELECT user_name, window_day, page, track_index, path AS column_name,
           CASE WHEN n_items IS NULL THEN text END AS cell, n_items
    FROM {explode_fields_sql(LATEST_PAGES)} JOIN history_responses USING (response_id) WHERE text <> ''
"""


def _artist_field_sql(path: str) -> str:
    """Build the SQL for an artist field. Objects yield '' because they are flattened into separate columns."""
    is_object = f"json_type(doc, '$.artist.{path}') = 'OBJECT'"
    return f"if({is_object}, '', {json_text_sql('doc', 'artist.' + path)}) AS {path.replace('.', '_')}"


_PROFILE_COLUMNS_SQL = ", ".join(map(_artist_field_sql, PROFILE_PATHS))
_FIRST_IMAGE = json_text_sql(f"({json_items_sql('doc', 'artist.image')})[1]", "#text")

FLATTEN_ARTIST_RESPONSES = f"""
    SELECT response_id, {_PROFILE_COLUMNS_SQL}, tags, similar_names, {_FIRST_IMAGE} AS image_url FROM {FOUND_LOOKUPS}
"""
