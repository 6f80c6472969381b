"""Shared DuckDB SQL fragments for computing surrogate keys and parsing JSON response bodies."""

from playlog.schemas import ARTIST_COLUMNS, PLAY_COLUMNS, PLAY_PATHS

NOW = "TIMESTAMPTZ '2024-04-02 12:00:00+00'"
LOAD_DAY = "DATE '2024-03-31'"
PLAY_COLUMNS_SQL = ", ".join(PLAY_COLUMNS)
ARTIST_COLUMNS_SQL = ", ".join(ARTIST_COLUMNS)

PLAY_KEY = """md5(artist_mbid || artist_name || streamable || mbid || album_mbid || album_name || song_name
    || song_url || strftime(dt_listen, '%Y-%m-%d %H:%M:%S'))"""
ARTIST_KEY = "md5(artist_name || artist_mbid || artist_url)"


def json_text_sql(json_expr: str, path: str) -> str:
    """Build SQL to extract the string at a dotted JSON path, defaulting to ``''``."""
    quoted_path = ".".join(f'"{key}"' for key in path.split("."))
    return f"coalesce(json_extract_string({json_expr}, '$.{quoted_path}'), '')"


def json_items_sql(json_expr: str, path: str) -> str:
    """Build SQL to extract the array at a JSON path. An object is wrapped in a list; other types give null."""
    return f"""CASE json_type({json_expr}, '$.{path}')
        WHEN 'ARRAY' THEN json_extract({json_expr}, '$.{path}[*]')
        WHEN 'OBJECT' THEN [json_extract({json_expr}, '$.{path}')] END"""


def json_names_sql(json_expr: str, path: str) -> str:
    """Build SQL to list the non-null ``name`` values of the items at a JSON path."""
    names_expr = f"list_transform({json_items_sql(json_expr, path)}, lambda item: json_extract_string(item, '$.name'))"
    return f"coalesce(list_filter({names_expr}, lambda name: name IS NOT NULL), [])"


def parse_timestamp_sql(text_expr: str) -> str:
    """Build SQL to parse the service's timestamp format. Invalid input gives null."""
    return rf"""CASE WHEN regexp_full_match({text_expr}, '\d\d? [A-Za-z]{{3}} \d{{4}},? \d\d:\d\d')
        THEN try_strptime(replace({text_expr}, ',', ''), '%d %b %Y %H:%M') END"""


def parse_number_sql(text_expr: str, data_type: str) -> str:
    """Build SQL to parse an integer with an optional sign and surrounding spaces. Invalid input gives null."""
    return rf"CASE WHEN regexp_full_match({text_expr}, ' *[+-]?\d+ *') THEN try_cast({text_expr} AS {data_type}) END"


def parse_body_sql(table: str) -> str:
    """Build SQL to add a ``doc`` column containing the body, or null if it is not valid JSON."""
    return f"(SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {table})"


def parse_pages_sql(table: str) -> str:
    """Build SQL to add ``tracks`` and ``n_pages`` columns, both null if the body cannot be parsed."""
    total_pages_expr = parse_number_sql(
        json_text_sql("doc", "recenttracks.@attr.totalPages"), "INT"
    )
    return f"""(SELECT *, CASE WHEN tracks IS NOT NULL THEN greatest({total_pages_expr}, 1) END AS n_pages
        FROM (SELECT *, {json_items_sql("doc", "recenttracks.track")} AS tracks FROM {parse_body_sql(table)}))"""


def explode_tracks_sql(pages: str) -> str:
    """Build SQL to explode pages into one row per track, with the play columns as strings."""
    select_list = ", ".join(
        f"{json_text_sql('track', path)} AS {column}"
        for column, path in PLAY_PATHS.items()
    )
    return f"""(SELECT *, {select_list}, coalesce(json_type(track, '$."@attr"'), 'NULL') <> 'NULL' AS is_marker
        FROM (SELECT * EXCLUDE (tracks, body, doc), unnest(tracks) AS track,
                     CAST(generate_subscripts(tracks, 1) - 1 AS INT) AS track_index FROM {pages}))"""


def explode_fields_sql(pages: str) -> str:
    """Build SQL to recursively flatten each track in ``pages`` into one row per field."""
    return f"""(
        WITH RECURSIVE nodes AS (
            SELECT response_id, track_index, CAST(NULL AS VARCHAR) AS path, track AS node
            FROM {explode_tracks_sql(pages)}
            UNION ALL
            SELECT response_id, track_index, concat_ws('.', path, entry.key), entry.value
            FROM (SELECT *, unnest(map_entries(CAST(node AS MAP(VARCHAR, JSON)))) AS entry
                  FROM nodes WHERE json_type(node) = 'OBJECT'))
        SELECT response_id, track_index, path, json_extract_string(node, '$') AS text,
               CASE WHEN json_type(node) = 'ARRAY' THEN CAST(json_array_length(node) AS INT) END AS n_items
        FROM nodes WHERE path IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT')"""


ALL_PAGES = parse_pages_sql("history_responses")

LATEST_PAGES = f"""(SELECT * FROM {ALL_PAGES} WHERE status = 200 QUALIFY row_number()
    OVER (PARTITION BY user_name, window_day, page ORDER BY fetched_at DESC, response_id DESC) = 1)"""

EXPECTED_DAYS = f"""(SELECT user_name, CAST(unnest(generate_series(
    greatest(first_day, DATE '2024-03-18'), {LOAD_DAY}, INTERVAL 1 DAY)) AS DATE) AS window_day
    FROM listeners)"""


def first_success_sql(responses: str, request_key: str) -> str:
    """Build SQL for each request's first HTTP 200 response within four attempts, with its ``attempt`` number."""
    return f"""(
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {request_key} ORDER BY fetched_at, response_id)
                                 AS attempt FROM {responses})
        WHERE status = 200 AND attempt <= 4 QUALIFY attempt = min(attempt) OVER (PARTITION BY {request_key}))"""


def requested_pages_sql(listener_days: str, response_log: str) -> str:
    """Build SQL for every page requested for ``listener_days``, left-joined to its accepted response."""
    return f"""(
        WITH accepted AS {first_success_sql(parse_pages_sql(response_log), "user_name, window_day, page")},
        requested AS (
            SELECT user_name, window_day, CAST(unnest(range(coalesce(n_pages, 1))) + 1 AS INT) AS page
            FROM {listener_days} LEFT JOIN (FROM accepted WHERE page = 1) USING (user_name, window_day))
        FROM requested LEFT JOIN accepted USING (user_name, window_day, page))"""


def validate_tracks_sql(pages: str) -> str:
    """Build SQL to cast the track columns and add a rejection ``reason``, which is null for valid tracks."""
    return f"""(SELECT *, CASE WHEN time_text = '' THEN 'undated' WHEN dt_listen IS NULL THEN 'bad_time'
            WHEN streamable IS NULL THEN 'bad_streamable'
            WHEN CAST(dt_listen AS DATE) <> window_day THEN 'outside_window' END AS reason
        FROM (SELECT * REPLACE ({parse_timestamp_sql("dt_listen")} AS dt_listen,
                                {parse_number_sql("streamable", "SMALLINT")} AS streamable), dt_listen AS time_text
              FROM {explode_tracks_sql(pages)}))"""


def valid_plays_sql(pages: str) -> str:
    """Build SQL for the tracks in ``pages`` that pass validation and can be staged."""
    return f"(SELECT user_name, {PLAY_COLUMNS_SQL} FROM {validate_tracks_sql(pages)} WHERE reason IS NULL)"


LANDED_PLAYS = valid_plays_sql(LATEST_PAGES)


def new_plays_sql(staged_plays: str) -> str:
    """Build SQL to add surrogate keys to staged plays and anti-join the history on listener, key and day."""
    return f"""(SELECT * FROM (SELECT {PLAY_KEY} AS surrogate_key, user_name, {PLAY_COLUMNS_SQL} FROM {staged_plays}) staged
        WHERE NOT EXISTS (SELECT 1 FROM plays saved
            WHERE saved.user_name = staged.user_name AND saved.surrogate_key = staged.surrogate_key
              AND CAST(saved.dt_listen AS DATE) = CAST(staged.dt_listen AS DATE)))"""


LOOKUPS = f"""(SELECT *,
        CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
             WHEN json_type(doc, '$.artist') = 'OBJECT' THEN 'found'
             WHEN json_type(doc) = 'OBJECT' THEN 'unknown' ELSE 'unreadable' END AS outcome,
        {json_text_sql("doc", "artist.name")} AS artist_name,
        {json_text_sql("doc", "artist.mbid")} AS artist_mbid,
        {json_text_sql("doc", "artist.url")} AS artist_url,
        {json_names_sql("doc", "artist.tags.tag")} AS tags,
        {parse_timestamp_sql(json_text_sql("doc", "artist.bio.published"))} AS dt_published,
        {json_names_sql("doc", "artist.similar.artist")} AS similar_names
    FROM {parse_body_sql("artist_responses")})"""

FOUND_LOOKUPS = f"(SELECT * FROM {LOOKUPS} WHERE outcome = 'found')"

LATEST_FOUND_LOOKUPS = f"""(SELECT * FROM {FOUND_LOOKUPS} QUALIFY row_number()
    OVER (PARTITION BY requested_name ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def weekday_counts_sql(plays: str) -> str:
    """Build SQL to count daytime plays by year and weekday, ordered by ascending count."""
    return f"""
        SELECT CAST(year(dt_listen) AS INT) AS year, rpad(dayname(dt_listen), 9, ' ') AS day, count(*) AS cnt
        FROM {plays} WHERE hour(dt_listen + INTERVAL 5 HOUR) BETWEEN 8 AND 21
        GROUP BY ALL ORDER BY cnt, year, day"""


SESSION_PLAYS = """(
    SELECT *, CAST(count(*) FILTER (previous IS NULL OR dt_listen > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_name ORDER BY dt_listen) AS INT) AS session_no
    FROM (SELECT *, lag(dt_listen) OVER (PARTITION BY user_name ORDER BY dt_listen) AS previous
          FROM plays WHERE dt_listen IS NOT NULL))"""
