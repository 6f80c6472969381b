"""DuckDB SQL equivalents of the tag and affinity reports."""

from playlog.queries.shared_sql import (
    ARTIST_KEY,
    FOUND_LOOKUPS,
    LATEST_FOUND_LOOKUPS,
    parse_number_sql,
    json_text_sql,
)

_ROW_TAGS = """(SELECT DISTINCT surrogate_key, artist_name, lower(trim(raw_tag, ' ')) AS tag
    FROM (SELECT *, unnest(tags) AS raw_tag FROM artists) WHERE tag <> '')"""

PLAYS_WITH_ARTIST_TAGS = """
    SELECT user_name, play.surrogate_key, play.artist_name, dt_listen,
           artist.surrogate_key AS artist_key, artist_url, tags
    FROM (SELECT *, row_number() OVER () AS play_no FROM plays) play
    LEFT JOIN artists artist ON artist.artist_name = nullif(play.artist_name, '')
    QUALIFY row_number() OVER (PARTITION BY play_no
        ORDER BY (artist.artist_mbid = nullif(play.artist_mbid, '')) IS NOT TRUE,
                 artist.dt_insert DESC NULLS LAST, artist.surrogate_key) = 1
"""

PLAYS_WITH_TAGS_AS_OF = f"""
    SELECT user_name, surrogate_key, play.artist_name, dt_listen, response_id, tags
    FROM (SELECT *, row_number() OVER () AS play_no FROM plays) play
    LEFT JOIN {FOUND_LOOKUPS} lookup
        ON requested_name = play.artist_name AND epoch_us(fetched_at) <= epoch_us(dt_listen)
    QUALIFY row_number() OVER (PARTITION BY play_no ORDER BY fetched_at DESC, response_id DESC) = 1
"""

ARTIST_TAG_HISTORY = f"""
    WITH marked AS (
        SELECT *, tags IS DISTINCT FROM lag(tags)
            OVER (PARTITION BY requested_name ORDER BY fetched_at, response_id) AS changed
        FROM {FOUND_LOOKUPS}),
    numbered AS (
        SELECT *, CAST(count(*) FILTER (changed)
            OVER (PARTITION BY requested_name ORDER BY fetched_at, response_id) AS INT) AS version_no
        FROM marked)
    SELECT requested_name, version_no, tags, min(fetched_at) AS valid_from,
           lead(valid_from) OVER (PARTITION BY requested_name ORDER BY version_no) AS valid_to,
           count(*) AS n_responses
    FROM numbered GROUP BY requested_name, version_no, tags
"""

MONTHLY_TAG_SHARE = f"""
    SELECT month_start, tag, count(*) AS n_plays, count(DISTINCT user_name) AS n_listeners,
           count(*) / max(all_plays) AS play_share
    FROM (SELECT *, CAST(date_trunc('month', dt_listen) AS DATE) AS month_start,
                 count(*) OVER (PARTITION BY month_start) AS all_plays
          FROM plays WHERE dt_listen IS NOT NULL)
    JOIN (SELECT DISTINCT artist_name, tag FROM {_ROW_TAGS} WHERE artist_name <> '') USING (artist_name)
    GROUP BY month_start, tag
"""

TAG_COOCCURRENCE = f"""
    WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM {_ROW_TAGS})
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
           count(*) * (SELECT count(DISTINCT surrogate_key) FROM tagged) / (a.n * b.n) AS lift
    FROM tagged a JOIN tagged b ON a.surrogate_key = b.surrogate_key AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.n, b.n HAVING n_both >= 2
"""

ARTIST_TRANSITIONS = """
    SELECT from_artist, to_artist, count(*) AS n_transitions, count(DISTINCT user_name) AS n_listeners,
           count(*) / sum(count(*)) OVER (PARTITION BY from_artist) AS probability
    FROM (SELECT user_name, artist_name AS from_artist, lead(artist_name) OVER in_order AS to_artist,
                 lead(dt_listen) OVER in_order <= dt_listen + INTERVAL 30 MINUTE AS close
          FROM plays WHERE dt_listen IS NOT NULL AND artist_name <> ''
          WINDOW in_order AS (PARTITION BY user_name ORDER BY dt_listen, artist_name))
    WHERE close AND from_artist <> to_artist GROUP BY from_artist, to_artist
"""

CO_LISTENED_ARTISTS = """
    WITH heard AS (
        SELECT *, count(*) OVER (PARTITION BY artist_name) AS n
        FROM (SELECT DISTINCT user_name, artist_name FROM plays WHERE artist_name <> ''))
    SELECT artist_name, CAST(row_number() OVER (PARTITION BY artist_name
               ORDER BY jaccard DESC, n_shared DESC, other_name) AS INT) AS place,
           other_name, n_shared, jaccard
    FROM (SELECT a.artist_name, b.artist_name AS other_name, count(*) AS n_shared,
                 count(*) / (max(a.n + b.n) - count(*)) AS jaccard
          FROM heard a JOIN heard b ON a.user_name = b.user_name AND a.artist_name <> b.artist_name
          GROUP BY 1, 2 HAVING n_shared >= 2)
    QUALIFY place <= 10
"""

NEXT_TRACK_SUGGESTIONS = """
    SELECT artist_name, song_name, CAST(row_number() OVER (PARTITION BY artist_name, song_name
               ORDER BY count(DISTINCT user_name) DESC, count(*) DESC, next_artist_name, next_song_name)
               AS INT) AS place,
           next_artist_name, next_song_name, count(DISTINCT user_name) AS n_listeners, count(*) AS n_moves
    FROM (SELECT *, lead(artist_name) OVER in_order AS next_artist_name,
                 lead(song_name) OVER in_order AS next_song_name,
                 lead(dt_listen) OVER in_order <= dt_listen + INTERVAL 30 MINUTE AS close
          FROM plays WHERE dt_listen IS NOT NULL AND artist_name <> '' AND song_name <> ''
          WINDOW in_order AS (PARTITION BY user_name ORDER BY dt_listen, artist_name, song_name))
    WHERE close AND (artist_name, song_name) <> (next_artist_name, next_song_name)
    GROUP BY artist_name, song_name, next_artist_name, next_song_name QUALIFY place <= 10
"""

RESOLVED_ARTIST_TOTALS = f"""
    SELECT artist_key, resolved.artist_name, count(DISTINCT requested_name) AS n_spellings,
           count(*) AS n_plays, count(DISTINCT user_name) AS n_listeners
    FROM plays JOIN (SELECT *, {ARTIST_KEY} AS artist_key FROM {LATEST_FOUND_LOOKUPS}) resolved
        ON requested_name = plays.artist_name
    GROUP BY ALL
"""

ARTIST_POPULARITY_TREND = f"""
    SELECT *, audience - lag(audience) OVER (PARTITION BY requested_name ORDER BY month_start) AS growth
    FROM (SELECT requested_name,
                 CAST(date_trunc('month', make_timestamp(epoch_us(fetched_at))) AS DATE) AS month_start,
                 {parse_number_sql(json_text_sql("doc", "artist.stats.listeners"), "BIGINT")} AS audience
          FROM {FOUND_LOOKUPS} WHERE audience IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY requested_name, month_start
                                     ORDER BY fetched_at DESC, response_id DESC) = 1)
"""
