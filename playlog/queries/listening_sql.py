"""DuckDB SQL equivalents of the listening reports."""

from playlog.queries.shared_sql import (
    LANDED_PLAYS,
    LOAD_DAY,
    SESSION_PLAYS,
    weekday_counts_sql,
)

_SONG = "artist_name || ' :: ' || album_name || ' :: ' || song_name"
_DATED_PLAYS_WITH_ARTIST = (
    "(SELECT * FROM plays WHERE dt_listen IS NOT NULL AND artist_name <> '')"
)
_PLAYS_WITH_LOCAL_TIME = """(SELECT plays.*, dt_listen + to_hours(coalesce(utc_offset_hours, 5)) AS dt_local
    FROM plays LEFT JOIN listeners USING (user_name))"""

WEEKDAY_PROFILE = weekday_counts_sql("plays")

WEEKDAY_PROFILE_FROM_RAW = weekday_counts_sql(LANDED_PLAYS)

LATEST_PLAYS = f"""
    SELECT dt_listen, {_SONG} AS song, dt_listen + to_hours(5) AS dt_local, dt_insert
    FROM plays ORDER BY dt_listen DESC NULLS FIRST, surrogate_key, user_name, song, dt_insert LIMIT 10
"""

PLAYS_ON_DAY = f"SELECT artist_mbid, artist_name FROM plays WHERE CAST(dt_listen AS DATE) = {LOAD_DAY}"

PLAYS_IN_WINDOW = f"SELECT * FROM plays WHERE CAST(dt_listen AS DATE) BETWEEN '2024-03-18' AND {LOAD_DAY}"

DAYTIME_PLAYS = "SELECT * FROM plays WHERE hour(dt_listen) BETWEEN 3 AND 16"

LATEST_PLAYS_PER_LISTENER = f"""
    SELECT user_name, CAST(row_number() OVER (PARTITION BY user_name
               ORDER BY dt_listen DESC NULLS FIRST, surrogate_key, song, dt_insert) AS INT) AS place,
           dt_listen, song, dt_local, dt_insert
    FROM (SELECT *, {_SONG} AS song FROM {_PLAYS_WITH_LOCAL_TIME}) QUALIFY place <= 10
"""

TOP_ARTISTS_PER_LISTENER = f"""
    SELECT user_name, year,
           CAST(row_number() OVER (listener_year ORDER BY n_plays DESC, artist_name) AS INT) AS place,
           artist_name, n_plays, n_days, n_plays / sum(n_plays) OVER listener_year AS play_share
    FROM (SELECT user_name, CAST(year(dt_listen) AS INT) AS year, artist_name, count(*) AS n_plays,
                 count(DISTINCT CAST(dt_listen AS DATE)) AS n_days
          FROM {_DATED_PLAYS_WITH_ARTIST} GROUP BY ALL)
    WINDOW listener_year AS (PARTITION BY user_name, year) QUALIFY place <= 10
"""

LISTENING_CLOCK = f"""
    SELECT *, n_plays / sum(n_plays) OVER (PARTITION BY user_name) AS play_share,
           local_hour BETWEEN 8 AND 21 AS daytime
    FROM (SELECT user_name, CAST(isodow(dt_local) AS INT) AS weekday_no,
                 CAST(hour(dt_local) AS INT) AS local_hour, count(*) AS n_plays
          FROM {_PLAYS_WITH_LOCAL_TIME} WHERE dt_local IS NOT NULL GROUP BY ALL)
"""

LISTENING_SESSIONS = f"""
    SELECT user_name, session_no, min(dt_listen) AS first_play, max(dt_listen) AS last_play,
           count(*) AS n_plays, count(DISTINCT nullif(artist_name, '')) AS n_artists,
           first(artist_name ORDER BY n DESC, artist_name) FILTER (artist_name <> '') AS top_artist
    FROM (SELECT *, count(*) OVER (PARTITION BY user_name, session_no, artist_name) AS n FROM {SESSION_PLAYS})
    GROUP BY ALL
"""

LISTENING_STREAKS = f"""
    SELECT user_name, min(day) AS first_day, max(day) AS last_day,
           CAST(count(DISTINCT day) AS INT) AS n_days, count(*) AS n_plays,
           CAST(min(day) - lag(max(day)) OVER (PARTITION BY user_name ORDER BY streak) - 1 AS INT)
               AS silent_days_before
    FROM (SELECT user_name, CAST(dt_local AS DATE) AS day,
                 day - CAST(dense_rank() OVER (PARTITION BY user_name ORDER BY day) AS INT) AS streak
          FROM {_PLAYS_WITH_LOCAL_TIME} WHERE dt_local IS NOT NULL)
    GROUP BY user_name, streak
"""

MONTHLY_ARTIST_DISCOVERY = f"""
    SELECT *, CAST(sum(n_new_artists) OVER (PARTITION BY user_name ORDER BY month_start) AS BIGINT)
               AS artists_so_far
    FROM (SELECT user_name, month_start, count(*) AS n_plays, count(DISTINCT artist_name) AS n_artists,
                 count(DISTINCT artist_name) FILTER (is_new) AS n_new_artists,
                 count(*) FILTER (is_new) / count(*) AS new_play_share
          FROM (SELECT *, CAST(date_trunc('month', dt_listen) AS DATE) AS month_start,
                       month_start = min(month_start) OVER (PARTITION BY user_name, artist_name) AS is_new
                FROM {_DATED_PLAYS_WITH_ARTIST})
          GROUP BY ALL)
"""

LISTENER_RETENTION = """
    WITH weeks AS (
        SELECT DISTINCT user_name, CAST(date_trunc('week', dt_listen) AS DATE) AS week
        FROM plays WHERE dt_listen IS NOT NULL),
    expected AS (
        SELECT *, CAST(unnest(generate_series(0, (last_week - cohort_week) // 7)) AS INT) AS weeks_since
        FROM (SELECT user_name, min(week) AS cohort_week, max(max(week)) OVER () AS last_week
              FROM weeks GROUP BY user_name))
    SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(week) AS n_active,
           n_active / cohort_size AS retention
    FROM expected LEFT JOIN weeks
        ON weeks.user_name = expected.user_name AND week = cohort_week + 7 * weeks_since
    GROUP BY cohort_week, weeks_since
"""

ROLLING_ACTIVE_LISTENERS = """
    WITH days AS (SELECT user_name, CAST(dt_listen AS DATE) AS day FROM plays),
    calendar AS (
        SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS listen_date
        FROM days)
    SELECT listen_date, count(*) FILTER (day = listen_date) AS n_plays,
           count(DISTINCT user_name) FILTER (day = listen_date) AS active_1d,
           count(DISTINCT user_name) FILTER (day > listen_date - 7) AS active_7d,
           count(DISTINCT user_name) AS active_28d
    FROM calendar LEFT JOIN days ON day BETWEEN listen_date - 27 AND listen_date GROUP BY ALL
"""

WEEKLY_TRACK_CHART = f"""
    WITH ranked AS (
        SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start
                   ORDER BY n_listeners DESC, n_plays DESC, artist_name, song_name) AS INT) AS place,
               artist_name, song_name, n_listeners, n_plays
        FROM (SELECT CAST(date_trunc('week', dt_listen) AS DATE) AS week_start, artist_name, song_name,
                     count(DISTINCT user_name) AS n_listeners, count(*) AS n_plays
              FROM {_DATED_PLAYS_WITH_ARTIST} WHERE song_name <> '' GROUP BY ALL))
    SELECT chart.*, earlier.place AS previous_place,
           CAST(count(*) OVER (PARTITION BY chart.artist_name, chart.song_name
               ORDER BY chart.week_start) AS INT) AS weeks_on_chart
    FROM ranked chart LEFT JOIN ranked earlier ON earlier.week_start = chart.week_start - 7
        AND earlier.artist_name = chart.artist_name AND earlier.song_name = chart.song_name
    WHERE chart.place <= 100
"""

CATALOG_PLAY_TOTALS = """
    SELECT grain, if(grain = 'all', '', coalesce(plays.artist_name, '')) AS artist_name,
           if(grain IN ('song', 'album'), coalesce(plays.album_name, ''), '') AS album_name,
           if(grain = 'song', coalesce(plays.song_name, ''), '') AS song_name,
           count(*) AS n_plays, count(DISTINCT user_name) AS n_listeners,
           min(dt_listen) AS first_play, max(dt_listen) AS last_play
    FROM (SELECT *, unnest(['song', 'album', 'artist', 'all']) AS grain FROM plays) plays GROUP BY 1, 2, 3, 4
"""
