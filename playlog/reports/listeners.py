"""Reports on each listener's habits.

Plays are pre-aggregated before partitioning by listener alone, so each window partition holds hourly,
daily or monthly aggregates rather than individual plays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    dayofyear,
    desc,
    expr,
    floor,
    hour,
    lag,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    weekday,
    when,
    year,
)

from playlog.functions.times import (
    DEFAULT_UTC_OFFSET_HOURS,
    is_daytime,
    local_time,
    month_start,
    time_bucket,
)
from playlog.operators import sessions
from playlog.operators.plays import filter_dated, listen_date, filter_has_artist
from playlog.operators.ranking import top_per_group
from playlog.reports.listening import with_song_label, newest_first_order

HOURS_PER_WEEK = 7 * 24


def _with_utc_offset(df: DataFrame, listeners: DataFrame) -> DataFrame:
    """Add ``utc_offset_hours``, falling back to the default for unknown listeners and null offsets."""
    joined = df.join(
        listeners.select("user_name", "utc_offset_hours"), "user_name", "left"
    )
    return joined.fillna(DEFAULT_UTC_OFFSET_HOURS, "utc_offset_hours")


def latest_plays_per_listener(
    plays: DataFrame, listeners: DataFrame, n: int = 10
) -> DataFrame:
    """Return each listener's ``n`` latest plays, with the song label and the listener's local time."""
    latest = _with_utc_offset(
        top_per_group(with_song_label(plays), ["user_name"], newest_first_order(), n),
        listeners,
    )
    dt_local = local_time(col("dt_listen"), col("utc_offset_hours")).alias("dt_local")
    return latest.select(
        "user_name", "place", "dt_listen", "song", dt_local, "dt_insert"
    )


def _count_distinct_days(day_of_year_col: str) -> Column:
    """Count a group's distinct days within one year, using a bitmap to avoid the extra shuffle of DISTINCT."""
    bit_mask = expr(f"shiftleft(1L, {day_of_year_col} % 64)")
    word_index = floor(col(day_of_year_col) / 64)
    bitmap_words = (
        bit_or(when(word_index == index, bit_mask).otherwise(0))
        for index in range(366 // 64 + 1)
    )
    return sum(map(bit_count, bitmap_words)).cast("bigint")


def top_artists_per_listener(plays: DataFrame, n: int = 10) -> DataFrame:
    """Return each listener's ``n`` most played artists per year, with their share of that year's plays."""
    keys = ["user_name", "year"]
    valid_plays = filter_has_artist(filter_dated(plays)).withColumns(
        {"year": year(listen_date()), "day_of_year": dayofyear(listen_date())}
    )
    per_artist = valid_plays.groupBy(*keys, "artist_name").agg(
        count("*").alias("n_plays"), _count_distinct_days("day_of_year").alias("n_days")
    )
    top_artists = top_per_group(per_artist, keys, [desc("n_plays"), "artist_name"], n)
    play_share = (col("n_plays") / col("count")).alias("play_share")
    with_totals = top_artists.join(valid_plays.groupBy(*keys).count(), keys)
    return with_totals.select(
        *keys, "place", "artist_name", "n_plays", "n_days", play_share
    )


def listening_clock(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Count each listener's plays by local weekday (Monday = 1) and local hour."""
    utc_hour_of_week = (weekday(listen_date()) * 24 + hour("dt_listen")).alias(
        "utc_hour"
    )
    hourly_counts = (
        filter_dated(plays)
        .groupBy("user_name", utc_hour_of_week)
        .agg(count("*").alias("n_plays"))
    )
    local_hour_of_week = pmod(
        col("utc_hour") + col("utc_offset_hours"), lit(HOURS_PER_WEEK)
    )
    return _with_utc_offset(hourly_counts, listeners).select(
        "user_name",
        (floor(local_hour_of_week / 24) + 1).cast("int").alias("weekday_no"),
        (local_hour_of_week % 24).alias("local_hour"),
        "n_plays",
        (col("n_plays") / F.sum("n_plays").over(Window.partitionBy("user_name"))).alias(
            "play_share"
        ),
        is_daytime(local_hour_of_week % 24).alias("daytime"),
    )


def _summarize_sessions(sessionized_plays: DataFrame) -> DataFrame:
    artist_sort_key = when(col("artist").isNotNull(), struct(-col("n_plays"), "artist"))
    return (
        sessionized_plays.groupBy("user_name", "session_no", "artist")
        .agg(*sessions.play_span_aggregates())
        .groupBy("user_name", "session_no")
        .agg(
            *sessions.merged_span_aggregates(),
            count("artist").alias("n_artists"),
            F.min(artist_sort_key)["artist"].alias("top_artist"),
        )
    )


def listening_sessions(plays: DataFrame) -> DataFrame:
    """Sessionize each listener's plays on inactivity gaps over 30 minutes, with each session's top artist."""
    artist = nullif("artist_name", lit("")).alias("artist")
    return sessions.summarize_sessions(
        plays.select("user_name", "dt_listen", artist), _summarize_sessions
    )


def listening_streaks(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return each listener's streaks of consecutive active days in local time, and the gap before each."""
    hourly_counts = (
        filter_dated(plays)
        .groupBy("user_name", time_bucket(col("dt_listen"), 60).alias("utc_hour"))
        .count()
    )
    local_epoch_day = (
        floor((col("utc_hour") + col("utc_offset_hours")) / 24).cast("int").alias("day")
    )
    by_local_day = _with_utc_offset(hourly_counts, listeners).groupBy(
        "user_name", local_epoch_day
    )
    daily_counts = by_local_day.agg(F.sum("count").alias("n_plays"))
    # Gaps and islands: the day minus its row number is constant within a streak, so it serves as the streak ID.
    streak_id = col("day") - row_number().over(
        Window.partitionBy("user_name").orderBy("day")
    )
    streaks = (
        daily_counts.withColumn("streak", streak_id)
        .groupBy("user_name", "streak")
        .agg(
            date_from_unix_date(F.min("day")).alias("first_day"),
            date_from_unix_date(F.max("day")).alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.sum("n_plays").alias("n_plays"),
        )
    )
    previous_end = lag("last_day").over(
        Window.partitionBy("user_name").orderBy("first_day")
    )
    return streaks.drop("streak").withColumn(
        "silent_days_before", datediff("first_day", previous_end) - 1
    )


def monthly_artist_discovery(plays: DataFrame) -> DataFrame:
    """Count the artists each listener first played in each month, and their share of that month's plays."""
    month = month_start(col("dt_listen")).alias("month_start")
    first_month = F.min("month_start").over(
        Window.partitionBy("user_name", "artist_name")
    )
    new_artist_plays = when(col("is_new"), col("count")).otherwise(0)
    monthly_stats = (
        filter_has_artist(filter_dated(plays))
        .groupBy("user_name", "artist_name", month)
        .count()
        .withColumn("is_new", col("month_start") == first_month)
        .groupBy("user_name", "month_start")
        .agg(
            F.sum("count").alias("n_plays"),
            count("*").alias("n_artists"),
            count_if("is_new").alias("n_new_artists"),
            (F.sum(new_artist_plays) / F.sum("count")).alias("new_play_share"),
        )
    )
    cumulative_window = Window.partitionBy("user_name").orderBy("month_start")
    return monthly_stats.withColumn(
        "artists_so_far", F.sum("n_new_artists").over(cumulative_window)
    )
