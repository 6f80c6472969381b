"""Standard reports on the play history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_first, year

from playlog.functions.text import song_label
from playlog.functions.times import (
    DEFAULT_UTC_OFFSET_HOURS,
    to_local_date,
    local_time,
    weekday_name,
)
from playlog.operators.plays import filter_daytime, filter_load_day


def weekday_counts(
    plays: DataFrame, offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Count daytime plays by year and weekday. Daytime is in local time; year and weekday are in UTC."""
    listen_time = col("dt_listen")
    by_weekday = filter_daytime(plays, offset_hours).groupBy(
        year(to_local_date(listen_time)).alias("year"),
        weekday_name(listen_time).alias("day"),
    )
    return by_weekday.agg(count("*").alias("cnt"))


def weekday_profile(
    plays: DataFrame, offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Return `weekday_counts` sorted by ascending play count."""
    return weekday_counts(plays, offset_hours).orderBy("cnt", "year", "day")


def with_song_label(plays: DataFrame) -> DataFrame:
    """Add a ``song`` label column built from the artist, album and title."""
    return plays.withColumn(
        "song", song_label(col("artist_name"), col("album_name"), col("song_name"))
    )


def newest_first_order() -> list[Column]:
    """Return the newest-first sort order for labelled plays, with null timestamps first for visibility."""
    tiebreakers = ("surrogate_key", "user_name", "song", "dt_insert")
    return [desc_nulls_first("dt_listen"), *map(asc_nulls_last, tiebreakers)]


def latest_plays(
    plays: DataFrame, n: int = 10, offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Return the ``n`` latest plays across all listeners, with the song label and local time."""
    dt_local = local_time(col("dt_listen"), offset_hours).alias("dt_local")
    latest = with_song_label(plays).orderBy(*newest_first_order()).limit(n)
    return latest.select("dt_listen", "song", dt_local, "dt_insert")


def artists_on_load_day(plays: DataFrame, as_of: date) -> DataFrame:
    """Return the artist of every play dated two days before ``as_of``, without deduplicating."""
    return filter_load_day(plays, as_of).select("artist_mbid", "artist_name")
