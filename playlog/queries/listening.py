"""Reports on plays, listeners and audience metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.plays import filter_daytime, filter_time_range
from playlog.operators.tracks import extract_plays_from_responses
from playlog.queries.rehearsal import AS_OF, FIRST_LANDED_DAY, LAST_LANDED_DAY
from playlog.reports import audience, charts, listeners, listening
from playlog.sources.tables import read_table, read_tables


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count daytime plays by year and weekday.

    Daytime is 08:00 to 21:59 in UTC+5. The weekday with the fewest plays sorts first.
    """
    return listening.weekday_profile(read_table(spark, folder, "plays"))


def weekday_profile_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekday profile directly from raw responses, without reading the history table.

    Counts the plays that a load would stage, so a batch can be previewed before loading.
    """
    return listening.weekday_profile(
        extract_plays_from_responses(read_table(spark, folder, "history_responses"))
    )


def latest_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent plays with a song label and local time.

    Useful as a data freshness check. Null timestamps sort first so they are easy to spot.
    """
    return listening.latest_plays(read_table(spark, folder, "plays"))


def plays_on_day(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the artist of each play dated two days before ``as_of``.

    This is the date the daily job loads when it runs on ``as_of``. Rows are not deduplicated.
    """
    return listening.artists_on_load_day(read_table(spark, folder, "plays"), as_of)


def plays_in_window(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Return stored plays from ``first_day`` to ``last_day``, inclusive."""
    return filter_time_range(
        read_table(spark, folder, "plays"), first_day, last_day + timedelta(days=1)
    )


def daytime_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored plays between 08:00 and 21:59 local time."""
    return filter_daytime(read_table(spark, folder, "plays"))


def latest_plays_per_listener(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's ten most recent plays in their local time.

    Listeners with no UTC offset default to UTC+5.
    """
    plays, accounts = read_tables(spark, folder, "plays", "listeners")
    return listeners.latest_plays_per_listener(plays, accounts)


def top_artists_per_listener(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artists by play count for each listener and year.

    The distinct day count distinguishes regular listening from short bursts. Shares are relative to all of
    the listener's plays that year with a non-empty artist name.
    """
    return listeners.top_artists_per_listener(read_table(spark, folder, "plays"))


def listening_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Count each listener's plays by local weekday and hour.

    Hours with no plays are omitted. Each listener's shares sum to 1.
    """
    plays, accounts = read_tables(spark, folder, "plays", "listeners")
    return listeners.listening_clock(plays, accounts)


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each listener's plays and return one row per session.

    A session ends after more than 30 minutes of inactivity and may span midnight.
    """
    return listeners.listening_sessions(read_table(spark, folder, "plays"))


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each listener's streaks of consecutive active days.

    Dates are in the listener's local time. Each streak includes the number of inactive days preceding it.
    """
    plays, accounts = read_tables(spark, folder, "plays", "listeners")
    return listeners.listening_streaks(plays, accounts)


def monthly_artist_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute new artists' share of each listener's monthly plays.

    An artist counts as new for the entire month in which the listener first played them.
    """
    return listeners.monthly_artist_discovery(read_table(spark, folder, "plays"))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute listener retention by weekly cohort.

    Listeners are grouped by the week of their first play. Weeks in which a cohort was inactive are included.
    """
    return audience.listener_retention(read_table(spark, folder, "plays"))


def rolling_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count active listeners per day and over rolling 7-day and 28-day windows.

    Counts are exact, with one row for every date in the history's date range.
    """
    return audience.rolling_active_listeners(read_table(spark, folder, "plays"))


def weekly_track_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 tracks per week with their previous week's rank.

    Tracks are ranked by distinct listeners, then by plays, so one heavy listener cannot skew the chart.
    """
    return charts.weekly_track_chart(read_table(spark, folder, "plays"))


def catalog_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up play and distinct listener counts by song, album and artist, with a grand total.

    Distinct counts are not additive, so each grain is aggregated independently.
    """
    return charts.catalog_play_totals(read_table(spark, folder, "plays"))
