"""Data quality checks for the landed responses and the stored play history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.windows import daily_windows
from playlog.queries.rehearsal import FIRST_LANDED_DAY, LAST_LANDED_DAY
from playlog.reports import history_audit, landing_audit, lookups
from playlog.sources.tables import read_table, read_tables


def response_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's history responses by outcome: failed, unreadable, empty or with tracks.

    Retries count as responses. A request is unanswered if none of its attempts had status 200.
    """
    return landing_audit.response_health(read_table(spark, folder, "history_responses"))


def track_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each JSON field occurs in the landed tracks per day.

    A field that appears, disappears or becomes empty indicates schema drift in the service's responses.
    """
    return landing_audit.track_field_census(
        read_table(spark, folder, "history_responses")
    )


def days_to_refetch(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Find the listener-days whose landed data is missing or incomplete.

    Each row includes the reason and the affected pages, so that only those need to be refetched.
    """
    expected = daily_windows(
        read_table(spark, folder, "listeners"), last_day, not_before=first_day
    )
    return landing_audit.days_to_refetch(
        expected, read_table(spark, folder, "history_responses")
    )


def reconcile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find the plays that differ between the landed responses and the stored history.

    Only listener-days with a parseable page are compared. A play with a stale key is reported on both
    sides.
    """
    responses, history = read_tables(spark, folder, "history_responses", "plays")
    return history_audit.reconcile_history(responses, history)


def late_play_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ingestion lag of each day's plays.

    A two-day lag is normal. The tail of the distribution determines the lookback window for reruns.
    """
    return history_audit.late_play_report(read_table(spark, folder, "plays"))


def repeated_play_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate plays and key collisions in the history.

    Key columns are concatenated without a separator, so different plays can have the same key.
    """
    return history_audit.repeated_play_keys(read_table(spark, folder, "plays"))


def artist_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the played artist names missing from the artist table, with the reason for each.

    A name was never requested, its lookup failed, it was not found, or it was found but not stored under
    that spelling.
    """
    tables = read_tables(spark, folder, "plays", "artists", "artist_responses")
    return history_audit.artist_coverage_gaps(*tables)


def trailing_window_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the plays in the history within each export run's 24-hour window.

    The count is the expected number of plays in that run's export.
    """
    runs, history = read_tables(spark, folder, "export_runs", "plays")
    return history_audit.trailing_window_plays(runs, history)


def flat_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each pending CSV file contains, what is missing, and whether it is a duplicate delivery.

    Run this before loading, because a load would append the plays from a duplicate file twice.
    """
    return landing_audit.flat_file_audit(read_table(spark, folder, "flat_files"))


def artists_to_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artist names played since a lookup last found them.

    The daily refresh covers only one day, so it misses artists from late-arriving plays.
    """
    return lookups.artists_to_refresh(
        *read_tables(spark, folder, "plays", "artist_responses")
    )
