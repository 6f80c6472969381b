"""Queries that run each streaming job until it has processed its entire source table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.queries.rehearsal import NOW, create_scratch_warehouse
from playlog.sources.tables import read_table, stream_table
from playlog.streaming import ingest, play_reports


def stream_history_ingest(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest the stream of history responses, and return the plays appended to the history.

    Plays are deduplicated across responses, and the artists played on the affected days are refreshed.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "plays", "artists")
    responses = stream_table(spark, data_dir, "history_responses")
    lookups = read_table(spark, data_dir, "artist_responses")
    ingest.start_history_ingest(
        responses, warehouse, lookups, clock=lambda: now
    ).awaitTermination()
    return warehouse.read_own("plays").select("user_name", "surrogate_key", "dt_listen")


def stream_artist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of lookup responses into the artist table, and return the table.

    The most recently fetched response takes precedence, regardless of arrival order.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "artists")
    lookups = stream_table(spark, data_dir, "artist_responses")
    quarantine_query = ingest.start_lookup_quarantine(lookups, warehouse)
    ingest.start_artist_upsert(lookups, warehouse).awaitTermination()
    quarantine_query.awaitTermination()
    return warehouse.read("artists")


def stream_now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listener's latest now-playing track.

    Uses the now-playing markers that the loads drop. A listener is still playing unless a later page has none.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest.start_now_playing(
        stream_table(spark, data_dir, "history_responses"), warehouse
    ).awaitTermination()
    return warehouse.read("now_playing")


def stream_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the weekday profile as plays arrive."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    play_reports.start_weekday_profile(
        stream_table(spark, data_dir, "plays"), warehouse
    ).awaitTermination()
    return warehouse.read("weekday_profile")


def stream_daily_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each artist's daily play counts as plays arrive.

    A late-arriving play updates the totals for its event date, with no limit on lateness.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    play_reports.start_daily_artist_plays(
        stream_table(spark, data_dir, "plays"), warehouse
    ).awaitTermination()
    return play_reports.read_daily_artist_plays(warehouse)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update listening sessions as plays arrive.

    A late-arriving play may extend a session or merge two sessions.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    play_reports.start_sessions(
        stream_table(spark, data_dir, "plays"), warehouse
    ).awaitTermination()
    return play_reports.read_sessions(warehouse)
