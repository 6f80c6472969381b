"""Queries that parse raw responses into one row per track or artist lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playlog.operators import tracks
from playlog.operators.lookups import parse_lookups
from playlog.operators.responses import get_latest_pages
from playlog.plans.batches import batch_label
from playlog.queries.rehearsal import NOW, create_scratch_quarantine
from playlog.schemas import ARTIST_COLUMNS, PLAY_COLUMNS
from playlog.sources.tables import read_table


def landed_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tracks in each page's latest response as raw strings, flagging markers and incomplete tracks.

    No values are cast and no rows are filtered, which helps debug plays missing from an export.
    """
    pages = tracks.split_pages(
        get_latest_pages(read_table(spark, folder, "history_responses"))
    )
    return tracks.check_completeness(tracks.explode_tracks(pages)).select(
        "response_id", "track_index", *PLAY_COLUMNS, "image_url", "is_marker", "reason"
    )


def rejected_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine landed tracks that fail validation and return them with the rejection reason.

    A track is rejected if its timestamp is missing, invalid or outside the requested day, or if its
    streamable flag is invalid.
    """
    columns = (
        "response_id",
        "track_index",
        "user_name",
        "window_day",
        "reason",
        "song_name",
        "time_text",
    )
    pages = tracks.split_pages(
        get_latest_pages(read_table(spark, folder, "history_responses"))
    )
    rejects = tracks.filter_rejected(tracks.validate_tracks(pages))
    quarantine = create_scratch_quarantine(spark)
    quarantine.put("tracks", batch_label(NOW), rejects.select(*columns, "raw"))
    return quarantine.read("tracks").select(*columns)


def lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each artist response as found, unknown, unreadable or failed, with artist columns if found.

    Missing strings and tag lists default to empty. Missing or invalid timestamps are null.
    """
    is_found = col("outcome") == "found"
    return parse_lookups(read_table(spark, folder, "artist_responses")).select(
        "response_id",
        "requested_name",
        "outcome",
        *(when(is_found, col(column)).alias(column) for column in ARTIST_COLUMNS),
    )
