"""Streaming ingestion of API responses into the warehouse."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct, when
from pyspark.sql.streaming import StreamingQuery

from playlog.operators import artists, lookups, tracks
from playlog.operators.responses import is_successful
from playlog.operators.sizing import repartition_small_scan
from playlog.plans import load_artists, load_plays
from playlog.plans.daily import refresh_artists_for_staged_days
from playlog.schemas import ARTIST_COLUMNS
from playlog.sources.scratch import materialize
from playlog.streaming.runner import start_foreach_batch
from playlog.warehouse import Warehouse


def start_history_ingest(
    responses: DataFrame,
    warehouse: Warehouse,
    artist_source: load_artists.ArtistSource,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    every: str | None = None,
) -> StreamingQuery:
    """Append new, deduplicated plays from parseable responses and refresh artists for the affected days.

    Plays are deduplicated against the stored history, so the stream is stateless.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        now = clock()
        batch_label = f"history_ingest-{batch_id}"
        pages = repartition_small_scan(batch.filter(is_successful()), "response_id")
        with warehouse.writing():
            days = load_plays.stage_pages(warehouse, pages, batch, batch_label)
            load_plays.append_staged_distinct(warehouse, now, days)
            refresh_artists_for_staged_days(
                warehouse, days, artist_source, now, batch_label
            )

    return start_foreach_batch(
        responses, write_batch, warehouse.stream_folder("history_ingest"), every
    )


def start_artist_upsert(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest successful lookup for each artist key, regardless of arrival order.

    The state holds the latest response per key, so a late-arriving older response has no effect.
    ``dt_insert`` is set to the response's fetch time.
    """
    version = struct(
        col("fetched_at").alias("dt_insert"), "response_id", *ARTIST_COLUMNS
    )
    found_artists = artists.with_surrogate_key(lookups.found(responses))
    latest = found_artists.groupBy("surrogate_key").agg(F.max(version).alias("latest"))

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        load_artists.merge_artists(
            warehouse, materialize(updates.select("surrogate_key", "latest.*"))
        )

    return start_foreach_batch(
        latest, write_batch, warehouse.stream_folder("artist_upsert"), every, "update"
    )


def start_lookup_quarantine(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Quarantine the failed and not-found lookups that `start_artist_upsert` skips."""

    def write_batch(rejects: DataFrame, batch_id: int) -> None:
        warehouse.quarantine.put("lookups", f"artist_upsert-{batch_id}", rejects)

    rejects = lookups.not_found(lookups.parse_lookups(responses))
    return start_foreach_batch(
        rejects, write_batch, warehouse.stream_folder("lookup_quarantine"), every
    )


def start_now_playing(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``now_playing``: each user's latest now-playing marker and whether it is from their latest page.

    The state holds one row per user.
    """
    pages = tracks.parse_pages(responses.filter(is_successful())).filter(
        col("tracks").isNotNull()
    )
    first_track = get("tracks", 0)
    marker = struct(
        col("fetched_at").alias("seen_at"), "response_id", "artist_name", "song_name"
    )
    pages_by_user = pages.withColumns(tracks.play_text_columns(first_track)).groupBy(
        "user_name"
    )
    latest = pages_by_user.agg(
        F.max(when(tracks.is_marker(first_track), marker)).alias("marker"),
        F.max(struct("fetched_at", "response_id")).alias("page"),
    )

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        still_playing = (col("marker.response_id") == col("page.response_id")).alias(
            "still_playing"
        )
        users_with_marker = updates.filter(col("marker").isNotNull())
        warehouse.merge(
            "now_playing",
            users_with_marker.select("user_name", "marker.*", still_playing),
        )

    return start_foreach_batch(
        latest, write_batch, warehouse.stream_folder("now_playing"), every, "update"
    )
