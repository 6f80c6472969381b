"""Daily load and gap backfill: append plays from raw responses to the history and refresh the artist table."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from playlog.operators.plays import collect_distinct_days, filter_days
from playlog.operators.responses import get_latest_pages, is_successful
from playlog.plans import load_artists, load_plays
from playlog.plans.batches import batch_label
from playlog.plans.extract import fetch_days
from playlog.reports.landing_audit import landing_status
from playlog.sources import raw_archive
from playlog.sources.service import ServiceClient
from playlog.warehouse import Warehouse


@dataclass(frozen=True)
class DailyLoadResult:
    """The rows written by one daily load."""

    appended_plays: DataFrame
    upserted_artists: DataFrame

    def changes(self) -> DataFrame:
        """Return one row per key written to the plays and artists tables."""
        plays = self.appended_plays.groupBy(
            lit("plays").alias("target"),
            "user_name",
            "surrogate_key",
            lit("inserted").alias("action"),
        ).agg(count("*").alias("n_rows"))
        artists = self.upserted_artists.select("surrogate_key", "action").withColumns(
            {"target": lit("artists"), "user_name": lit(""), "n_rows": lit(1)}
        )
        return plays.unionByName(artists)


def refresh_artists_for_staged_days(
    warehouse: Warehouse,
    days: list[date],
    source: load_artists.ArtistSource,
    now: datetime,
    batch: str,
    strict: bool = False,
) -> DataFrame:
    """Upsert every artist in the history for the staged ``days``, and return the rows written.

    The days come from staging rather than from the appended plays. A retry after a failure between the play
    and artist loads appends nothing, but must still refresh the artists.
    """
    load_artists.stage_lookups(
        warehouse,
        filter_days(warehouse.read("plays"), days),
        source,
        now,
        batch,
        strict,
    )
    return load_artists.upsert_staged(warehouse, now)


def run_daily_load(
    warehouse: Warehouse,
    responses: DataFrame,
    artist_source: load_artists.ArtistSource,
    now: datetime,
    strict: bool = False,
) -> DailyLoadResult:
    """Archive, stage and append plays for any number of listeners and days, then refresh their artists.

    A rerun overwrites only the archived pages for which it has new responses.
    """
    batch = batch_label(now)
    with warehouse.writing():
        archived_pages = raw_archive.upsert_pages(
            get_latest_pages(responses), warehouse.history_archive
        )
        days = load_plays.stage_pages(
            warehouse, archived_pages, responses, batch, strict
        )
        appended = load_plays.append_staged(warehouse, now, days)
        return DailyLoadResult(
            appended,
            refresh_artists_for_staged_days(
                warehouse, days, artist_source, now, batch, strict
            ),
        )


def backfill_gaps(
    warehouse: Warehouse,
    service: ServiceClient,
    expected: DataFrame,
    now: datetime,
    artist_source: load_artists.ArtistSource | None = None,
) -> DataFrame:
    """Fetch and load the ``expected`` listener days that are missing or incomplete in the archive.

    Returns all responses. Successful responses are archived last because archiving closes the gaps. If a run
    is interrupted before the plays and artists are saved, a retry must still detect those gaps.
    """
    batch = batch_label(now)
    with warehouse.writing():
        expected_days = collect_distinct_days(expected, col("window_day"))
        archive = raw_archive.scan_days(
            warehouse.spark, warehouse.history_archive, expected_days
        )
        responses = fetch_days(
            service, landing_status(expected, archive).filter("has_gap")
        )
        days = load_plays.stage_pages(
            warehouse, responses.filter(is_successful()), responses, batch
        )
        load_plays.append_staged(warehouse, now, days)
        if artist_source is not None:
            refresh_artists_for_staged_days(warehouse, days, artist_source, now, batch)
        raw_archive.upsert_pages(
            responses.filter(is_successful()), warehouse.history_archive
        )
        return responses
