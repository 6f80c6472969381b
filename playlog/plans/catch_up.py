"""Backfill missed days in chronological order, checkpointing the completed days."""

import logging
from collections.abc import Callable, Iterable
from datetime import date, datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit

from playlog.operators.plays import (
    collect_distinct_days,
    listen_date,
    filter_days,
    with_insert_timestamp,
)
from playlog.operators.responses import get_latest_pages, is_successful
from playlog.operators.windows import daily_windows
from playlog.plans import load_plays
from playlog.plans.batches import chunk_days
from playlog.plans.extract import fetch_days
from playlog.plans.load_artists import ArtistSource, refresh_days_in_order
from playlog.sources import raw_archive
from playlog.sources.scratch import temporary_results
from playlog.sources.service import ServiceClient
from playlog.warehouse import Warehouse

log = logging.getLogger(__name__)

DAYS_PER_CHUNK = 31


def _filter_pending_days(warehouse: Warehouse, days: Iterable[date]) -> list[date]:
    loaded_days = set(
        collect_distinct_days(warehouse.read("loaded_days"), col("window_day"))
    )
    return [day for day in days if day not in loaded_days]


def pending_days(warehouse: Warehouse, responses: DataFrame) -> list[date]:
    """Return the days that have responses but are not marked as done, in ascending order."""
    return _filter_pending_days(
        warehouse, collect_distinct_days(responses, col("window_day"))
    )


def _mark_days_done(warehouse: Warehouse, days: list[date], now: datetime) -> None:
    staged_counts = (
        warehouse.read("plays_stage").groupBy(listen_date().alias("window_day")).count()
    )
    days_df = warehouse.spark.range(1).select(explode(lit(days)).alias("window_day"))
    records = days_df.join(staged_counts, "window_day", "left").withColumn(
        "n_staged", coalesce("count", lit(0))
    )
    warehouse.append("loaded_days", with_insert_timestamp(records, now))
    log.info("recorded the days from %s through %s as done", days[0], days[-1])


def _process_chunks(
    warehouse: Warehouse,
    chunks: list[list[date]],
    get_responses: Callable[[list[date]], DataFrame],
    artist_source: ArtistSource | None,
    now: datetime,
    keep_going: Callable[[date], bool],
) -> list[date]:
    completed_days: list[date] = []
    for chunk in chunks:
        with temporary_results(warehouse.spark):
            responses, batch = get_responses(chunk), f"from-{chunk[0]}"
            load_plays.stage_pages(
                warehouse, get_latest_pages(responses), responses, batch
            )
            load_plays.append_staged(warehouse, now, chunk)
            if artist_source is not None:
                refresh_days_in_order(warehouse, chunk, artist_source, now, batch)
        days_to_mark = list(takewhile(keep_going, chunk))
        if days_to_mark:
            _mark_days_done(warehouse, days_to_mark, now)
        completed_days += days_to_mark
        if days_to_mark != chunk:
            break
    return completed_days


def catch_up(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime,
    through: date = date.max,
    days_per_step: int = DAYS_PER_CHUNK,
    keep_going: Callable[[date], bool] = lambda _day: True,
    artist_source: ArtistSource | None = None,
) -> list[date]:
    """Load pending days up to and including ``through`` in chunks, and return the days marked as done.

    A day is marked only after its plays are appended and, if ``artist_source`` is given, its artists are
    refreshed. If the run is interrupted before marking it, the next run reloads the day idempotently.
    ``keep_going`` is called before each day is marked, so that a deadline or a signal can stop the run.
    """

    def get_responses(days: list[date]) -> DataFrame:
        return responses.filter(col("window_day").isin(days))

    with warehouse.writing():
        chunks = chunk_days(
            [day for day in pending_days(warehouse, responses) if day <= through],
            days_per_step,
        )
        return _process_chunks(
            warehouse, chunks, get_responses, artist_source, now, keep_going
        )


def catch_up_from_service(
    warehouse: Warehouse,
    service: ServiceClient,
    listeners: DataFrame,
    first_day: date,
    last_day: date,
    now: datetime,
    days_per_step: int = DAYS_PER_CHUNK,
    keep_going: Callable[[date], bool] = lambda _day: True,
    artist_source: ArtistSource | None = None,
) -> list[date]:
    """Run the full daily job (fetch, archive, append and refresh) for each pending day in a date range.

    Days are marked as done as in `catch_up`. ``artist_source`` defaults to ``service``.
    """

    def fetch_and_archive(days: list[date]) -> DataFrame:
        windows = daily_windows(listeners, days[-1], not_before=days[0])
        responses = fetch_days(service, windows.filter(col("window_day").isin(days)))
        raw_archive.upsert_pages(
            responses.filter(is_successful()), warehouse.history_archive
        )
        return responses

    all_days = map(
        date.fromordinal, range(first_day.toordinal(), last_day.toordinal() + 1)
    )
    with warehouse.writing():
        chunks = chunk_days(_filter_pending_days(warehouse, all_days), days_per_step)
        return _process_chunks(
            warehouse,
            chunks,
            fetch_and_archive,
            artist_source or service,
            now,
            keep_going,
        )


def progress_report(warehouse: Warehouse, history_before: DataFrame) -> DataFrame:
    """Report each loaded day's row counts in staging, ``history_before`` and the current history."""
    loaded_days = warehouse.read("loaded_days")
    days = collect_distinct_days(loaded_days, col("window_day"))

    def count_rows_per_day(history: DataFrame, count_col: str) -> DataFrame:
        by_day = filter_days(history, days).groupBy(listen_date().alias("window_day"))
        return by_day.agg(count("*").alias(count_col))

    return (
        loaded_days.select("window_day", "n_staged")
        .join(count_rows_per_day(history_before, "n_before"), "window_day", "left")
        .join(
            count_rows_per_day(warehouse.read("plays"), "n_after"), "window_day", "left"
        )
        .fillna(0)
        .withColumn("n_appended", col("n_after") - col("n_before"))
    )
