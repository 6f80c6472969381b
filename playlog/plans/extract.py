"""Extract data from the service API and write the responses to the raw archive."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from playlog.functions.json_text import total_pages
from playlog.operators.columns import with_columns_no_pushdown
from playlog.operators.plays import collect_distinct_days
from playlog.operators.responses import is_successful
from playlog.operators.windows import day_bounds, trailing_windows
from playlog.plans.batches import chunk_days
from playlog.sources import raw_archive
from playlog.sources.scratch import temporary_results
from playlog.sources.service import ServiceClient

log = logging.getLogger(__name__)

DAYS_PER_STEP = 7
PAGES_PER_STRIDE = 10_000


def _remaining_page_requests(first_pages: DataFrame, columns: list[str]) -> DataFrame:
    """Build requests for pages 2 and up. The reported page count is unbounded, so split it across rows and tasks."""
    multi_page = with_columns_no_pushdown(
        first_pages, n_pages=total_pages(col("body")).cast("bigint")
    ).filter("n_pages > 1")
    start_pages = sequence(lit(2), "n_pages", lit(PAGES_PER_STRIDE))
    page_ranges = multi_page.select(
        *columns, "n_pages", explode(start_pages).alias("start")
    )
    pages = sequence(
        "start", least(col("start") + PAGES_PER_STRIDE - 1, "n_pages")
    ).cast("array<int>")
    num_partitions = first_pages.sparkSession.sparkContext.defaultParallelism
    return page_ranges.repartition(num_partitions, *columns, "start").select(
        *columns, explode(pages).alias("page")
    )


def _fetch_all_pages(
    service: ServiceClient, windows: DataFrame, is_accepted: Column
) -> DataFrame:
    """Fetch every page of each window and return one row per page with its final response.

    Page counts come from the accepted first pages. The remaining pages of all windows are then fetched in
    parallel, so that one very active listener does not cause a straggler task.
    """
    first_pages = service.history_pages(windows.withColumn("page", lit(1)))
    return first_pages.unionByName(
        service.history_pages(
            _remaining_page_requests(first_pages.filter(is_accepted), windows.columns)
        )
    )


def fetch_days(service: ServiceClient, days: DataFrame) -> DataFrame:
    """Fetch every page for each ``user_name`` and ``window_day``, and return each page's final response."""
    windows = days.select("user_name", "window_day").withColumns(day_bounds())
    return _fetch_all_pages(service, windows, is_successful())


def extract_history(
    service: ServiceClient, days: DataFrame, archive_path: str
) -> DataFrame:
    """Fetch full days for all listeners, overwrite those archive partitions, and return all responses."""
    responses = fetch_days(service, days)
    raw_archive.overwrite_day_partitions(
        responses.filter(is_successful()), archive_path
    )
    return responses


def extract_missing_days(
    service: ServiceClient,
    days: DataFrame,
    archive_path: str,
    days_per_step: int = DAYS_PER_STEP,
) -> list[date]:
    """Extract the days that have no data in the archive, oldest first, and return them.

    Each chunk is written before the next one starts, so an interrupted backfill resumes where it stopped.
    """
    landed_days = raw_archive.list_landed_days(days.sparkSession, archive_path)
    missing_days = [
        day
        for day in collect_distinct_days(days, col("window_day"))
        if day not in landed_days
    ]
    for chunk in chunk_days(missing_days, days_per_step):
        with temporary_results(days.sparkSession):
            extract_history(
                service, days.filter(col("window_day").isin(chunk)), archive_path
            )
        log.info("fetched the days from %s through %s", chunk[0], chunk[-1])
    return missing_days


def extract_artists(
    service: ServiceClient, names: DataFrame, archive_path: str
) -> DataFrame:
    """Look up each ``requested_name``, archive the successful responses, and return each name's final response."""
    responses = service.artist_info(names)
    raw_archive.append_lookups(responses.filter(is_successful()), archive_path)
    return responses


def fetch_trailing_days(service: ServiceClient, runs: DataFrame) -> DataFrame:
    """Fetch every page of each export run's last 24 hours, accepting any parseable body regardless of status."""
    windows = trailing_windows(runs.select("run_id", "user_name", "logical_time"))
    return _fetch_all_pages(service, windows, is_accepted=lit(True))
