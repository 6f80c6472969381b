"""Queries that plan requests, fetch from the API and land raw response bodies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, octet_length, when

from playlog.functions.times import day_stamp
from playlog.operators.lookups import parse_lookups
from playlog.operators.plays import distinct_artist_names
from playlog.operators.ranking import first_per_group
from playlog.operators.responses import get_latest_pages, is_successful
from playlog.operators.windows import daily_windows
from playlog.plans import extract
from playlog.queries.rehearsal import (
    FIRST_LANDED_DAY,
    LAST_LANDED_DAY,
    create_recorded_service,
)
from playlog.schemas import PAGE_KEY
from playlog.sources import raw_archive
from playlog.sources.scratch import new_scratch_path
from playlog.sources.service import ServiceClient
from playlog.sources.tables import read_table


def daily_request_windows(
    spark: SparkSession, folder: str, last_day: date = LAST_LANDED_DAY
) -> DataFrame:
    """Plan a backfill with one request window per listener per day, starting from each listener's first day.

    This lets the backfill run as a single job over a table of requests instead of one run per missed day.
    """
    return daily_windows(read_table(spark, folder, "listeners"), last_day)


def extract_history(
    spark: SparkSession,
    folder: str,
    service: ServiceClient | None = None,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Fetch and land each listener's paginated daily history, and return the outcome of each page request.

    Each page gets up to four attempts. If ``service`` is omitted, responses recorded in ``folder`` are replayed.
    """
    archive_path = new_scratch_path(spark, "raw")
    request_windows = daily_windows(
        read_table(spark, folder, "listeners"), last_day, not_before=first_day
    )
    service = service or create_recorded_service(spark, folder, "history_responses")
    return extract.extract_history(service, request_windows, archive_path).select(
        *PAGE_KEY,
        "attempts",
        when(is_successful(), "landed").otherwise("failed").alias("outcome"),
        when(is_successful(), col("response_id")).alias("response_id"),
        when(is_successful(), md5("body")).alias("body_md5"),
    )


def fetch_artist_info(
    spark: SparkSession, folder: str, service: ServiceClient | None = None
) -> DataFrame:
    """Look up each distinct artist name in the plays, land the responses and return the lookup outcomes.

    The returned name may differ from the requested name. If ``service`` is omitted, responses recorded in
    ``folder`` are replayed.
    """
    artist_names = distinct_artist_names(read_table(spark, folder, "plays"))
    service = service or create_recorded_service(spark, folder, "artist_responses")
    return parse_lookups(
        extract.extract_artists(service, artist_names, new_scratch_path(spark, "raw"))
    ).select(
        "requested_name",
        "attempts",
        "outcome",
        when(is_successful(), col("response_id")).alias("response_id"),
        when(col("outcome") == "found", col("artist_name")).alias("returned_name"),
    )


def reland_and_scan_raw(
    spark: SparkSession, folder: str, rerun_from: date = date(2024, 3, 25)
) -> DataFrame:
    """Land each page's first successful response, then overwrite days from ``rerun_from`` on with the latest.

    Returns each archived body's size and checksum, to verify that bodies are stored byte for byte and that
    a rerun overwrites only its own day partitions.
    """
    archive_path = new_scratch_path(spark, "raw")
    responses = read_table(spark, folder, "history_responses").filter(
        is_successful() & col("body").isNotNull()
    )
    raw_archive.overwrite_day_partitions(
        first_per_group(responses, PAGE_KEY, ["fetched_at", "response_id"]),
        archive_path,
    )
    raw_archive.overwrite_day_partitions(
        get_latest_pages(responses.filter(col("window_day") >= rerun_from)),
        archive_path,
    )
    return raw_archive.scan_days(spark, archive_path).select(
        *PAGE_KEY,
        day_stamp(col("window_day")).alias("file_stamp"),
        octet_length("body").cast("bigint").alias("n_bytes"),
        md5("body").alias("body_md5"),
    )
