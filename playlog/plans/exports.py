"""Export plays as CSV files with a fixed schema. Values are the unparsed strings returned by the service."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, when

from playlog.functions.times import day_stamp
from playlog.operators import tracks
from playlog.operators.columns import select_with_aliases
from playlog.operators.responses import get_successful_days, get_latest_pages
from playlog.operators.sizing import repartition_small_scan
from playlog.operators.skew import lookup_join
from playlog.schemas import PAGE_KEY, PLAY_COLUMNS
from playlog.sources import files
from playlog.sources.csv_files import clear_stale_partitions, read_csv, write_csv
from playlog.sources.quarantine import Quarantine
from playlog.sources.scratch import materialize

FULL_COLUMNS = (*PLAY_COLUMNS, "image_url")
COMPACT_COLUMNS = tuple(column for column in PLAY_COLUMNS if column != "streamable")
EXPORT_KEY = ("user_name", "file_stamp")


def export_plays(
    responses: DataFrame, path: str, quarantine: Quarantine, batch: str
) -> None:
    """Export each page's plays with their first image URL, overwriting the affected day partitions.

    Now-playing markers are skipped. Tracks missing a key or an image are quarantined as ``incomplete_tracks``.
    """
    validated = tracks.check_completeness(
        tracks.explode_tracks(tracks.split_pages(get_latest_pages(responses)))
    )
    raw_if_rejected = when(col("reason").isNotNull(), col("raw"))
    validated = materialize(
        validated.filter(~col("is_marker")).withColumn("raw", raw_if_rejected)
    )
    rejects = tracks.filter_rejected(validated).select(
        "response_id", *PAGE_KEY, "track_index", "reason", "raw"
    )
    quarantine.put("incomplete_tracks", batch, rejects)
    records = validated.filter(col("reason").isNull()).select(
        "window_day", "user_name", *FULL_COLUMNS
    )
    clear_stale_partitions(
        records, path, "window_day", covered=get_successful_days(responses)
    )
    write_csv(records, path, "window_day")


def read_plays_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `export_plays`."""
    records = read_csv(
        spark, path, ["user_name", *FULL_COLUMNS], {"window_day": "date"}
    )
    return records.select("user_name", "window_day", *FULL_COLUMNS)


class TrailingExport(NamedTuple):
    """The run exported for each listener and date, and the pages that failed to parse."""

    written_runs: DataFrame
    failed_pages: DataFrame


def _merge_existing_exports(
    records: DataFrame, written_runs: DataFrame, path: str
) -> DataFrame:
    """Merge in other listeners' existing records, since each date partition is overwritten in full."""
    spark = records.sparkSession
    if not files.list_modification_times(spark, path):
        return records
    file_stamps = [
        stamp for (stamp,) in written_runs.select("file_stamp").distinct().collect()
    ]
    existing = read_trailing_export(spark, path).filter(
        col("file_stamp").isin(file_stamps)
    )
    return records.unionByName(
        materialize(lookup_join(existing, written_runs, EXPORT_KEY, "left_anti"))
    )


def export_trailing_days(
    pages: DataFrame, path: str, quarantine: Quarantine, batch: str
) -> TrailingExport:
    """Write the pages fetched by export runs, partitioned by run date, dropping each page's leading marker.

    For each listener and date, the latest run with at least one track and no unreadable ``page`` is exported.
    Only such a run overwrites that listener's existing export. Unreadable pages are quarantined as
    ``export_runs``.
    """
    pages = pages.select(
        "run_id", "user_name", "logical_time", "page", "status", "body"
    )
    is_unreadable = col("tracks").isNull()
    parsed = tracks.parse_pages(repartition_small_scan(pages, "run_id")).withColumns(
        {
            "file_stamp": day_stamp(col("logical_time"), century=True),
            "tracks": tracks.drop_leading_marker(col("tracks")),
            "body": when(is_unreadable, col("body")),
        }
    )
    parsed = materialize(parsed.withColumn("n_tracks", array_size("tracks")))
    request_cols = ("run_id", *EXPORT_KEY, "page", "status")
    failed_pages = select_with_aliases(
        parsed.filter(is_unreadable),
        *request_cols,
        reason=lit("unreadable"),
        raw="body"
    )
    quarantine.put("export_runs", batch, failed_pages)

    is_complete = (count("n_tracks") == count("*")) & (F.sum("n_tracks") > 0)
    complete_runs = (
        parsed.groupBy("run_id", *EXPORT_KEY)
        .agg(is_complete.alias("is_whole"))
        .filter("is_whole")
    )
    written_runs = materialize(
        complete_runs.groupBy(*EXPORT_KEY).agg(F.max("run_id").alias("run_id"))
    )
    records = tracks.explode_parsed_tracks(
        lookup_join(parsed, written_runs, ["run_id"], "left_semi")
    )
    records = records.select(*EXPORT_KEY, *COMPACT_COLUMNS)
    write_csv(_merge_existing_exports(records, written_runs, path), path, "file_stamp")
    return TrailingExport(written_runs, failed_pages)


def read_trailing_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `export_trailing_days`."""
    records = read_csv(
        spark, path, ["user_name", *COMPACT_COLUMNS], {"file_stamp": "string"}
    )
    return records.select("user_name", "file_stamp", *COMPACT_COLUMNS)
