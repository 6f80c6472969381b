"""Queries that write CSV exports and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlog.operators.columns import select_with_aliases
from playlog.operators.skew import lookup_join
from playlog.plans import exports, extract, flat_exports
from playlog.plans.batches import batch_label
from playlog.queries.rehearsal import (
    NOW,
    create_scratch_quarantine,
    create_recorded_service,
)
from playlog.sources.scratch import new_scratch_path
from playlog.sources.service import ServiceClient
from playlog.sources.tables import read_table


def export_plays_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export landed plays with their first image URL, excluding markers and incomplete tracks.

    Values are written as the raw strings from the API. Returns the rows read back from the CSV files.
    """
    path = new_scratch_path(spark, "export")
    responses = read_table(spark, folder, "history_responses")
    exports.export_plays(
        responses, path, create_scratch_quarantine(spark), batch_label(NOW)
    )
    return exports.read_plays_export(spark, path)


def export_trailing_day_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the tracks each export run received for its trailing 24-hour window.

    API responses are exported directly to CSV, bypassing the warehouse. Returns the rows read back from the
    CSV files.
    """
    path = new_scratch_path(spark, "export")
    runs = read_table(spark, folder, "export_runs")
    single_page_runs = runs.withColumn("page", lit(1))
    exports.export_trailing_days(
        single_page_runs, path, create_scratch_quarantine(spark), batch_label(NOW)
    )
    return exports.read_trailing_export(spark, path)


def fetch_trailing_day(
    spark: SparkSession, folder: str, service: ServiceClient | None = None
) -> DataFrame:
    """Fetch and export all pages of each run's trailing 24-hour window, returning records and failed pages.

    Runs with a failed page are skipped to avoid partial exports. If ``service`` is omitted, the first
    response recorded in ``folder`` is replayed for each request.
    """
    service = service or create_recorded_service(
        spark, folder, "export_responses", max_attempts=1
    )
    pages = extract.fetch_trailing_days(
        service, read_table(spark, folder, "export_runs")
    )
    path = new_scratch_path(spark, "export")
    join_keys = exports.EXPORT_KEY
    export = exports.export_trailing_days(
        pages, path, create_scratch_quarantine(spark), batch_label(NOW)
    )
    records = lookup_join(
        exports.read_trailing_export(spark, path), export.written_runs, join_keys
    )
    failures = select_with_aliases(
        export.failed_pages, "run_id", *join_keys, failed_page="page"
    )
    return failures.unionByName(records, allowMissingColumns=True)


def export_flat_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all landed tracks as flattened, dot-notation columns and return the non-empty cells.

    Columns are inferred from the data, so new API fields are included automatically.
    """
    responses = read_table(spark, folder, "history_responses")
    return flat_exports.read_cells(
        spark, flat_exports.export_tracks(responses, new_scratch_path(spark, "export"))
    )


def flatten_artist_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Export all found artists as flattened, dot-notation columns and return the main profile fields.

    The export retains fields the artist table omits, such as biographies, statistics and similar artists.
    """
    responses = read_table(spark, folder, "artist_responses")
    export = flat_exports.export_artists(responses, new_scratch_path(spark, "export"))
    return flat_exports.read_artist_profiles(spark, export)
