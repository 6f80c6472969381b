"""Queries that bootstrap, load and maintain the play history table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)

from playlog.operators.columns import select_with_aliases
from playlog.operators.responses import get_latest_pages
from playlog.operators.windows import daily_windows
from playlog.plans import catch_up, erasure, load_plays, maintenance
from playlog.plans.batches import batch_label
from playlog.plans.daily import backfill_gaps, run_daily_load
from playlog.queries.rehearsal import (
    FIRST_LANDED_DAY,
    LAST_LANDED_DAY,
    NOW,
    create_scratch_warehouse,
    create_recorded_service,
)
from playlog.reports.landing_audit import landing_status
from playlog.schemas import TABLES
from playlog.sources import raw_archive
from playlog.sources.scratch import materialize
from playlog.sources.service import ServiceClient
from playlog.sources.tables import read_table, read_tables
from playlog.warehouse import Warehouse


def daily_listening_load(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Run the full daily job on all landed responses and return the keys written to each table.

    Lands the response bodies, appends new plays and upserts the artists played on those days. Invalid
    responses, tracks and lookups are quarantined without failing the job.
    """
    warehouse = create_scratch_warehouse(spark, folder, "plays", "artists")
    responses = read_table(spark, folder, "history_responses")
    return run_daily_load(
        warehouse, responses, read_table(spark, folder, "artist_responses"), now
    ).changes()


def stage_plays(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Overwrite the staging table with plays from the landed responses and return its contents."""
    warehouse = create_scratch_warehouse(spark, folder, "plays_stage")
    responses = read_table(spark, folder, "history_responses")
    load_plays.stage_pages(
        warehouse, get_latest_pages(responses), responses, batch_label(now)
    )
    return warehouse.read("plays_stage")


def load_play_history(
    spark: SparkSession, folder: str, now: datetime = NOW, strict: bool = False
) -> DataFrame:
    """Append new plays from the landed responses to the history and return the appended rows.

    If ``strict`` is set, a failed response or an invalid timestamp or streamable flag aborts the load before
    any table is modified.
    """
    warehouse = create_scratch_warehouse(spark, folder, "plays")
    load_plays.load_responses(
        warehouse, read_table(spark, folder, "history_responses"), now, strict
    )
    return warehouse.read_own("plays").select(*TABLES["plays"])


def load_flat_csv(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Append new plays from the flattened CSV files to the history and return the appended rows.

    Each file is parsed using its own header because the schema varies with each day's JSON.
    """
    warehouse = create_scratch_warehouse(spark, folder, "plays")
    load_plays.load_csv_files(warehouse, read_table(spark, folder, "flat_files"), now)
    return warehouse.read_own("plays").select(*TABLES["plays"])


def append_new_plays(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Append new plays from the staged batch and return the full history.

    The batch is deduplicated only against the history, so in-batch duplicates and null-key rows are all loaded.
    """
    warehouse = create_scratch_warehouse(spark, folder, "plays", "plays_stage")
    load_plays.append_staged(warehouse, now)
    return warehouse.read("plays").select(*TABLES["plays"])


def append_distinct_plays(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Deduplicate and append new plays from the staged batch, returning each with its staged row count.

    Intended for sources with at-least-once delivery. Rows with null keys are quarantined.
    """
    warehouse = create_scratch_warehouse(spark, folder, "plays", "plays_stage")
    load_plays.quarantine_null_keys(warehouse, batch_label(now))
    return load_plays.append_staged_distinct(warehouse, now).select(
        *TABLES["plays"], "n_staged"
    )


def catch_up_after_stop(
    spark: SparkSession,
    folder: str,
    stop_at: date = date(2024, 3, 24),
    now: datetime = NOW,
) -> DataFrame:
    """Backfill all landed days, interrupting between the append and checkpoint for ``stop_at``, then resuming.

    Returns each day's staged play count and its history row counts before and after the load. These match
    the counts from an uninterrupted run.
    """
    responses = read_table(spark, folder, "history_responses")
    warehouse = create_scratch_warehouse(spark, folder, "plays")
    catch_up.catch_up(
        warehouse, responses, now, through=stop_at, keep_going=lambda day: day < stop_at
    )
    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.namespace)
    catch_up.catch_up(reopened_warehouse, responses, now)
    return catch_up.progress_report(
        reopened_warehouse, history_before=read_table(spark, folder, "plays")
    )


def catch_up_from_service(
    spark: SparkSession,
    folder: str,
    service: ServiceClient | None = None,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
    now: datetime = NOW,
) -> DataFrame:
    """Run the full daily job for each missed day and return the written keys with their latest window day.

    For each day, fetches and lands the responses, appends the plays and upserts their artists. If
    ``service`` is omitted, responses recorded in ``folder`` are replayed.
    """
    warehouse = create_scratch_warehouse(spark, folder, "plays", "artists")
    listeners = read_table(spark, folder, "listeners")
    history_service = service or create_recorded_service(
        spark, folder, "history_responses"
    )
    artist_service = service or create_recorded_service(
        spark, folder, "artist_responses"
    )
    catch_up.catch_up_from_service(
        warehouse,
        history_service,
        listeners,
        first_day,
        last_day,
        now,
        artist_source=artist_service,
    )

    day_col = col("listen_date").alias("window_day")
    target_col = lit("plays").alias("target")
    appended_by_key = warehouse.read_own("plays").groupBy(
        target_col, "user_name", "surrogate_key", day_col
    )
    refreshes_by_key = warehouse.read("artist_refreshes").groupBy("surrogate_key")
    upserted_artists = refreshes_by_key.agg(
        F.max("window_day").alias("window_day")
    ).withColumns({"target": lit("artists"), "user_name": lit(""), "n_rows": lit(1)})
    artists_with_tags = upserted_artists.join(
        warehouse.read("artists").select("surrogate_key", "tags"), "surrogate_key"
    )
    return appended_by_key.agg(count("*").alias("n_rows")).unionByName(
        artists_with_tags, allowMissingColumns=True
    )


def refetch_and_load(
    spark: SparkSession,
    folder: str,
    service: ServiceClient | None = None,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
    now: datetime = NOW,
) -> DataFrame:
    """Backfill only the listener-days with gaps and return the final status of every expected listener-day.

    The archive is seeded with each page's latest recorded response, and a new response overwrites only that
    page. If ``service`` is omitted, the ``refetch_responses`` recorded in ``folder`` are replayed.
    """
    warehouse = create_scratch_warehouse(spark, folder, "plays", "artists")
    listeners, recorded_responses = read_tables(
        spark, folder, "listeners", "history_responses"
    )
    raw_archive.overwrite_day_partitions(
        get_latest_pages(recorded_responses), warehouse.history_archive
    )
    expected_days = daily_windows(listeners, last_day, not_before=first_day)
    service = service or create_recorded_service(spark, folder, "refetch_responses")
    responses = backfill_gaps(
        warehouse,
        service,
        expected_days,
        now,
        read_table(spark, folder, "artist_responses"),
    )

    join_keys = ["user_name", "window_day"]
    appended_by_day = warehouse.read_own("plays").groupBy(
        "user_name", col("listen_date").alias("window_day")
    )
    appended_keys_col = coalesce("keys", array()).alias("appended_keys")
    return (
        landing_status(
            expected_days, raw_archive.scan_days(spark, warehouse.history_archive)
        )
        .join(
            responses.groupBy(join_keys).agg(
                F.sum("attempts").cast("int").alias("attempts")
            ),
            join_keys,
            "left",
        )
        .join(
            appended_by_day.agg(
                sort_array(collect_list("surrogate_key")).alias("keys")
            ),
            join_keys,
            "left",
        )
        .fillna({"attempts": 0})
        .select(*join_keys, "attempts", "response_ids", "has_gap", appended_keys_col)
    )


def purge_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Purge closed accounts from copies of five tables and return per-account row counts before and after.

    An account is closed if it is missing from the listeners table. All other rows are unchanged, and the
    table versions that contained the purged rows are deleted.
    """
    warehouse = create_scratch_warehouse(spark, folder)
    listeners = read_table(spark, folder, "listeners")
    with warehouse.writing():
        for table in erasure.ACCOUNT_TABLES:
            maintenance.import_table(warehouse, table, read_table(spark, folder, table))
        counts_before = materialize(
            erasure.count_rows_per_account(warehouse).withColumnRenamed(
                "count", "n_before"
            )
        )
        erasure.erase_closed_accounts(warehouse, listeners)
        counts_after = erasure.count_rows_per_account(warehouse).withColumnRenamed(
            "count", "n_after"
        )
    return (
        counts_before.join(counts_after, ["table_name", "user_name"], "left")
        .join(
            select_with_aliases(listeners, "user_name", closed=lit(False)),
            "user_name",
            "left",
        )
        .fillna({"closed": True, "n_after": 0})
        .select("table_name", "user_name", "closed", "n_before", "n_after")
    )


def bootstrap_play_history(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Create the history table from the staged batch, partitioned by day, and return its contents.

    All staged rows are retained. Rows with a null timestamp go to a separate partition.
    """
    warehouse = create_scratch_warehouse(spark, folder)
    maintenance.bootstrap_history(
        warehouse, read_table(spark, folder, "plays_stage"), now
    )
    return warehouse.read("plays")


def rekey_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute all surrogate keys in the history and return the rows whose key changed.

    Loads deduplicate against stored keys, so a play with a stale key would be appended again.
    """
    return maintenance.rekey_history(create_scratch_warehouse(spark, folder, "plays"))


def partition_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the history partitioned by listen date and return it with the partition column.

    This enables partition pruning for loads and reports that filter by date.
    """
    warehouse = create_scratch_warehouse(spark, folder, "plays")
    maintenance.compact_history(warehouse)
    return warehouse.read("plays")
