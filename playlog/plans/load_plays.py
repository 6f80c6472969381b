"""Load plays: stage a batch and append its new rows to the history."""

from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, when

from playlog.operators import plays, tracks
from playlog.operators.responses import get_latest_pages, is_successful
from playlog.operators.sizing import repartition_small_scan
from playlog.plans.batches import batch_label, raise_on_rejects
from playlog.schemas import PAGE_KEY, PLAY_PATHS
from playlog.sources.csv_files import parse_records_by_header
from playlog.sources.scratch import materialize, materialize_with_metrics
from playlog.warehouse import Warehouse

STRICT_REASONS = ("failed", "bad_time", "bad_streamable")


def collect_history_rejects(validated: DataFrame, responses: DataFrame) -> DataFrame:
    """Return a load's rejects with their raw content: failed responses, unparseable bodies and invalid tracks."""
    request_columns = ["response_id", *PAGE_KEY, "status"]
    invalid = tracks.filter_rejected(validated).select(
        *request_columns, "track_index", "song_name", "time_text", "reason", "raw"
    )
    failed = responses.filter(~is_successful()).select(
        *request_columns, lit("failed").alias("reason"), col("body").alias("raw")
    )
    return invalid.unionByName(failed, allowMissingColumns=True)


def stage_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    batch: str,
    strict: bool = False,
) -> list[date]:
    """Overwrite the staged plays with those in ``pages``, a subset of ``responses``, and return `staged_days`.

    Bodies are parsed once. Rejects are quarantined as ``history``. In strict mode, a failed status or an
    invalid timestamp or streamable value then aborts the load before any table is modified.
    """
    valid_play_day = when(col("reason").isNull(), col("window_day").cast("string"))
    validated, metrics = materialize_with_metrics(
        tracks.validate_pages(pages), days=collect_set(valid_play_day)
    )
    rejects = collect_history_rejects(validated, responses)
    warehouse.quarantine.put("history", batch, rejects)
    if strict:
        raise_on_rejects(rejects, STRICT_REASONS)
    warehouse.stage("plays_stage", tracks.select_valid_plays(validated))
    return sorted(map(date.fromisoformat, metrics["days"]))


def stage_csv_files(
    warehouse: Warehouse, csv_files: DataFrame, batch: str, strict: bool = False
) -> None:
    """Overwrite the staged plays with records from flattened CSV files, each parsed using its own header.

    Records without a timestamp are now-playing markers and are skipped. Other invalid records are
    quarantined as ``csv_records``.
    """
    records = parse_records_by_header(
        repartition_small_scan(csv_files, "file_id"), PLAY_PATHS
    )
    records = records.filter(col("dt_listen") != "")
    raw_if_rejected = when(col("reason").isNotNull(), col("raw"))
    validated = materialize(
        tracks.cast_play_columns(records).withColumn("raw", raw_if_rejected)
    )
    rejects = tracks.filter_rejected(validated).select(
        "file_id", "user_name", "file_name", "record_index", "reason", "raw"
    )
    warehouse.quarantine.put("csv_records", batch, rejects)
    if strict:
        raise_on_rejects(rejects, STRICT_REASONS)
    warehouse.stage("plays_stage", tracks.select_valid_plays(validated))


def staged_days(warehouse: Warehouse) -> list[date]:
    """Return the distinct listen dates of the staged plays."""
    return plays.collect_distinct_days(
        warehouse.read("plays_stage"), plays.listen_date()
    )


def append_staged(
    warehouse: Warehouse, now: datetime, days: list[date] | None = None
) -> DataFrame:
    """Append the staged plays missing from the history, including in-batch duplicates, and return them.

    Idempotent for rows that have a key. A row with a null column has a null key and is always appended.
    Only the history for the `staged_days` is read; callers that already know them can pass them as ``days``.
    """
    with warehouse.writing():
        history = plays.filter_days(
            warehouse.read("plays"), staged_days(warehouse) if days is None else days
        )
        new_plays = plays.find_new_plays(warehouse.read("plays_stage"), history)
        return warehouse.append("plays", plays.with_insert_timestamp(new_plays, now))


def append_staged_distinct(
    warehouse: Warehouse, now: datetime, days: list[date] | None = None
) -> DataFrame:
    """Like `append_staged`, but deduplicate plays, skip null keys, and include ``n_staged`` in the result."""
    with warehouse.writing():
        history = plays.filter_days(
            warehouse.read("plays"), staged_days(warehouse) if days is None else days
        )
        new_plays = plays.find_new_plays(
            warehouse.read("plays_stage").dropna(), history
        )
        deduplicated = materialize(
            plays.with_insert_timestamp(plays.deduplicate_plays(new_plays), now)
        )
        warehouse.append("plays", deduplicated)
        return deduplicated


def quarantine_null_keys(warehouse: Warehouse, batch: str) -> None:
    """Quarantine the staged null-key rows that `append_staged_distinct` skips, as ``keyless_plays``."""
    staged = warehouse.read("plays_stage")
    has_null = reduce(or_, (col(column).isNull() for column in staged.columns))
    rejects = staged.filter(has_null).withColumn("reason", lit("no_key"))
    warehouse.quarantine.put("keyless_plays", batch, rejects)


def load_batch(
    warehouse: Warehouse, batch: DataFrame, now: datetime, distinct: bool = False
) -> DataFrame:
    """Stage typed plays, then append and return the new ones.

    With ``distinct``, plays are deduplicated and rows with a null key are quarantined, which makes the load
    idempotent.
    """
    with warehouse.writing():
        warehouse.stage("plays_stage", batch)
        if not distinct:
            return append_staged(warehouse, now)
        quarantine_null_keys(warehouse, batch_label(now))
        return append_staged_distinct(warehouse, now)


def load_responses(
    warehouse: Warehouse, responses: DataFrame, now: datetime, strict: bool = False
) -> DataFrame:
    """Load the latest successful response for every page, and return the appended plays."""
    with warehouse.writing():
        days = stage_pages(
            warehouse, get_latest_pages(responses), responses, batch_label(now), strict
        )
        return append_staged(warehouse, now, days)


def load_csv_files(
    warehouse: Warehouse, csv_files: DataFrame, now: datetime, strict: bool = False
) -> DataFrame:
    """Load flattened CSV files as one batch, and return the appended plays."""
    with warehouse.writing():
        stage_csv_files(warehouse, csv_files, batch_label(now), strict)
        return append_staged(warehouse, now)
