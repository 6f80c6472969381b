"""Load artists: look up played artist names, stage the results, and merge them into the artist table."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, rank, when

from playlog.operators import artists, lookups, plays
from playlog.operators.responses import get_latest_per_key
from playlog.operators.skew import lookup_join
from playlog.plans.batches import batch_label, raise_on_rejects
from playlog.plans.extract import extract_artists
from playlog.schemas import ARTIST_COLUMNS, TABLES
from playlog.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_total,
)
from playlog.sources.service import ServiceClient
from playlog.warehouse import Warehouse

log = logging.getLogger(__name__)

# Lookup results come from either the live service or a table of previously fetched responses.
ArtistSource = ServiceClient | DataFrame


class DuplicateKeyError(ValueError):
    """Raised when rows to be written to the artist table have duplicate keys."""


def require_unique_keys(rows: DataFrame) -> None:
    """Raise if two rows have the same ``surrogate_key``."""
    duplicate = rows.groupBy("surrogate_key").count().filter(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{duplicate['count']} artists share the key {duplicate.surrogate_key}"
        )


def _materialize_and_validate_keys(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the rows, checking key uniqueness in the same pass (see `require_unique_keys`)."""
    with_key_counts = rows.withColumn(
        "n_alike", count("*").over(Window.partitionBy("surrogate_key"))
    )
    materialized, metrics = materialize_with_metrics(
        with_key_counts, n_rows=count("*"), n_repeated=count_if(col("n_alike") > 1)
    )
    if metrics["n_repeated"]:
        require_unique_keys(materialized)
    return materialized.drop("n_alike"), metrics["n_rows"]


def publish_artists(warehouse: Warehouse, rows: DataFrame) -> None:
    """Overwrite the artist table after validating that the new rows have unique keys."""
    warehouse.publish("artists", rows, check=require_unique_keys)


def _materialize_parsed_lookups(responses: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the parsed responses and count those with no artist. Only those keep their body."""
    is_rejected = col("outcome") != "found"
    parsed = lookups.parse_lookups(responses).withColumn(
        "body", when(is_rejected, col("body"))
    )
    return materialize_with_total(
        parsed.drop("similar_names", "biography"), is_rejected.cast("int")
    )


def _get_fallback_lookups(responses: DataFrame, misses: DataFrame) -> DataFrame:
    """Return the most recent match for each name whose latest lookup found no artist."""
    candidates = lookup_join(
        responses, misses.select("requested_name"), ["requested_name"], "left_semi"
    )
    return lookups.get_latest_found(candidates)


def find_artists(
    warehouse: Warehouse,
    names: DataFrame,
    source: ArtistSource,
    batch: str,
    strict: bool = False,
) -> DataFrame:
    """Return the most recently found artist for each distinct ``requested_name``, omitting unmatched names.

    For a response table, only each name's latest response is parsed, falling back to earlier ones if it has
    no artist. Latest responses with no artist are quarantined as ``lookups``.
    """
    key_columns = ["requested_name"]
    if isinstance(source, ServiceClient):
        responses = extract_artists(source, names, warehouse.artist_archive)
    else:
        responses = get_latest_per_key(
            lookup_join(source, names, key_columns, "left_semi"), key_columns
        )
    latest, n_misses = _materialize_parsed_lookups(responses)
    misses = lookups.not_found(latest)
    warehouse.quarantine.put("lookups", batch, misses)
    if strict:
        raise_on_rejects(misses, ["failed"])
    found = latest.filter(col("outcome") == "found").select(
        *key_columns, *ARTIST_COLUMNS
    )
    if n_misses and not isinstance(source, ServiceClient):
        return found.union(_get_fallback_lookups(source, misses).select(found.columns))
    return found


def stage_lookups(
    warehouse: Warehouse,
    history: DataFrame,
    source: ArtistSource,
    now: datetime,
    batch: str | None = None,
    strict: bool = False,
) -> None:
    """Look up each distinct artist name in ``history`` and stage its most recent match, if any."""
    found = find_artists(
        warehouse,
        plays.distinct_artist_names(history),
        source,
        batch or batch_label(now),
        strict,
    )
    warehouse.stage("artists_stage", plays.with_insert_timestamp(found, now))


def merge_artists(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Upsert uniquely keyed artists into the table and return the rows written, each with its ``action``."""
    with warehouse.writing():
        existing = warehouse.read("artists")
        changes, n_changes = _materialize_and_validate_keys(
            artists.compute_upsert_changes(incoming, existing)
        )
        if n_changes:
            warehouse.merge("artists", changes)
        log.info("upserted %d artists", n_changes)
        return changes


def insert_new_artists(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Append the uniquely keyed artists that are not yet in the table, and return them."""
    with warehouse.writing():
        new_artists = artists.find_new_artists(incoming, warehouse.read("artists"))
        inserted, n_inserted = _materialize_and_validate_keys(
            new_artists.select(*TABLES["artists"])
        )
        if n_inserted:
            warehouse.append("artists", inserted)
        log.info("inserted %d artists", n_inserted)
        return inserted


def _read_deduplicated_stage(warehouse: Warehouse, now: datetime) -> DataFrame:
    return plays.with_insert_timestamp(
        artists.deduplicate_by_key(warehouse.read("artists_stage").drop("dt_insert")),
        now,
    )


def upsert_staged(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Upsert the staged artists: insert new keys and update the tags and timestamps of existing ones."""
    with warehouse.writing():
        return merge_artists(warehouse, _read_deduplicated_stage(warehouse, now))


def insert_staged(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Append the staged artists with new keys and return them. Existing artists are unchanged."""
    with warehouse.writing():
        return insert_new_artists(warehouse, _read_deduplicated_stage(warehouse, now))


def refresh_day(
    warehouse: Warehouse,
    history: DataFrame,
    source: ArtistSource,
    as_of: date,
    now: datetime,
    strict: bool = False,
) -> DataFrame:
    """Look up and upsert the artists played two days before ``as_of``, and return the rows written."""
    with warehouse.writing():
        stage_lookups(
            warehouse, plays.filter_load_day(history, as_of), source, now, strict=strict
        )
        return upsert_staged(warehouse, now)


def refresh_days_in_order(
    warehouse: Warehouse,
    days: list[date],
    source: ArtistSource,
    now: datetime,
    batch: str,
) -> None:
    """Upsert the artists for several days as if refreshing each day in order, but with one lookup per name.

    When several names resolve to one artist, the most recently played take precedence. That day is recorded
    in ``artist_refreshes``.
    """
    with warehouse.writing():
        history = plays.filter_days(warehouse.read("plays"), days).dropna(
            subset="artist_name"
        )
        by_name = history.groupBy(col("artist_name").alias("requested_name"))
        last_played = materialize(by_name.agg(F.max("listen_date").alias("window_day")))
        found = find_artists(
            warehouse, last_played.select("requested_name"), source, batch
        )
        recency_rank = rank().over(
            Window.partitionBy("surrogate_key").orderBy(desc("window_day"))
        )
        ranked = artists.with_surrogate_key(
            found.join(last_played, "requested_name")
        ).withColumn("recency", recency_rank)
        latest = materialize(ranked.filter(col("recency") == 1))
        warehouse.stage("artists_stage", plays.with_insert_timestamp(latest, now))
        upsert_staged(warehouse, now)
        warehouse.append(
            "artist_refreshes", latest.select("surrogate_key", "window_day").distinct()
        )


def backfill(
    warehouse: Warehouse,
    history: DataFrame,
    source: ArtistSource,
    now: datetime,
    strict: bool = False,
) -> DataFrame:
    """Look up every artist in the history, insert those missing from the table, and return the rows written."""
    with warehouse.writing():
        stage_lookups(warehouse, history, source, now, strict=strict)
        return insert_staged(warehouse, now)
