"""Queries that create, load and validate the artist table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import artists
from playlog.operators.plays import distinct_artist_names, filter_load_day
from playlog.plans import load_artists, maintenance
from playlog.queries.rehearsal import AS_OF, NOW, create_scratch_warehouse
from playlog.sources.tables import read_table, read_tables
from playlog.warehouse import Warehouse


def _table_with_actions(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    actions = changes.select("surrogate_key", "action")
    return (
        warehouse.read("artists")
        .join(actions, "surrogate_key", "left")
        .fillna("kept", "action")
    )


def refresh_daily_artists(
    spark: SparkSession, folder: str, as_of: date = AS_OF, now: datetime = NOW
) -> DataFrame:
    """Upsert the artists played two days before ``as_of``, and return the table with each row's ``action``.

    This is the day the daily job has just loaded. The action is ``inserted``, ``updated`` or ``kept``.
    """
    warehouse = create_scratch_warehouse(spark, folder, "artists")
    history, lookups = read_tables(spark, folder, "plays", "artist_responses")
    return _table_with_actions(
        warehouse, load_artists.refresh_day(warehouse, history, lookups, as_of, now)
    )


def backfill_all_artists(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Insert every played artist missing from the table, and return the inserted rows.

    This fills the gaps left by the daily refresh without modifying existing artists.
    """
    warehouse = create_scratch_warehouse(spark, folder, "artists")
    history, lookups = read_tables(spark, folder, "plays", "artist_responses")
    load_artists.backfill(warehouse, history, lookups, now)
    return warehouse.read_own("artists")


def stage_artists(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Overwrite the staging table with the latest match for every played artist name, and return it."""
    warehouse = create_scratch_warehouse(spark, folder, "artists_stage")
    history, lookups = read_tables(spark, folder, "plays", "artist_responses")
    load_artists.stage_lookups(warehouse, history, lookups, now)
    return warehouse.read("artists_stage")


def upsert_artists(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Upsert the staged batch into the artist table, and return the table with each row's ``action``.

    If an artist has several staged versions, the most recently published is used. It overwrites the existing
    row even if that row is newer.
    """
    warehouse = create_scratch_warehouse(spark, folder, "artists", "artists_stage")
    return _table_with_actions(warehouse, load_artists.upsert_staged(warehouse, now))


def append_new_artists(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Insert the staged batch's new artists without modifying existing ones, and return the table."""
    warehouse = create_scratch_warehouse(spark, folder, "artists", "artists_stage")
    load_artists.insert_staged(warehouse, now)
    return warehouse.read("artists")


def bootstrap_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Create the artist table from the staged batch, deduplicated by key, and return it."""
    warehouse = create_scratch_warehouse(spark, folder)
    maintenance.bootstrap_artists(warehouse, read_table(spark, folder, "artists_stage"))
    return warehouse.read("artists")


def artists_in_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing artists whose URL appears in the staged batch.

    Matching on URL instead of key also finds rows stored under an artist's previous names.
    """
    return artists.filter_by_staged_url(
        *read_tables(spark, folder, "artists", "artists_stage")
    )


def duplicate_artist_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys in the staged batch.

    A key with more than one version is a conflict that the upsert must resolve.
    """
    return artists.find_duplicate_keys(
        artists.with_surrogate_key(read_table(spark, folder, "artists_stage"))
    )


def distinct_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct artist names in the history, which a backfill looks up."""
    return distinct_artist_names(read_table(spark, folder, "plays"))


def distinct_artists_on_day(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the distinct artist names played two days before ``as_of``, which the daily refresh looks up."""
    return distinct_artist_names(
        filter_load_day(read_table(spark, folder, "plays"), as_of)
    )
