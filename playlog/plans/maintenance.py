"""Jobs that bootstrap, import or rewrite an entire table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playlog.operators import artists, plays
from playlog.plans.load_artists import insert_new_artists, publish_artists
from playlog.reports.estimates import build_audience_sketches, merge_audience_sketches
from playlog.schemas import TABLES, to_ddl
from playlog.sources.jdbc import Database
from playlog.sources.scratch import materialize, materialize_with_total
from playlog.warehouse import Warehouse
from playlog.warehouse.layout import build_stored_column_exprs

log = logging.getLogger(__name__)


def import_table(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Import the rows of an existing history, artist or staging table, preserving their keys."""
    if table == "artists":
        publish_artists(warehouse, df)
    else:
        warehouse.publish(table, df.selectExpr(*build_stored_column_exprs(table)))


def bootstrap_history(warehouse: Warehouse, staged: DataFrame, now: datetime) -> None:
    """Create the history from all rows of an initial batch, adding keys and partitioning by listen date."""
    with warehouse.writing():
        warehouse.require_empty("plays")
        warehouse.publish(
            "plays", plays.with_insert_timestamp(plays.with_key_columns(staged), now)
        )


def bootstrap_artists(warehouse: Warehouse, staged: DataFrame) -> None:
    """Create the artist table from an initial batch, deduplicating by key and keeping the staging timestamps."""
    with warehouse.writing():
        warehouse.require_empty("artists")
        publish_artists(warehouse, artists.deduplicate_by_key(staged))


def import_from_database(
    warehouse: Warehouse,
    database: Database,
    user_name: str,
    plays_table: str,
    artists_table: str,
) -> None:
    """Import one listener's history and artists from a database, preserving their keys and timestamps.

    Only missing rows are added, so the import is idempotent and can be run for each listener in turn.
    """

    def read_source_table(
        target_table: str, source_table: str, time_column: str
    ) -> DataFrame:
        columns = {
            name: data_type
            for name, data_type in TABLES[target_table].items()
            if name != "user_name"
        }
        schema = StructType.fromDDL(to_ddl(columns))
        return materialize(
            database.read_by_time(warehouse.spark, source_table, schema, time_column)
        )

    source_plays = read_source_table("plays", plays_table, "dt_listen")
    source_plays = source_plays.withColumns(
        {"user_name": lit(user_name), "listen_date": plays.listen_date()}
    )
    source_artists = read_source_table("artists", artists_table, "dt_insert")
    with warehouse.writing():
        existing_plays = warehouse.read("plays").filter(col("user_name") == user_name)
        warehouse.append(
            "plays",
            materialize(
                source_plays.exceptAll(existing_plays.select(source_plays.columns))
            ),
        )
        insert_new_artists(warehouse, source_artists)


def compact_history(warehouse: Warehouse) -> None:
    """Compact the history into a few large files per day partition.

    Every load adds small files to the partitions it writes to. Adopted external files are not partitioned by
    day, so each load has to scan their key columns until they are compacted.
    """
    with warehouse.writing():
        warehouse.publish("plays", warehouse.read("plays"))


def rekey_history(warehouse: Warehouse) -> DataFrame:
    """Recompute every key in the history, and return the old and new key of each row that changed.

    Loads cannot match a play stored under a stale key and would append a duplicate.
    The history is not rewritten if all keys are up to date.
    """
    with warehouse.writing():
        history = warehouse.read("plays")
        changes, n_changed = materialize_with_total(plays.find_changed_keys(history))
        log.info("%d plays have an outdated key", n_changed)
        if n_changed:
            warehouse.publish("plays", plays.with_key_columns(history))
        return changes


def update_audience_sketches(warehouse: Warehouse, new_plays: DataFrame) -> None:
    """Merge newly appended plays into the stored audience sketches without rescanning the history.

    Pass each load's result exactly once: listeners are deduplicated, but plays would be double-counted.
    """
    with warehouse.writing():
        merged = merge_audience_sketches(
            warehouse.read("artist_audience"), build_audience_sketches(new_plays)
        )
        warehouse.publish("artist_audience", merged)
