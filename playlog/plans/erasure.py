"""Erase rows belonging to closed accounts from the warehouse tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize
from playlog.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCOUNT_TABLES = (
    "plays",
    "plays_stage",
    "history_responses",
    "export_runs",
    "flat_files",
)


def count_rows_per_account(
    warehouse: Warehouse, tables: Sequence[str] = ACCOUNT_TABLES
) -> DataFrame:
    """Return the row ``count`` for each ``table_name`` and ``user_name``."""
    account_dfs = (
        warehouse.read(table).select(lit(table).alias("table_name"), "user_name")
        for table in tables
    )
    return (
        reduce(DataFrame.union, account_dfs).groupBy("table_name", "user_name").count()
    )


def erase_closed_accounts(
    warehouse: Warehouse, listeners: DataFrame, tables: Sequence[str] = ACCOUNT_TABLES
) -> list[str]:
    """Remove rows for accounts that are not in ``listeners`` by rewriting the affected tables.

    A table is replaced only once its new version is complete, so an interruption loses no data and a rerun
    resumes with the remaining tables. Superseded versions written by this run are then deleted.

    The library never deletes another run's output. Those folders may still contain erased rows and are
    returned for their owner to remove. Adopted files, the raw archive and the quarantine are not modified.
    """
    active_accounts = materialize(listeners.select("user_name").distinct())
    with warehouse.writing():
        closed_accounts = count_rows_per_account(warehouse, tables).join(
            active_accounts, "user_name", "left_anti"
        )
        for (table,) in sorted(
            closed_accounts.select("table_name").distinct().collect()
        ):
            warehouse.publish(
                table,
                lookup_join(
                    warehouse.read(table), active_accounts, ["user_name"], "left_semi"
                ),
            )
        remaining_folders = [
            folder
            for table in tables
            for folder in warehouse.discard_own_superseded(table)
        ]
    for folder in remaining_folders:
        log.warning("%s may still hold rows of closed accounts", folder)
    return remaining_folders
