"""Sandbox environment for the built-in queries: fixed dates, a replay client and a scratch warehouse."""

import uuid
from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from playlog.functions.times import timestamp_literal
from playlog.schemas import TABLES, quote_identifier
from playlog.sources.quarantine import Quarantine
from playlog.sources.scratch import new_scratch_path
from playlog.sources.service import ReplayServiceClient
from playlog.sources.tables import read_table, table_path
from playlog.warehouse import Warehouse, catalog

# The snapshot timestamp and the date range covered by its responses.
NOW = datetime(2024, 4, 2, 12, tzinfo=UTC)
AS_OF = NOW.date()
FIRST_LANDED_DAY = date(2024, 3, 18)
LAST_LANDED_DAY = date(2024, 3, 31)


def _generate_namespace_name() -> str:
    return f"playlog_{uuid.uuid4().hex}"


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    names: Mapping[str, str] | None = None,
) -> Warehouse:
    """Create a scratch warehouse from the given tables in ``data_dir``. It never writes to that directory."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), _generate_namespace_name(), names
    )
    with warehouse.writing():
        for table in tables:
            warehouse.adopt(table, table_path(data_dir, table))
    return warehouse


def register_in_new_namespace(
    spark: SparkSession, data_dir: str, *tables: str, as_found: bool = False
) -> str:
    """Register tables from ``data_dir`` as external tables in a new namespace, and return its name.

    Tables use their declared schema, or the schema of their Parquet files if ``as_found`` is set.
    """
    namespace = _generate_namespace_name()
    catalog.create_namespace(spark, namespace, new_scratch_path(spark, "namespace"))
    for table in tables:
        path, columns = table_path(data_dir, table), TABLES[table]
        if as_found:
            columns = {
                quote_identifier(name): data_type
                for name, data_type in spark.read.parquet(path).dtypes
            }
        catalog.register_external_table(
            spark, catalog.qualify_table_name(namespace, table), columns, path
        )
    return namespace


def create_scratch_quarantine(spark: SparkSession) -> Quarantine:
    """Create an empty quarantine at a new scratch path."""
    return Quarantine(spark, new_scratch_path(spark, "quarantine"))


def create_recorded_service(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_attempts: int = ReplayServiceClient.max_attempts,
) -> ReplayServiceClient:
    """Create a client that replays a response table from ``data_dir``, with no rate limit or API key.

    If the table has no ``fetched_at`` column, it defaults to the snapshot timestamp.
    """
    response_log = read_table(spark, data_dir, table)
    concurrency = spark.sparkContext.defaultParallelism
    if "fetched_at" not in response_log.columns:
        response_log = response_log.withColumn("fetched_at", timestamp_literal(NOW))
    return ReplayServiceClient(
        log=response_log, max_concurrency=concurrency, max_attempts=max_attempts
    )
