"""Helpers for reading and writing partitioned datasets."""

import logging
import re
import secrets
from collections.abc import Collection
from datetime import date

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from playlog.sources import files

log = logging.getLogger(__name__)

# Spark's placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark readers ignore files and folders whose names start with an underscore.
_STAGING = "_waiting"
_COMPLETE = "_complete"


def cluster_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance by the partition column to limit small files while splitting skewed partitions across tasks."""
    return df.hint("rebalance", partition_col)


def build_partition_overwrite_writer(
    df: DataFrame, *partition_cols: str
) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions present in ``df``."""
    writer = cluster_by_partition(df, partition_cols[0]).write.partitionBy(
        *partition_cols
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def build_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append writer that commits only its own output.

    A job commits all completed task files under its application attempt ID, which defaults to 0 for every job.
    Without a unique ID, an append would also commit orphaned files from a killed job.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def _move_staged_files(spark: SparkSession, staging_path: str, path: str) -> list[str]:
    """Move staged data files and partitions into ``path`` and return their names."""
    names = sorted(
        name
        for name in files.list_names(spark, staging_path)
        if not name.startswith(("_", "."))
    )
    for name in names:
        if not files.exists(spark, f"{path}/{name}"):
            files.move(spark, f"{staging_path}/{name}", f"{path}/{name}")
        elif "=" in name:
            _move_staged_files(spark, f"{staging_path}/{name}", f"{path}/{name}")
    return names


def append_parquet(
    df: DataFrame, path: str, partition_col: str | None = None
) -> DataFrame:
    """Append ``df`` to a Parquet dataset and return a DataFrame that reads only the new files.

    All files are staged before any are moved into place, so an interrupted append either adds no rows
    or can be completed by `recover_pending_appends`.
    """
    spark = df.sparkSession
    prefix = f"part-{secrets.token_hex(8)}"
    observation = Observation()
    staging_path = f"{path}/{_STAGING}/{prefix}"
    writer = df.observe(observation, count("*").alias("n")).write.option(
        "mapreduce.output.basename", prefix
    )
    writer.parquet(staging_path, partitionBy=partition_col)
    files.create_marker(spark, f"{staging_path}/{_COMPLETE}")
    names = _move_staged_files(spark, staging_path, path)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, staging_path)
    file_system.delete(hadoop_path, True)
    log.info("appended %d rows to %s", observation.get["n"], path)
    reader = spark.read.schema(df.schema).options(
        basePath=path, pathGlobFilter=f"{prefix}-*"
    )
    folders = [f"{path}/{name}" for name in names] if partition_col else [path]
    return (
        reader.parquet(*folders)
        if observation.get["n"]
        else create_empty_df(spark, df.schema.toDDL())
    )


def recover_pending_appends(spark: SparkSession, path: str) -> None:
    """Complete interrupted appends that were fully staged. The caller must be the only writer."""
    for name in sorted(files.list_names(spark, f"{path}/{_STAGING}")):
        if files.exists(spark, f"{path}/{_STAGING}/{name}/{_COMPLETE}"):
            _move_staged_files(spark, f"{path}/{_STAGING}/{name}", path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns).filter(lit(False))


def read_folder(
    spark: SparkSession, path: str, schema: str, reader: DataFrameReader | None = None
) -> DataFrame:
    """Read a folder, as Parquet unless a reader is given. A folder that was never written has no rows."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return (reader or spark.read.format("parquet")).schema(schema).load(path)


def list_partition_days(
    spark: SparkSession, path: str, partition_col: str
) -> set[date]:
    """Return the dates of the partitions under ``path``."""
    matches = (
        re.fullmatch(rf"{partition_col}=([\d-]+)", name)
        for name in files.list_names(spark, path)
    )
    return {date.fromisoformat(match[1]) for match in matches if match}


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_col: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read a date-partitioned Parquet dataset. If ``days`` is given, list and read only those partitions' files."""
    if days is None:
        return read_folder(spark, path, schema)
    partition_paths = [
        f"{path}/{partition_col}={day}"
        for day in sorted(
            list_partition_days(spark, path, partition_col).intersection(days)
        )
    ]
    if not partition_paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)
