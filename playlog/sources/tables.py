"""Readers for input tables stored in one folder, each as a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from playlog.schemas import TABLES, to_ddl

FILES_PER_BATCH = 10_000


def table_path(folder: str, name: str) -> str:
    """Return the path of a table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same folder."""
    return [read_table(spark, folder, name) for name in names]


def stream_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path`` using the named table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return stream_files(spark, table_path(folder, "{" + name + "}"), name)
