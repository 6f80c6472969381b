"""Catalog helpers for table and view DDL, column comments and namespace metadata."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from playlog.schemas import to_ddl, quote_identifier
from playlog.sources import files
from playlog.sources.partitions import NULL_PARTITION, create_empty_df
from playlog.warehouse.layout import COLUMN_COMMENTS, PARTITION_COLUMNS, STORED_COLUMNS


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_table_name(namespace: str, name: str) -> str:
    """Return the quoted, namespace-qualified identifier of a table or view."""
    return f"{quote_identifier(namespace)}.{quote_identifier(name)}"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    location = to_sql_literal(files.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {location}"
    )


def _comment_clause(table: str, column: str) -> str:
    comment = COLUMN_COMMENTS.get(table, {}).get(column)
    return f" COMMENT {to_sql_literal(comment)}" if comment else ""


def create_view(spark: SparkSession, identifier: str, table: str, query: str) -> None:
    """Create or replace a view with a warehouse table's column names and comments."""
    columns = ", ".join(
        column + _comment_clause(table, column) for column in STORED_COLUMNS[table]
    )
    spark.sql(f"CREATE OR REPLACE VIEW {identifier} ({columns}) AS {query}")


def create_table(
    spark: SparkSession, identifier: str, table: str, location: str
) -> None:
    """Create an external Parquet table with a warehouse table's schema, defaults and comments."""

    def build_column_ddl(column: str, data_type: str) -> str:
        default = " DEFAULT current_timestamp()" if column == "dt_insert" else ""
        return f"{column} {data_type}{default}{_comment_clause(table, column)}"

    columns = ", ".join(
        build_column_ddl(*column) for column in STORED_COLUMNS[table].items()
    )
    partition_clause = (
        f"PARTITIONED BY ({PARTITION_COLUMNS[table]})"
        if table in PARTITION_COLUMNS
        else ""
    )
    storage_clause = (
        f"USING parquet {partition_clause} LOCATION {to_sql_literal(location)}"
    )
    spark.sql(f"CREATE TABLE {identifier} ({columns}) {storage_clause}")


def set_table_location(
    spark: SparkSession, identifier: str, table: str, folder: str, inside: str
) -> None:
    """Point a table at a folder, creating the table if needed. An existing one must be located under ``inside``."""
    current_location = get_table_location(spark, identifier)
    if current_location is None:
        create_table(spark, identifier, table, folder)
    elif not current_location.startswith(f"{inside}/"):
        raise ValueError(f"{identifier} exists and is not stored in {inside}")
    elif current_location != folder and table in PARTITION_COLUMNS:
        # Recreate the table because each partition has its own location. It is external, so DROP keeps its files.
        spark.sql(f"DROP TABLE {identifier}")
        create_table(spark, identifier, table, folder)
    elif current_location != folder:
        spark.sql(f"ALTER TABLE {identifier} SET LOCATION {to_sql_literal(folder)}")
    refresh_table(spark, identifier, table, folder)


def refresh_table(
    spark: SparkSession, identifier: str, table: str, folder: str
) -> None:
    """Register new partitions and refresh the table's metadata without scanning already registered partitions."""
    if column := PARTITION_COLUMNS.get(table):
        registered = {
            name for (name,) in spark.sql(f"SHOW PARTITIONS {identifier}").collect()
        }
        candidates = (
            name.partition("=") for name in files.list_names(spark, folder) - registered
        )
        if new_values := [value for key, _, value in candidates if key == column]:
            literals = (
                "NULL" if value == NULL_PARTITION else to_sql_literal(value)
                for value in new_values
            )
            partition_specs = " ".join(
                f"PARTITION ({column} = {literal})" for literal in literals
            )
            spark.sql(f"ALTER TABLE {identifier} ADD IF NOT EXISTS {partition_specs}")
    spark.catalog.refreshTable(identifier)


def register_external_table(
    spark: SparkSession, identifier: str, columns: Mapping[str, str], path: str
) -> None:
    """Register existing, unpartitioned Parquet files as an external table without copying them."""
    path = files.qualify_path(spark, path)
    current_location = get_table_location(spark, identifier)
    if current_location is None:
        spark.sql(
            f"CREATE TABLE {identifier} ({to_ddl(columns)}) USING parquet LOCATION {to_sql_literal(path)}"
        )
    elif current_location != path:
        spark.sql(f"ALTER TABLE {identifier} SET LOCATION {to_sql_literal(path)}")


def get_table_location(spark: SparkSession, identifier: str) -> str | None:
    """Return a table's location, ``''`` for a view, or ``None`` if the identifier does not exist."""
    if not spark.catalog.tableExists(identifier):
        return None
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {identifier}").collect()
    return next((row.data_type for row in details if row.col_name == "Location"), "")


def is_table_in_folder(spark: SparkSession, identifier: str, folder: str) -> bool:
    """Return whether the identifier refers to a table located under the folder."""
    return (get_table_location(spark, identifier) or "").startswith(f"{folder}/")


def comment_columns(
    spark: SparkSession, identifier: str, comments: Mapping[str, str]
) -> None:
    """Set a table's column comments. This is a metadata-only operation."""
    for column, text in comments.items():
        spark.sql(
            f"ALTER TABLE {identifier} ALTER COLUMN {quote_identifier(column)} COMMENT {to_sql_literal(text)}"
        )


def build_data_dictionary(
    spark: SparkSession, namespace: str, tables: list[str]
) -> DataFrame:
    """Return the tables' column names, types and comments from the catalog."""

    def describe_table(table: str) -> DataFrame:
        identifier = qualify_table_name(namespace, table)
        return (
            spark.sql(f"DESCRIBE TABLE {identifier}")
            .filter(col("col_name").isin(spark.table(identifier).columns))
            .select(
                lit(table).alias("table_name"),
                col("col_name").alias("column_name"),
                "data_type",
                (coalesce("comment", lit("")) != "").alias("has_comment"),
                col("comment").alias("column_comment"),
            )
        )

    # Deduplicate because DESCRIBE TABLE lists partition columns twice.
    return reduce(DataFrame.unionByName, map(describe_table, tables)).distinct()


def build_table_inventory(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each table and view in a namespace with its row count."""
    count_dfs = (
        spark.table(qualify_table_name(namespace, entry.name)).select(
            lit(entry.name),
            lit("view" if entry.tableType == "VIEW" else "table"),
            count("*"),
        )
        for entry in spark.catalog.listTables(quote_identifier(namespace))
        if not entry.isTemporary
    )
    return reduce(
        DataFrame.union,
        count_dfs,
        create_empty_df(spark, "object_name string, kind string, n_rows bigint"),
    )
