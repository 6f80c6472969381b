"""CSV I/O: UTF-8 with a header row, quotes escaped by doubling, and values preserved verbatim."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, get, posexplode, size
from pyspark.sql.types import DateType, StringType, StructField, StructType

from playlog.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    csv_records,
    unquote,
)
from playlog.functions.text import coalesce_to_empty
from playlog.operators.columns import with_columns_no_pushdown
from playlog.schemas import to_ddl
from playlog.sources import files
from playlog.sources.partitions import read_folder, build_partition_overwrite_writer
from playlog.sources.raw_archive import read_documents

# Multiline CSV files are not splittable, so cap their size to keep read tasks balanced.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_col: str) -> None:
    """Write CSV partitioned by the date column ``partition_col``, overwriting only the affected partitions."""
    writer = build_partition_overwrite_writer(df, partition_col).options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, emptyValue="")


def clear_stale_partitions(
    df: DataFrame, path: str, partition_col: str, covered: DataFrame
) -> None:
    """Overwrite each existing date partition that has no rows in ``df`` with a header-only file.

    ``covered`` is a single-column DataFrame of the days for which ``df`` is complete. Other days are untouched.
    """
    if existing_partitions := files.list_names(df.sparkSession, path):
        empty_partitions = {
            f"{partition_col}={day}"
            for (day,) in covered.subtract(df.select(partition_col)).collect()
        }
        for name in empty_partitions & existing_partitions:
            df.drop(partition_col).limit(0).write.options(**_CSV_OPTIONS).csv(
                f"{path}/{name}", mode="overwrite"
            )


def _build_csv_reader(spark: SparkSession, n_columns: int) -> DataFrameReader:
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, maxColumns=n_columns + 1
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    partition_schema: Mapping[str, str],
) -> DataFrame:
    """Read files written by `write_csv` that share a schema, assigning column names by position.

    Values are strings, with ``''`` for empty fields. ``partition_schema`` maps the partition column to its type.
    """
    schema = to_ddl({**dict.fromkeys(columns, "string"), **partition_schema})
    df = read_folder(spark, path, schema, _build_csv_reader(spark, len(columns)))
    return df.select(
        *partition_schema,
        *(coalesce_to_empty(col(name)).alias(name) for name in columns),
    )


def read_csv_cells(
    spark: SparkSession,
    path: str,
    n_columns: int,
    partition_col: str,
    days: Sequence[date],
) -> DataFrame:
    """Read `write_csv` output for ``days`` as the partition date and a ``cells`` array; empty cells are null."""
    schema = StructType(
        [StructField(f"cell_{index}", StringType()) for index in range(n_columns)]
    )
    reader = _build_csv_reader(spark, n_columns).schema(
        StructType([*schema, StructField(partition_col, DateType())])
    )
    df = reader.option("basePath", path).load(
        [f"{path}/{partition_col}={day}" for day in days]
    )
    return df.select(partition_col, array(df.colRegex("`cell_.*`")).alias("cells"))


def scan_csv_files(
    spark: SparkSession, folder: str, user_name: str | None = None
) -> DataFrame:
    """Return one row per CSV file under a folder, with its ``user_name``, ``file_name`` and full ``csv_text``."""
    documents = read_documents(spark, folder, "*.csv", user_name)
    return documents.select(
        "file_id", "user_name", "file_name", col("text").alias("csv_text")
    )


def parse_records_by_header(
    documents: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Parse each ``csv_text`` into one row per record, resolving columns against that document's header.

    ``headers`` maps each output column to its header name. Missing columns and fields default to ``''``.
    Rows retain the document's other columns and add ``record_index`` and the ``raw`` record text.
    """
    parsed_documents = with_columns_no_pushdown(
        documents, records=csv_records(col("csv_text"))
    ).drop("csv_text")
    parsed_documents = with_columns_no_pushdown(
        parsed_documents, header=parse_csv_header(col("records"))
    )
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in headers.values())
    )
    data_records = F.slice("records", 2, size("records"))
    records = with_columns_no_pushdown(parsed_documents, positions=positions).select(
        "*", posexplode(data_records).alias("record_index", "raw")
    )
    output_columns = {
        column: coalesce_to_empty(unquote(get("fields", col("positions")[index])))
        for index, column in enumerate(headers)
    }
    with_fields = with_columns_no_pushdown(records, fields=split_csv_fields(col("raw")))
    return with_fields.withColumns(output_columns).drop(
        "records", "header", "positions", "fields"
    )
