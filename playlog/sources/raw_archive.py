"""Archives of raw response bodies, stored verbatim so downstream steps can be rerun without calling the API."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    pmod,
    split,
    substring,
    to_date,
    xxhash64,
)

from playlog.functions.json_text import parse_page_number
from playlog.functions.times import to_local_date, utc_wall_time
from playlog.operators.plays import collect_distinct_days
from playlog.schemas import PAGE_COLUMNS, PAGE_KEY, TABLES, to_ddl
from playlog.sources.partitions import (
    build_append_writer,
    cluster_by_partition,
    read_day_partitions,
    read_folder,
    build_partition_overwrite_writer,
    list_partition_days,
)
from playlog.sources.scratch import materialize

_LOOKUP_COLUMNS = TABLES["artist_responses"]


def overwrite_day_partitions(pages: DataFrame, path: str) -> None:
    """Write history pages partitioned by ``window_day``, overwriting only the affected partitions."""
    build_partition_overwrite_writer(pages.select(*PAGE_COLUMNS), "window_day").parquet(
        path
    )


def upsert_pages(pages: DataFrame, path: str) -> DataFrame:
    """Upsert history pages on ``PAGE_KEY`` and return them as read back from the archive.

    All other pages are preserved, including other users' pages and those whose request failed in this run.
    """
    spark = pages.sparkSession
    existing_days = list_landed_days(spark, path)
    if not existing_days or existing_days.isdisjoint(
        days := collect_distinct_days(pages, col("window_day"))
    ):
        overwrite_day_partitions(pages, path)
        return scan_days(spark, path, list_landed_days(spark, path) - existing_days)
    pages = materialize(pages.select(*PAGE_COLUMNS))
    retained_pages = materialize(
        scan_days(spark, path, days).join(pages, list(PAGE_KEY), "left_anti")
    )
    overwrite_day_partitions(retained_pages.unionByName(pages), path)
    return scan_days(spark, path, days).join(pages, list(PAGE_KEY), "left_semi")


def list_landed_days(spark: SparkSession, path: str) -> set[date]:
    """Return the days that have a partition in the archive."""
    return list_partition_days(spark, path, "window_day")


def scan_days(
    spark: SparkSession, path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read archived pages. If ``days`` is given, list and read only those partitions' files."""
    return read_day_partitions(spark, path, to_ddl(PAGE_COLUMNS), "window_day", days)


def read_documents(
    spark: SparkSession, folder: str, pattern: str, user_name: str | None
) -> DataFrame:
    """Recursively read UTF-8 files matching a glob, returning one row per file with its full ``text``.

    If ``user_name`` is not given, it is taken from the name of each file's parent folder.
    """
    binary_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    path_parts = split("path", "/")
    return binary_files.select(
        xxhash64("path").alias("file_id"),
        (lit(user_name) if user_name else element_at(path_parts, -2)).alias(
            "user_name"
        ),
        element_at(path_parts, -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("text"),
    )


def scan_json_files(
    spark: SparkSession,
    folder: str,
    days: Collection[date] | None = None,
    user_name: str | None = None,
) -> DataFrame:
    """Read ``*yyMMdd.json`` files, each holding one response body, into the archive schema.

    The page number is parsed from the body. Unparseable bodies get a negative number derived from the file ID,
    so they do not overwrite other pages. If ``days`` is given, files for other days are never opened.
    """
    fallback_page = (-1 - pmod("file_id", lit(2**31))).cast("int")
    date_glob = (
        "[0-9]" * 6
        if days is None
        else "{" + ",".join(f"{day:%y%m%d}" for day in days) + "}"
    )
    date_suffix = substring("file_name", -len("yyMMdd.json"), len("yyMMdd"))
    pages = read_documents(spark, folder, f"*{date_glob}.json", user_name).select(
        col("file_id").alias("response_id"),
        "user_name",
        to_date(date_suffix, "yyMMdd").alias("window_day"),
        coalesce(parse_page_number(col("text")), fallback_page).alias("page"),
        col("modified_at").alias("fetched_at"),
        lit(200).alias("status"),
        col("text").alias("body"),
    )
    return pages if days is None else pages.filter(col("window_day").isin(list(days)))


def append_lookups(responses: DataFrame, path: str) -> None:
    """Append artist responses to an archive partitioned by fetch date, retaining earlier lookups as history."""
    fetch_day = to_local_date(utc_wall_time(col("fetched_at"))).alias("fetch_day")
    clustered = cluster_by_partition(
        responses.select(*_LOOKUP_COLUMNS, fetch_day), "fetch_day"
    )
    build_append_writer(clustered).parquet(path, partitionBy="fetch_day")


def scan_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived artist responses."""
    return read_folder(spark, path, to_ddl(_LOOKUP_COLUMNS)).select(*_LOOKUP_COLUMNS)
