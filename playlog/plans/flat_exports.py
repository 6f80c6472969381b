"""Export JSON as flattened CSV files, with one dot-separated column name per field in the data."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_zip,
    col,
    from_json,
    get,
    inline,
    json_array_length,
    lit,
    when,
)

from playlog.functions.json_text import first_image, item_names, member, parse_document
from playlog.functions.text import coalesce_to_empty
from playlog.functions.times import to_local_date, utc_wall_time
from playlog.operators import tracks
from playlog.operators.columns import with_columns_no_pushdown, select_with_aliases
from playlog.operators.flatten import discover_schemas, flatten, flatten_fields
from playlog.operators.responses import (
    get_successful_days,
    get_latest_pages,
    is_successful,
)
from playlog.operators.sizing import repartition_small_scan
from playlog.schemas import PAGE_KEY, to_ddl
from playlog.session import overridden
from playlog.sources.csv_files import clear_stale_partitions, read_csv_cells, write_csv
from playlog.sources.partitions import create_empty_df
from playlog.sources.scratch import materialize_partitioned

# Prefix for source metadata columns, to avoid collisions with the JSON keys.
SOURCE_PREFIX = "origin__"
# A title can look like a JSON array, so each record lists the cells that are actual arrays.
LISTS_COLUMN = SOURCE_PREFIX + "lists"
STRING_ARRAY_TYPE = "array<string>"

# Artist array fields for which the service may return a single object instead of a one-element array.
ARTIST_LIST_PATHS = ("image", "similar.artist", "tags.tag")

# Commonly used scalar artist fields.
PROFILE_PATHS = (
    "name",
    "mbid",
    "url",
    "streamable",
    "ontour",
    "stats.listeners",
    "stats.playcount",
    "stats.userplaycount",
    "bio.links.link.href",
    "bio.published",
    "bio.summary",
    "bio.content",
)


@dataclass(frozen=True)
class FlatExport:
    """Metadata for one export: its path, its source metadata columns, and the days written with each schema.

    Other day partitions under the same path may have different schemas and are not part of this export.
    """

    path: str
    filed_by: str
    origin: Mapping[str, str]
    layouts: Mapping[tuple[str, ...], Sequence[date]]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each record's source metadata, field ``paths``, ``cells``, and array paths (``lists``)."""
        schema = to_ddl(
            {
                **self.origin,
                **dict.fromkeys(("paths", "cells", "lists"), STRING_ARRAY_TYPE),
            }
        )
        layout_dfs = (
            self._read_layout(spark, paths, days)
            for paths, days in self.layouts.items()
        )
        return reduce(DataFrame.unionByName, layout_dfs, create_empty_df(spark, schema))

    def _read_layout(
        self, spark: SparkSession, paths: Sequence[str], days: Sequence[date]
    ) -> DataFrame:
        metadata_columns = [name for name in self.origin if name != self.filed_by]
        partition_column = SOURCE_PREFIX + self.filed_by
        records = read_csv_cells(
            spark,
            self.path,
            len(metadata_columns) + 1 + len(paths),
            partition_column,
            days,
        )
        cells = col("cells")
        return records.select(
            col(partition_column).alias(self.filed_by),
            *(
                coalesce_to_empty(cells[index]).cast(self.origin[name]).alias(name)
                for index, name in enumerate(metadata_columns)
            ),
            from_json(lit(json.dumps(paths)), STRING_ARRAY_TYPE).alias("paths"),
            F.slice(cells, len(metadata_columns) + 2, len(paths)).alias("cells"),
            from_json(cells[len(metadata_columns)], STRING_ARRAY_TYPE).alias("lists"),
        )


def cell_at(path: str) -> Column:
    """Return the text at ``path`` in the records from `FlatExport.read`, or ``''`` if it is missing."""
    return coalesce_to_empty(
        get("cells", array_position("paths", path).cast("int") - 1)
    )


def export_objects(
    objects: DataFrame,
    path: str,
    partition_by: str,
    array_paths: tuple[str, ...] = (),
    covered: DataFrame | None = None,
) -> FlatExport:
    """Write one record per JSON object in ``raw``, partitioned by day, with a schema inferred per day.

    An object at one of the ``array_paths`` is wrapped in a one-element array. Existing partitions for
    ``covered`` days that no longer have any objects are cleared.
    """
    metadata_types = {
        name: data_type for name, data_type in objects.dtypes if name != "raw"
    }
    prefixed = objects.withColumnsRenamed(
        {name: SOURCE_PREFIX + name for name in metadata_types}
    )
    flattened = flatten_fields(prefixed, array_paths)
    partition_column = SOURCE_PREFIX + partition_by
    days_by_schema = discover_schemas(flattened, partition_column)
    if covered is not None:
        clear_stale_partitions(
            flattened.drop("fields"), path, partition_column, covered
        )
    if len(days_by_schema) > 1:
        flattened = materialize_partitioned(flattened, partition_column)
    # JSON keys may differ only by case, which Spark would otherwise treat as duplicate columns.
    with overridden(objects.sparkSession, "spark.sql.caseSensitive", "true"):
        for paths, days in days_by_schema.items():
            write_csv(
                flatten(
                    flattened.filter(col(partition_column).isin(days)),
                    paths,
                    LISTS_COLUMN,
                ),
                path,
                partition_column,
            )
    return FlatExport(path, partition_by, metadata_types, days_by_schema)


def export_tracks(responses: DataFrame, path: str) -> FlatExport:
    """Export each page's latest tracks, including now-playing markers and invalid tracks, partitioned by day."""
    all_tracks = tracks.explode_tracks(tracks.split_pages(get_latest_pages(responses)))
    objects = all_tracks.select(*PAGE_KEY, "track_index", "raw")
    return export_objects(
        objects, path, "window_day", covered=get_successful_days(responses)
    )


def export_artists(responses: DataFrame, path: str) -> FlatExport:
    """Export the artist from every successful response that contains one, partitioned by fetch day."""
    body = col("body")
    is_found = parse_document(body, "struct<artist: struct<name: string>>")[
        "artist"
    ].isNotNull()
    successful = repartition_small_scan(
        responses.filter(is_successful()), "response_id"
    )
    found = with_columns_no_pushdown(
        successful, raw=when(is_found, member(body, "artist"))
    ).dropna(subset="raw")
    fetch_day = to_local_date(utc_wall_time(col("fetched_at"))).alias("fetch_day")
    return export_objects(
        found.select("response_id", fetch_day, "raw"),
        path,
        "fetch_day",
        ARTIST_LIST_PATHS,
    )


def read_cells(spark: SparkSession, export: FlatExport) -> DataFrame:
    """Return one row per non-empty cell, with a scalar's text in ``cell`` or an array's length in ``n_items``."""
    exploded_cells = inline(arrays_zip("paths", "cells")).alias("column_name", "text")
    cells = (
        export.read(spark)
        .select(*export.origin, "lists", exploded_cells)
        .filter(col("text") != "")
    )
    is_array = array_contains("lists", col("column_name"))
    cell = when(~is_array, col("text"))
    n_items = when(is_array, json_array_length("text"))
    return select_with_aliases(
        cells, *export.origin, "column_name", cell=cell, n_items=n_items
    )


def read_artist_profiles(spark: SparkSession, export: FlatExport) -> DataFrame:
    """Read the commonly used fields of an artist export, with tags and similar artists reduced to names."""
    return export.read(spark).select(
        "response_id",
        *(cell_at(path).alias(path.replace(".", "_")) for path in PROFILE_PATHS),
        item_names(cell_at("tags.tag")).alias("tags"),
        item_names(cell_at("similar.artist")).alias("similar_names"),
        coalesce_to_empty(first_image(cell_at("image"))).alias("image_url"),
    )
