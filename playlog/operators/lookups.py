"""Parse artist lookup responses from the API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from playlog.functions.json_text import item_names, parse_document
from playlog.functions.text import coalesce_to_empty, parse_integer
from playlog.functions.times import parse_time
from playlog.operators.columns import with_columns_no_pushdown
from playlog.operators.responses import get_latest_per_key, is_successful
from playlog.operators.sizing import repartition_small_scan
from playlog.schemas import ARTIST_JSON


def parse_lookups(responses: DataFrame) -> DataFrame:
    """Add the ``outcome``, the artist columns, ``similar_names``, ``biography`` and ``audience``.

    The outcome is ``failed`` unless the status is 200, ``found`` for an artist object, ``unknown`` for any
    other JSON object, and ``unreadable`` otherwise. The name comes from the API and may differ from the
    requested name. Missing strings and lists become empty, and missing or invalid timestamps become null.
    """
    document = when(
        is_successful(), parse_document(col("body"), f"struct<artist: {ARTIST_JSON}>")
    )
    artist = col("document")["artist"]
    outcome = (
        when(~is_successful(), "failed")
        .when(artist.isNotNull(), "found")
        .when(col("document").isNotNull(), "unknown")
        .otherwise("unreadable")
    )
    return with_columns_no_pushdown(
        repartition_small_scan(responses, "response_id"), document=document
    ).select(
        *responses.columns,
        outcome.alias("outcome"),
        coalesce_to_empty(artist["name"]).alias("artist_name"),
        coalesce_to_empty(artist["mbid"]).alias("artist_mbid"),
        coalesce_to_empty(artist["url"]).alias("artist_url"),
        item_names(artist["tags"]["tag"]).alias("tags"),
        parse_time(artist["bio"]["published"]).alias("dt_published"),
        item_names(artist["similar"]["artist"]).alias("similar_names"),
        coalesce_to_empty(artist["bio"]["content"]).alias("biography"),
        parse_integer(artist["stats"]["listeners"], "bigint").alias("audience"),
    )


def found(responses: DataFrame) -> DataFrame:
    """Parse the responses and keep those that contain an artist."""
    return parse_lookups(responses.filter(is_successful())).filter(
        col("outcome") == "found"
    )


def get_latest_found(responses: DataFrame) -> DataFrame:
    """Return the latest ``found`` response per requested name. Bodies are parsed and dropped first."""
    return get_latest_per_key(found(responses).drop("body"), ["requested_name"])


def not_found(lookups: DataFrame) -> DataFrame:
    """Return the parsed lookups without an artist, with the outcome as ``reason`` and the body as ``raw``."""
    return lookups.filter(col("outcome") != "found").select(
        "response_id",
        "requested_name",
        "status",
        col("outcome").alias("reason"),
        col("body").alias("raw"),
    )
