"""Assign surrogate keys to staged artists and upsert them into the artist table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    struct,
    when,
)

from playlog.functions.keys import artist_key
from playlog.functions.text import normalized_tags
from playlog.operators.plays import filter_has_artist
from playlog.operators.ranking import first_per_group
from playlog.operators.skew import lookup_join
from playlog.schemas import ARTIST_IDENTITY_COLUMNS


def with_surrogate_key(staged: DataFrame) -> DataFrame:
    """Add ``surrogate_key`` as the first column of the staged artists."""
    return staged.select(artist_key().alias("surrogate_key"), "*")


def deduplicate_by_key(staged: DataFrame) -> DataFrame:
    """Add surrogate keys to the staged artists and keep the most recently published row per key.

    Several requested names can resolve to the same artist, so a batch may contain duplicate keys.
    """
    insert_order = [desc("dt_insert")] if "dt_insert" in staged.columns else []
    order = [
        desc_nulls_last("dt_published"),
        "tags",
        *insert_order,
        *ARTIST_IDENTITY_COLUMNS,
    ]
    return first_per_group(with_surrogate_key(staged), ["surrogate_key"], order)


def find_duplicate_keys(artists: DataFrame) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct (tags, publish date) versions."""
    return (
        artists.groupBy("surrogate_key", "tags", "dt_published")
        .count()
        .groupBy("surrogate_key")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
    )


def find_new_artists(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming artists whose surrogate key is not in the artist table."""
    return incoming.join(existing, "surrogate_key", "left_anti")


def filter_by_staged_url(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the existing artists whose URL appears in the staged batch, regardless of name."""
    urls = staged.select("artist_url").distinct()
    return lookup_join(existing, urls, ["artist_url"], "left_semi").select(
        existing.columns
    )


def compute_upsert_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the artist rows to upsert, each labelled with its ``action``. Keys must be unique.

    A matched key is ``updated``: it keeps its name, id and URL and takes the incoming tags and timestamps,
    even if they are older or less complete. An unmatched key is ``inserted``.
    """
    existing_identities = existing.select(
        "surrogate_key", struct(*ARTIST_IDENTITY_COLUMNS).alias("known")
    )
    identity = coalesce("known", struct(*ARTIST_IDENTITY_COLUMNS))
    return incoming.join(existing_identities, "surrogate_key", "left").select(
        "surrogate_key",
        *(identity[column].alias(column) for column in ARTIST_IDENTITY_COLUMNS),
        "tags",
        "dt_published",
        "dt_insert",
        when(col("known").isNull(), "inserted").otherwise("updated").alias("action"),
    )


def tags_by_name(artists: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-empty ``artist_name`` and normalized ``tag`` across all rows."""
    tag = explode(normalized_tags(col("tags"))).alias("tag")
    return filter_has_artist(artists).select("artist_name", tag).distinct()
