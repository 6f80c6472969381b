"""Artist tag reports: play enrichment, change history, monthly share and co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from playlog.functions.text import normalized_tags
from playlog.functions.times import month_start, utc_wall_time
from playlog.operators import lookups
from playlog.operators.artists import tags_by_name
from playlog.operators.as_of import as_of_join
from playlog.operators.columns import with_columns_no_pushdown, select_with_aliases
from playlog.operators.plays import filter_dated, filter_has_artist
from playlog.operators.ranking import first_per_group, rank_within_groups
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

_PLAY_KEY_COLUMNS = ("user_name", "surrogate_key", "artist_name", "dt_listen")


def plays_with_artist_tags(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Enrich each play with the key, URL and tags of one artist matched by name, or nulls if unmatched.

    Names are not unique in the artist table. A row matching the play's MBID is preferred, then the most
    recently inserted. Artists are deduplicated before joining to plays to avoid fan-out.
    """
    named_artists = filter_has_artist(artists)

    def get_latest_artists(
        keys: list[str], candidates: DataFrame, alias: str
    ) -> DataFrame:
        latest = first_per_group(
            candidates, keys, [desc_nulls_last("dt_insert"), "surrogate_key"]
        )
        details = struct(col("surrogate_key").alias("artist_key"), "artist_url", "tags")
        return latest.select(*keys, details.alias(alias))

    name_keys = ["artist_name"]
    name_mbid_keys = ["artist_name", "artist_mbid"]
    latest_by_mbid = get_latest_artists(
        name_mbid_keys, named_artists.filter(col("artist_mbid") != ""), "by_id"
    )
    plays = plays.select(*_PLAY_KEY_COLUMNS, "artist_mbid").fillna("", "artist_mbid")
    artist_mapping = materialize(
        filter_has_artist(plays)
        .select(*name_mbid_keys)
        .distinct()
        .join(latest_by_mbid, name_mbid_keys, "left")
        .join(
            materialize(get_latest_artists(name_keys, named_artists, "by_name")),
            name_keys,
        )
        .select(*name_mbid_keys, coalesce("by_id", "by_name").alias("artist"))
    )
    return lookup_join(plays, artist_mapping, name_mbid_keys, "left").select(
        *_PLAY_KEY_COLUMNS, "artist.*"
    )


def plays_with_tags_as_of(plays: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich each play with the tags from its artist's latest matched lookup at or before the play time."""
    versions = lookups.found(responses).select(
        col("requested_name").alias("artist_name"),
        utc_wall_time(col("fetched_at")).alias("dt_listen"),
        struct("fetched_at", "response_id", "tags").alias("version"),
    )
    joined = as_of_join(
        plays.select(*_PLAY_KEY_COLUMNS), versions, "artist_name", "dt_listen"
    )
    return joined.select(*_PLAY_KEY_COLUMNS, "version.response_id", "version.tags")


def artist_tag_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each requested name's tags, with a validity interval per version.

    Lookups are skewed toward popular names, so responses are ranked across the cluster and adjacent rows
    are matched with a self-join on rank instead of a window partitioned by name.
    """
    name_col, rank = "requested_name", col("place")
    snapshots = materialize(
        lookups.found(responses).select(name_col, "fetched_at", "response_id", "tags")
    )
    ranked = rank_within_groups(snapshots, [name_col], ["fetched_at", "response_id"])
    previous_snapshots = select_with_aliases(ranked, name_col, "tags", place=rank + 1)
    changes = ranked.join(previous_snapshots, [name_col, "place", "tags"], "left_anti")

    # A version covers the responses from its own start up to, but excluding, the next version's start.
    versions = rank_within_groups(
        select_with_aliases(
            changes, name_col, "tags", valid_from="fetched_at", start=rank
        ),
        [name_col],
        ["start"],
    )
    next_versions = select_with_aliases(
        versions, name_col, place=rank - 1, valid_to="valid_from", next_start="start"
    )
    n_responses = coalesce("next_start", col("count") + 1) - col("start")
    return (
        lookup_join(versions, snapshots.groupBy(name_col).count(), [name_col])
        .join(next_versions, [name_col, "place"], "left")
        .withColumns({"version_no": rank.cast("int"), "n_responses": n_responses})
        .select(name_col, "version_no", "tags", "valid_from", "valid_to", "n_responses")
    )


def monthly_tag_share(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Count plays and listeners per tag and month, with the tag's share of all plays in that month."""
    plays_with_month = filter_dated(plays).withColumn(
        "month_start", month_start(col("dt_listen"))
    )
    play_counts = materialize(
        plays_with_month.groupBy("month_start", "artist_name", "user_name").count()
    )
    monthly_totals = play_counts.groupBy("month_start").agg(
        F.sum("count").alias("all_plays")
    )
    tag_counts = (
        lookup_join(play_counts, tags_by_name(artists), ["artist_name"])
        .groupBy("month_start", "tag")
        .agg(
            F.sum("count").alias("n_plays"),
            count_distinct("user_name").alias("n_listeners"),
        )
    )
    play_share = (col("n_plays") / col("all_plays")).alias("play_share")
    # The totals are small enough to broadcast: one row per calendar month.
    return tag_counts.join(broadcast(monthly_totals), "month_start").select(
        *tag_counts.columns, play_share
    )


def tag_cooccurrence(artists: DataFrame, min_shared_artists: int = 2) -> DataFrame:
    """Return tag pairs that share artists, with their lift (the ratio of observed to expected co-occurrence)."""
    tag_lists = with_columns_no_pushdown(
        artists.select("tags"), tags=sort_array(normalized_tags(col("tags")))
    )
    exploded = tag_lists.select("tags", posexplode("tags").alias("place", "tag_a"))
    n_first = count_if(col("place") == 0).alias("first")
    tag_counts = exploded.groupBy("tag_a").agg(count("*").alias("n_a"), n_first)
    tag_counts, n_tagged_artists = materialize_with_total(tag_counts, col("first"))
    remaining_tags = F.slice("tags", col("place") + 2, size("tags"))
    pairs = exploded.select("tag_a", explode(remaining_tags).alias("tag_b")).groupBy(
        "tag_a", "tag_b"
    )
    pairs = materialize(
        pairs.agg(count("*").alias("n_both")).filter(
            col("n_both") >= min_shared_artists
        )
    )
    pair_stats = lookup_join(pairs, tag_counts.drop("first"), ["tag_a"])
    pair_stats = lookup_join(
        pair_stats,
        select_with_aliases(tag_counts, tag_b="tag_a", n_b="n_a"),
        ["tag_b"],
        keys_from=pairs,
    )
    n_both, n_a, n_b = (
        col(column).cast("double") for column in ("n_both", "n_a", "n_b")
    )
    return select_with_aliases(
        pair_stats,
        *pairs.columns,
        "n_a",
        "n_b",
        lift=n_both * n_tagged_artists / (n_a * n_b)
    )
