"""Reports on artist lookup responses: name resolution, popularity trends and stale artists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, try_subtract

from playlog.functions.times import month_start, utc_wall_time
from playlog.operators import artists, lookups
from playlog.operators.plays import filter_dated
from playlog.operators.responses import get_latest_per_key
from playlog.operators.sessions import play_span_aggregates
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize


def _key_by_requested_name(plays: DataFrame, *columns: str) -> DataFrame:
    plays_with_artist = plays.filter(col("artist_name").isNotNull())
    return plays_with_artist.select(
        col("artist_name").alias("requested_name"), *columns
    )


def resolved_artist_totals(plays: DataFrame, responses: DataFrame) -> DataFrame:
    """Count plays and listeners per canonical artist, across all spellings the service resolves to it.

    Each played name resolves to the artist in its latest matched lookup. Names never matched are excluded.
    """
    latest_matches = artists.with_surrogate_key(lookups.get_latest_found(responses))
    name_mapping = materialize(
        latest_matches.select("requested_name", "surrogate_key", "artist_name")
    )
    play_counts = (
        _key_by_requested_name(plays, "user_name")
        .groupBy("requested_name", "user_name")
        .count()
    )
    return (
        lookup_join(materialize(play_counts), name_mapping, ["requested_name"])
        .groupBy(col("surrogate_key").alias("artist_key"), "artist_name")
        .agg(
            count_distinct("requested_name").alias("n_spellings"),
            F.sum("count").alias("n_plays"),
            count_distinct("user_name").alias("n_listeners"),
        )
    )


def artists_to_refresh(plays: DataFrame, responses: DataFrame) -> DataFrame:
    """Return names played since their last matched lookup, or never matched, with the time range of those plays.

    The daily refresh covers one day, so it misses artists from late-arriving plays and from days when it failed.
    """
    last_match_times = (
        lookups.found(responses)
        .groupBy("requested_name")
        .agg(F.max("fetched_at").alias("last_found"))
    )
    play_times = _key_by_requested_name(filter_dated(plays), "dt_listen")
    last_found = utc_wall_time(col("last_found"))
    return (
        lookup_join(
            play_times, materialize(last_match_times), ["requested_name"], "left"
        )
        .filter(last_found.isNull() | (col("dt_listen") > last_found))
        .groupBy("requested_name", "last_found")
        .agg(*play_span_aggregates())
    )


def artist_popularity_trend(responses: DataFrame) -> DataFrame:
    """Return the latest service-reported listener count per requested name and month, with its growth.

    Growth is the change since the name's previous month with a count, and is null for the first month.
    """
    month = month_start(utc_wall_time(col("fetched_at"))).alias("month_start")
    snapshots = lookups.found(responses).select(
        "requested_name", month, "fetched_at", "response_id", "audience"
    )
    latest = get_latest_per_key(
        snapshots.dropna(subset="audience"), ["requested_name", "month_start"]
    )
    previous_audience = lag("audience").over(
        Window.partitionBy("requested_name").orderBy("month_start")
    )
    growth = try_subtract("audience", previous_audience).alias("growth")
    return latest.select("requested_name", "month_start", "audience", growth)
