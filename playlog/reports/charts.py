"""Track charts and catalog play totals across all listeners."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    grouping_id,
    lit,
    row_number,
)

from playlog.functions.times import week_start
from playlog.operators.columns import select_with_aliases
from playlog.operators.plays import filter_dated, filter_has_track
from playlog.operators.ranking import rank_within_groups
from playlog.operators.sessions import play_span_aggregates, merged_span_aggregates

# Grains of the catalog totals, indexed by the number of rolled-up name columns.
GRAINS = ("song", "album", "artist", "all")


def weekly_track_chart(plays: DataFrame, length: int = 100) -> DataFrame:
    """Return each week's top tracks by listener count, with the previous week's rank even if off the chart."""
    track_keys = ["artist_name", "song_name"]
    weekly_counts = (
        filter_has_track(filter_dated(plays))
        .groupBy(week_start(col("dt_listen")).alias("week_start"), *track_keys)
        .agg(
            count_distinct("user_name").alias("n_listeners"),
            count("*").alias("n_plays"),
        )
    )
    ranked = rank_within_groups(
        weekly_counts,
        ["week_start"],
        [desc("n_listeners"), desc("n_plays"), *track_keys],
    )
    ranked = ranked.withColumn("place", col("place").cast("int"))
    chart = ranked.filter(col("place") <= length)
    previous_week = select_with_aliases(
        ranked,
        *track_keys,
        week_start=date_add("week_start", 7),
        previous_place="place",
    )
    # The chart is small enough to broadcast: it has at most `length` rows per calendar week.
    previous_week = previous_week.join(
        broadcast(chart), ["week_start", *track_keys], "left_semi"
    )
    weeks_on_chart = row_number().over(
        Window.partitionBy(*track_keys).orderBy("week_start")
    )
    return chart.join(previous_week, ["week_start", *track_keys], "left").select(
        "week_start",
        "place",
        *track_keys,
        "n_listeners",
        "n_plays",
        "previous_place",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def catalog_play_totals(plays: DataFrame) -> DataFrame:
    """Roll up play counts, distinct listeners and first and last play by song, album, artist and overall."""
    name_cols = ["artist_name", "album_name", "song_name"]
    per_listener = (
        plays.fillna("", name_cols)
        .groupBy(*name_cols, "user_name")
        .agg(*play_span_aggregates())
    )
    totals = per_listener.rollup(*name_cols).agg(
        lit(list(GRAINS))[bit_count(grouping_id())].alias("grain"),
        count_distinct("user_name").alias("n_listeners"),
        *merged_span_aggregates(),
    )
    metric_cols = ("n_plays", "n_listeners", "first_play", "last_play")
    return totals.fillna("", name_cols).select("grain", *name_cols, *metric_cols)
