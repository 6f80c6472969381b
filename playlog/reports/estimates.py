"""Approximate metrics from bounded-size sketches, for cases where exact results need a large shuffle."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    to_json,
    xxhash64,
)

from playlog.functions.times import month_start
from playlog.operators.plays import (
    filter_dated,
    listen_date,
    filter_has_artist,
    filter_has_track,
)
from playlog.sources.service import PAGE_SIZE

# 2^14 registers give a standard error below 1% in at most 16 KB.
AUDIENCE_HLL_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
QUANTILE_ACCURACY = 20_000

# A frequent-items sketch with n counters has an error below 3.5 / n of the total play count.
CANDIDATES_PER_HEAVY_HITTER = 20
MERGE_GROUPS = 256


def build_audience_sketches(plays: DataFrame) -> DataFrame:
    """Return the exact play count and a HyperLogLog sketch of ``listeners`` per artist and month."""
    return (
        filter_has_artist(filter_dated(plays))
        .groupBy("artist_name", month_start(col("dt_listen")).alias("month_start"))
        .agg(
            count("*").alias("n_plays"),
            hll_sketch_agg(xxhash64("user_name"), AUDIENCE_HLL_PRECISION).alias(
                "listeners"
            ),
        )
    )


def merge_audience_sketches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of audience sketches and their play counts by artist and month."""
    grouped = left.unionByName(right).groupBy("artist_name", "month_start")
    return grouped.agg(
        F.sum("n_plays").alias("n_plays"), hll_union_agg("listeners").alias("listeners")
    )


def artist_audience(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's monthly and cumulative distinct listeners."""
    cumulative_sketch = hll_union_agg("listeners").over(
        Window.partitionBy("artist_name").orderBy("month_start")
    )
    return sketches.select(
        "artist_name",
        "month_start",
        "n_plays",
        hll_sketch_estimate("listeners").alias("listeners_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("listeners_to_date"),
    )


def daily_play_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of plays per listener-day, and count the listener-days exceeding one page."""
    daily_counts = filter_dated(plays).groupBy("user_name", listen_date()).count()
    monthly_stats = daily_counts.groupBy(
        month_start(col("listen_date")).alias("month_start")
    ).agg(
        count("*").alias("n_days"),
        count_if(col("count") > PAGE_SIZE).alias("n_over_page"),
        percentile_approx("count", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "values"
        ),
    )
    quantile_entries = explode(map_from_arrays(lit(list(QUANTILES)), "values"))
    return monthly_stats.select(
        "*", quantile_entries.alias("quantile_name", "plays_per_day")
    ).select("month_start", "quantile_name", "n_days", "n_over_page", "plays_per_day")


def find_heavy_hitter_tracks(
    plays: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find tracks with at least ``1 / share_denominator`` of all plays, without grouping by track.

    Counts are never underestimated, so there are no false negatives, and any overestimate is below a fifth
    of the threshold. Per-partition sketches are merged in two stages.
    """
    max_items_tracked = share_denominator * CANDIDATES_PER_HEAVY_HITTER
    merge_group = pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group")
    partial_sketch = expr(f"approx_top_k_accumulate(track, {max_items_tracked})").alias(
        "tracks"
    )
    merged_sketch = expr(f"approx_top_k_combine(tracks, {max_items_tracked})").alias(
        "tracks"
    )
    summary = (
        filter_has_track(plays)
        .select(merge_group, to_json(array("artist_name", "song_name")).alias("track"))
        .groupBy("merge_group")
        .agg(partial_sketch, count("*").alias("n_plays"))
        # Without a grouping key, a task with no rows would emit an empty sketch, which Spark cannot serialize.
        .groupBy(lit("all"))
        .agg(merged_sketch, F.sum("n_plays").alias("total_plays"))
    )
    # Every reported track has a true count above four fifths of the threshold, which bounds the result size.
    max_results = math.ceil(share_denominator * 5 / 4)
    track_key = from_json("item", "array<string>")
    return (
        summary.selectExpr(
            "*",
            f"inline(approx_top_k_estimate(tracks, {max_results})) AS (item, est_plays)",
        )
        .filter(col("est_plays") * share_denominator >= col("total_plays"))
        .select(
            track_key[0].alias("artist_name"),
            track_key[1].alias("song_name"),
            "est_plays",
            "total_plays",
        )
    )
