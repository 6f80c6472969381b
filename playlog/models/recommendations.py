"""Recommend unplayed artists based on what similar listeners play."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
)

from playlog.models.clustering import DIMENSIONS, cluster_listeners, l2_normalize
from playlog.operators.plays import filter_before, filter_has_artist
from playlog.operators.ranking import rank_within_groups, top_per_group
from playlog.operators.skew import lookup_join

NUM_TASTE_CLUSTERS = 16
# Smooth each segment's scores with a prior of this many average listeners, which stabilizes small segments.
PRIOR_LISTENERS = 5
RANKS_PER_CHUNK = 10_000


def _rank_artists_by_group(
    user_artists: DataFrame, segments: DataFrame, n_segments: int
) -> DataFrame:
    """Rank all artists for each segment by the estimated share of its listeners who play them."""
    n_listeners = segments.agg(count("*")).scalar()
    by_segment_artist = lookup_join(user_artists, segments, ["user_name"]).groupBy(
        "segment", "artist_name"
    )
    priors = (
        user_artists.groupBy("artist_name")
        .count()
        .withColumn("prior", col("count") / n_listeners)
    )
    # Safe to broadcast: one row per segment.
    segment_sizes = broadcast(segments.groupBy("segment").agg(count("*").alias("size")))
    smoothed_count = coalesce("fans", lit(0)) + PRIOR_LISTENERS * col("prior")
    scores = (
        priors.withColumn("segment", explode(lit(list(range(n_segments)))))
        .join(segment_sizes, "segment")
        .join(
            by_segment_artist.agg(count("*").alias("fans")),
            ["segment", "artist_name"],
            "left",
        )
        .select(
            "segment",
            "artist_name",
            (smoothed_count / (col("size") + PRIOR_LISTENERS)).alias("score"),
        )
    )
    return rank_within_groups(scores, ["segment"], [desc("score"), "artist_name"])


def _candidate_ranks(user_artists: DataFrame, segments: DataFrame, n: int) -> DataFrame:
    """Generate ranks 1 to ``h + n`` for a listener who has played ``h`` artists, repartitioned in chunks."""
    depths = (
        user_artists.groupBy("user_name")
        .agg((count("*") + n).alias("depth"))
        .join(segments, "user_name")
    )
    chunks = depths.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(RANKS_PER_CHUNK)))
    )
    ranks = sequence("start", least(col("start") + RANKS_PER_CHUNK - 1, "depth"))
    repartitioned = chunks.repartition("user_name", "start")
    return repartitioned.select("user_name", "segment", explode(ranks).alias("place"))


def recommend_artists(
    plays: DataFrame,
    cutoff: date,
    n: int = 10,
    n_segments: int = NUM_TASTE_CLUSTERS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each listener's top ``n`` artists among those they had not played before ``cutoff``.

    Listeners are clustered by play counts, and all artists are ranked per segment. A listener's best unplayed
    artists fall within a prefix of that ranking, so the result is exact without scoring every artist for
    every listener. For clustering, artists are hashed into ``dimensions`` buckets.
    """
    grouped = filter_has_artist(filter_before(plays, cutoff)).groupBy(
        "user_name", col("artist_name").alias("feature")
    )
    vectors = l2_normalize(grouped.agg(log1p(count("*")).alias("weight")))
    segments = cluster_listeners(vectors, n_segments, dimensions)
    user_artists = vectors.select("user_name", col("feature").alias("artist_name"))

    rankings = _rank_artists_by_group(user_artists, segments, n_segments)
    candidates = lookup_join(
        _candidate_ranks(user_artists, segments, n), rankings, ["segment", "place"]
    )
    unplayed = candidates.withColumnRenamed("place", "chart_place").join(
        user_artists, user_artists.columns, "left_anti"
    )
    recommendations = top_per_group(unplayed, ["user_name"], ["chart_place"], n)
    return recommendations.select("user_name", "place", "artist_name", "score")
