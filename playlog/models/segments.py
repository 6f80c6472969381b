"""Cluster listeners into taste segments by the tags of the artists they play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, sqrt

from playlog.models.clustering import DIMENSIONS, cluster_listeners, l2_normalize
from playlog.operators.artists import tags_by_name
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize


def _centroid_distances(vectors: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each unit vector's distance to its segment centroid, using the original, unhashed features."""
    members = materialize(lookup_join(vectors, segments, ["user_name"]))
    # Sizes and squared norms are safe to broadcast: one row per segment.
    segment_sizes = broadcast(segments.groupBy("segment").count())
    sums = (
        members.groupBy("segment", "feature")
        .agg(F.sum("weight").alias("total"))
        .join(segment_sizes, "segment")
    )
    centroids = materialize(
        sums.select("segment", "feature", (col("total") / col("count")).alias("mean"))
    )
    squared_norms = broadcast(
        centroids.groupBy("segment").agg(F.sum(col("mean") ** 2).alias("mean_squared"))
    )
    squared_distance = 1 - 2 * col("product") + col("mean_squared")
    return (
        lookup_join(members, centroids, ["segment", "feature"])
        .groupBy("user_name", "segment")
        .agg(F.sum(col("weight") * col("mean")).alias("product"))
        .join(squared_norms, "segment")
        .select(
            "user_name",
            "segment",
            sqrt(greatest(squared_distance, lit(0.0))).alias("distance"),
        )
    )


def cluster_listeners_by_taste(
    plays: DataFrame,
    artists: DataFrame,
    n_segments: int = 8,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the segment and centroid distance of each listener with at least one tagged play.

    For clustering, tags are hashed into ``dimensions`` buckets; see `cluster_listeners`.
    """
    tags = materialize(tags_by_name(artists))
    play_counts = materialize(plays.groupBy("user_name", "artist_name").count())
    by_user_tag = lookup_join(play_counts, tags, ["artist_name"]).groupBy(
        "user_name", col("tag").alias("feature")
    )
    vectors = l2_normalize(by_user_tag.agg(F.sum("count").alias("weight")))
    tagged_counts = lookup_join(
        play_counts, tags.select("artist_name").distinct(), ["artist_name"], "left_semi"
    )
    totals = tagged_counts.groupBy("user_name").agg(
        F.sum("count").alias("n_tagged_plays")
    )
    return totals.join(
        _centroid_distances(
            vectors, cluster_listeners(vectors, n_segments, dimensions)
        ),
        "user_name",
    )
