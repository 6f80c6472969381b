"""Graph queries on artist identity and similarity."""

from pyspark.sql import DataFrame, SparkSession

from playlog.reports import artist_graph
from playlog.sources.tables import read_table


def _similarity_graph(spark: SparkSession, folder: str) -> artist_graph.SimilarityGraph:
    return artist_graph.build_similarity_graph(
        read_table(spark, folder, "artist_responses")
    )


def artist_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the rows that refer to the same artist after a rename or ID change.

    Rows are linked by a shared ID or URL, never by name, because different artists can share a name.
    """
    return artist_graph.group_artist_identities(read_table(spark, folder, "artists"))


def similar_artist_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank artists by their centrality in the service's similar-artist graph.

    The score is PageRank after 20 iterations, and the scores sum to 1.
    """
    return artist_graph.rank_similar_artists(_similarity_graph(spark, folder))


def similar_artist_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of hops from the most played artist to each artist in the similarity graph.

    Edges are treated as undirected. Unreachable artists have nulls.
    """
    plays = read_table(spark, folder, "plays")
    return artist_graph.compute_similar_artist_hops(
        _similarity_graph(spark, folder), plays
    )


def spread_tags_to_untagged(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a primary tag for untagged artists by propagating tags from similar artists.

    Tags propagate one hop per iteration, and ``round_no`` is the number of hops. Confidence decreases with
    distance.
    """
    return artist_graph.propagate_tags(_similarity_graph(spark, folder))


def artist_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of artists that mostly list each other as similar.

    Each community is connected and is named after its first artist in code point order.
    """
    return artist_graph.detect_artist_communities(_similarity_graph(spark, folder))
