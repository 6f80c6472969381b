"""Artist graph reports, with edges from shared IDs in the artist table or the service's similar-artist lists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    struct,
)

from playlog.functions.text import main_tag
from playlog.operators import graphs
from playlog.operators.communities import find_communities
from playlog.operators.lookups import get_latest_found
from playlog.operators.ranking import first_per_group
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize


def group_artist_identities(artists: DataFrame) -> DataFrame:
    """Group duplicate artist rows from renames and ID changes into connected components by shared ID or URL.

    Each row is linked only to the smallest key that shares its ID or URL, which is enough to connect them.
    """
    identifiers = artists.unpivot(
        "surrogate_key", ["artist_mbid", "artist_url"], "kind", "value"
    )
    identifiers = identifiers.filter(col("value") != "")
    min_keys = identifiers.groupBy("kind", "value").agg(
        F.min("surrogate_key").alias("dst")
    )
    edges = lookup_join(identifiers, min_keys, ["kind", "value"]).withColumnRenamed(
        "surrogate_key", "src"
    )
    components = graphs.connected_components(edges).withColumnRenamed(
        "node", "surrogate_key"
    )

    group_key = coalesce("component", "surrogate_key").alias("group_key")
    members = artists.join(components, "surrogate_key", "left")
    members = materialize(
        members.select("surrogate_key", "artist_name", "dt_insert", group_key)
    )
    latest = first_per_group(
        members, ["group_key"], [desc_nulls_last("dt_insert"), "surrogate_key"]
    )
    sizes = members.groupBy("group_key").agg(count("*").alias("group_size"))
    groups = sizes.join(
        latest.select("group_key", col("artist_name").alias("current_name")),
        "group_key",
    )
    grouped_artists = lookup_join(members, groups, ["group_key"])
    return grouped_artists.select(
        "surrogate_key", "group_key", "group_size", "current_name"
    )


@dataclass(frozen=True)
class SimilarityGraph:
    """Graph of artist names, with directed edges to similar artists and each looked-up artist's main ``tag``."""

    nodes: DataFrame
    links: DataFrame
    main_tags: DataFrame

    def for_every_node(self, node_attributes: DataFrame) -> DataFrame:
        """Left-join all nodes to ``node_attributes``, and rename ``node`` to ``artist_name``."""
        return self.nodes.join(node_attributes, "node", "left").withColumnRenamed(
            "node", "artist_name"
        )


def build_similarity_graph(responses: DataFrame) -> SimilarityGraph:
    """Build the similarity graph from the latest successful lookup for each requested name."""
    neighbours = array_except("similar_names", array("requested_name", lit("")))
    latest = materialize(
        get_latest_found(responses).select(
            col("requested_name").alias("node"),
            neighbours.alias("others"),
            main_tag(col("tags")).alias("tag"),
        )
    )
    edges = latest.select(col("node").alias("src"), explode("others").alias("dst"))
    nodes = latest.select("node").union(edges.select("dst")).distinct()
    return SimilarityGraph(nodes, edges, latest.select("node", "tag").dropna())


def rank_similar_artists(graph: SimilarityGraph) -> DataFrame:
    """Compute each artist's PageRank centrality in the similarity graph."""
    return graphs.page_rank(graph.nodes, graph.links).withColumnRenamed(
        "node", "artist_name"
    )


def compute_similar_artist_hops(graph: SimilarityGraph, plays: DataFrame) -> DataFrame:
    """Compute each artist's hop count from the most played artist, and its predecessor on a shortest path."""
    play_counts = plays.groupBy(col("artist_name").alias("node")).count()
    source_node = (
        graph.nodes.join(play_counts, "node", "left")
        .orderBy(desc_nulls_last("count"), "node")
        .limit(1)
    )

    def select_min_predecessor(messages: DataFrame) -> DataFrame:
        return messages.groupBy("node").agg(F.min("src").alias("via_name"))

    seeds = source_node.select("node", lit(None).cast("string").alias("via_name"))
    visited = graphs.propagate_from_seeds(seeds, graph.links, select_min_predecessor)
    return graph.for_every_node(
        visited.select("node", col("step").alias("hops"), "via_name")
    )


def propagate_tags(graph: SimilarityGraph) -> DataFrame:
    """Return each artist's main tag, falling back to the most common tag among its nearest tagged neighbours."""

    def select_most_common_tag(messages: DataFrame) -> DataFrame:
        votes = messages.groupBy("node", "tag").count().groupBy("node")
        return votes.agg(F.min(struct(-col("count"), "tag"))["tag"].alias("tag"))

    tagged = graphs.propagate_from_seeds(
        graph.main_tags, graph.links, select_most_common_tag
    )
    return graph.for_every_node(tagged.withColumnRenamed("step", "round_no"))


def detect_artist_communities(graph: SimilarityGraph) -> DataFrame:
    """Detect connected communities (scenes) of artists that mostly list one another as similar."""
    scene_name = coalesce("community", "artist_name").alias("scene_name")
    members = graph.for_every_node(find_communities(graph.links))
    members = materialize(members.select("artist_name", scene_name))
    sizes = members.groupBy("scene_name").agg(count("*").alias("scene_size"))
    return lookup_join(members, sizes, ["scene_name"]).select(
        "artist_name", "scene_name", "scene_size"
    )
