"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous node updates.

Edges have ``src``, ``dst`` and ``weight``, and are listed in both directions. Nodes have their ``degree``
and their current ``community``.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from playlog.operators.columns import select_with_aliases
from playlog.operators.graphs import symmetrize_edges, connected_components
from playlog.operators.sizing import only_trivial_broadcasts
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

SWEEPS_PER_LEVEL = 3
MIN_GAIN_PER_LEVEL = 0.02


def _with_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``src_community`` and ``dst_community`` to each edge."""
    sources = select_with_aliases(nodes, src="node", src_community="community")
    targets = select_with_aliases(nodes, dst="node", dst_community="community")
    return lookup_join(
        lookup_join(edges, sources, ["src"]), targets, ["dst"], keys_from=edges
    )


def _candidate_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's own and neighbouring communities as ``option``, with its edge ``weight`` to each.

    ``volume`` is the sum of the node degrees in the candidate community.
    """
    memberships = select_with_aliases(nodes, dst="node", option="community")
    neighbours = lookup_join(
        edges.filter(col("src") != col("dst")), memberships, ["dst"]
    )
    candidates = select_with_aliases(
        neighbours, "option", "weight", node="src"
    ).unionByName(select_with_aliases(memberships, "option", weight=lit(0), node="dst"))
    volumes = nodes.groupBy(col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    return (
        lookup_join(candidates, volumes, ["option"], keys_from=memberships)
        .groupBy("node", "option", "volume")
        .agg(F.sum("weight").alias("weight"))
    )


def _run_local_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Move each node to the neighbouring community with the largest positive modularity gain, if any.

    To prevent two nodes from simply swapping communities, communities are ordered by hash, and moves are
    only allowed to a lower hash on even sweeps and to a higher hash on odd sweeps.
    """
    is_current = col("option") == col("community")
    has_lower_hash = xxhash64(lit(sweep // 2), "option") < xxhash64(
        lit(sweep // 2), "community"
    )
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - col("degree") * (volume_without_node / total_weight)
    return (
        lookup_join(
            _candidate_communities(edges, nodes),
            nodes,
            ["node"],
            keys_from=select_with_aliases(edges, node="src"),
        )
        .filter(is_current | (has_lower_hash == (sweep % 2 == 0)))
        .groupBy("node", "degree")
        .agg(F.max(struct(gain, is_current, "option"))["option"].alias("community"))
    )


def _init_singleton_communities(
    edges: DataFrame, total_weight: int
) -> tuple[DataFrame, float]:
    """Assign each node to its own community, and return the nodes and the resulting modularity."""
    self_loop_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
    nodes = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree"), F.sum(self_loop_weight).alias("inner")
    )
    # Decimal sums are order-independent, so the same input always converges at the same level.
    term = (col("inner") / total_weight - (col("degree") / total_weight) ** 2).cast(
        "decimal(28, 24)"
    )
    nodes, modularity = materialize_with_total(
        nodes.withColumn("community", col("node")), term
    )
    return nodes, float(modularity)


def _contract_graph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collapse each community into a single node, summing the edge weights."""
    contracted = select_with_aliases(
        _with_communities(edges, nodes),
        "weight",
        src="src_community",
        dst="dst_community",
    )
    return contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _update_memberships(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each original node to the community of the contracted node that represents it."""
    moves = select_with_aliases(nodes, community="node", moved_to="community")
    return select_with_aliases(
        lookup_join(memberships, moves, ["community"]), "node", community="moved_to"
    )


def _split_disconnected(edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Split communities into connected components, since synchronous moves can disconnect them."""
    labelled_edges = _with_communities(
        edges.filter(col("src") < col("dst")), memberships
    )
    return connected_components(
        labelled_edges.filter(col("src_community") == col("dst_community"))
    )


def find_communities(input_edges: DataFrame) -> DataFrame:
    """Return the ``community`` of each ``node``, labelled by its smallest node, which itself has no row.

    Edges are deduplicated per node pair. Each community is connected, and the result is deterministic.
    Each level runs its sweeps and contracts the graph, until the modularity gain is below the minimum.
    """
    graph, total_weight = materialize_with_total(symmetrize_edges(input_edges))
    edges = graph.withColumn("weight", lit(1).cast("bigint"))
    sweeps = count()
    nodes, modularity = _init_singleton_communities(edges, total_weight)
    memberships = nodes.select("node", "community")
    gain = 1.0
    with only_trivial_broadcasts(input_edges.sparkSession):
        while total_weight and gain >= MIN_GAIN_PER_LEVEL:
            for _ in range(SWEEPS_PER_LEVEL):
                nodes = materialize(
                    _run_local_moves(edges, nodes, total_weight, next(sweeps))
                )
            memberships, edges = materialize(
                _update_memberships(memberships, nodes)
            ), materialize(_contract_graph(edges, nodes))
            nodes, new_modularity = _init_singleton_communities(edges, total_weight)
            modularity, gain = new_modularity, new_modularity - modularity
        return _split_disconnected(graph, memberships).withColumnRenamed(
            "component", "community"
        )
