"""Graph algorithms implemented as iterative joins. Edges have ``src`` and ``dst``; nodes have ``node``.

Each iteration is materialized to truncate lineage, so query plans stay small and a lost executor forces
at most one step to be recomputed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from playlog.operators.columns import select_with_aliases
from playlog.operators.sizing import fits_broadcast, only_trivial_broadcasts
from playlog.operators.skew import find_hot_keys, lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

MAX_UNION_INPUTS = 64


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions."""
    return edges.select("src", "dst").union(edges.select("dst", "src")).distinct()


@contextmanager
def _cache_partitioned_edges(edges: DataFrame, join_key: str) -> Iterator[DataFrame]:
    """Cache edges partitioned and sorted by ``join_key`` for repeated joins, unless they fit a broadcast.

    The edges are always materialized first, so lost cache partitions are rebuilt from that table.
    """
    edges = materialize(edges)
    if fits_broadcast(edges):
        yield edges
        return
    cached = edges.repartition(join_key).sortWithinPartitions(join_key).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def _with_parent_of(endpoint: str, edges: DataFrame) -> DataFrame:
    """Add the ``parent`` of each edge's ``endpoint``: its smallest neighbour, or null if none is smaller."""
    parents = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("parent")
    )
    return lookup_join(edges.select("high", "low"), parents, [endpoint], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with its parent, if it has one."""
    moved = col("parent").isNotNull()
    return select_with_aliases(
        _with_parent_of("low", edges),
        "high",
        low=coalesce("parent", "low"),
        moved=moved,
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect the smaller neighbours of each node to that node's parent."""
    moved = col("low") != col("parent")
    high = when(moved, col("low")).otherwise(col("high"))
    relinked = select_with_aliases(
        _with_parent_of("high", edges), high=high, low="parent", moved=moved
    )
    return relinked.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``.

    A component is labelled by its smallest node, which itself has no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which halve paths instead of traversing them and never increase the edge count.
    """
    edges = select_with_aliases(
        input_edges, high=greatest("src", "dst"), low=least("src", "dst")
    )
    edges, n_moved = materialize_with_total(
        edges.filter(col("high") != col("low")).distinct()
    )
    with only_trivial_broadcasts(input_edges.sparkSession):
        while n_moved:
            edges, n_large = materialize_with_total(
                _large_star(edges), col("moved").cast("int")
            )
            edges, n_small = materialize_with_total(
                _small_star(edges), col("moved").cast("int")
            )
            n_moved = n_large + n_small
    return select_with_aliases(edges, node="high", component="low")


def propagate_from_seeds(
    seeds: DataFrame, edges: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an undirected breadth-first search from the seeds, recording each node's hop count as ``step``.

    ``aggregate`` receives one message per edge from the frontier to a neighbouring ``node``, with the sender
    in ``src`` and the sender's other columns. It must return one row per node with the columns of ``seeds``.
    """
    edges = materialize(symmetrize_edges(edges).withColumnRenamed("dst", "node"))
    frontier, frontier_size = materialize_with_total(seeds.withColumn("step", lit(0)))
    visited = [frontier]
    previous_frontier = frontier
    step = 0
    hot_keys = find_hot_keys(edges, ["src"])
    while frontier_size:
        step += 1
        messages = lookup_join(
            edges, frontier.withColumnRenamed("node", "src"), ["src"], salts=hot_keys
        )
        # Edges are undirected, so any visited neighbour must be in one of the last two frontiers.
        recently_visited = frontier.union(previous_frontier).select("node")
        new_nodes = (
            aggregate(messages)
            .join(recently_visited, "node", "left_anti")
            .select(*seeds.columns)
        )
        previous_frontier = frontier
        frontier, frontier_size = materialize_with_total(
            new_nodes.withColumn("step", lit(step))
        )
        visited.append(frontier)
        if len(visited) == MAX_UNION_INPUTS:
            visited = [materialize(reduce(DataFrame.union, visited))]
    return reduce(DataFrame.union, visited)


def _degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's in-degree and out-degree."""
    endpoints = nodes.select("node", lit("none").alias("end")).unionByName(
        edges.unpivot([], ["src", "dst"], "end", "node")
    )
    return endpoints.groupBy("node").agg(
        count_if(col("end") == "dst").alias("n_in"),
        count_if(col("end") == "src").alias("n_out"),
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's ``n_in``, ``n_out`` and PageRank ``score``, given distinct directed edges.

    Dangling nodes distribute their score across all nodes. Scores sum to 1, so the dangling and teleport
    mass together equal 1 minus the total inflow, and a single sum per iteration accounts for both.
    """
    degrees, n_nodes = materialize_with_total(_degrees(nodes, edges))
    weight = (damping / col("n_out")).alias("weight")
    outgoing = (
        edges.withColumnRenamed("src", "node")
        .join(degrees, "node")
        .select("node", "dst", weight)
    )

    def with_score(df: DataFrame, inflows: DataFrame, total_inflow: float) -> DataFrame:
        score = coalesce("inflow", lit(0.0)) + (1 - total_inflow) / max(n_nodes, 1)
        return (
            df.join(inflows, "node", "left").withColumn("score", score).drop("inflow")
        )

    inflows, total_inflow = (
        degrees.select("node", lit(0.0).alias("inflow")).limit(0),
        0.0,
    )
    with only_trivial_broadcasts(edges.sparkSession), _cache_partitioned_edges(
        outgoing, "node"
    ) as outgoing:
        for _ in range(iterations):
            edges_by_dst = with_score(outgoing, inflows, total_inflow).groupBy(
                col("dst").alias("node")
            )
            new_inflows = edges_by_dst.agg(
                F.sum(col("score") * col("weight")).alias("inflow")
            )
            inflows, total_inflow = materialize_with_total(new_inflows, col("inflow"))
    return with_score(degrees, inflows, total_inflow)
