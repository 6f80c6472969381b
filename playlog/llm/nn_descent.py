"""Near-duplicate detection for embeddings using NN-descent.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011). Identical vectors are collapsed into one weighted node, and each node keeps a list of its
nearest known neighbours. A link is a pair of nodes whose cosine similarity meets the threshold.

1. Initialize the neighbour lists from the leaves of random projection trees.
2. Generate two-hop candidates by joining through a sample of each node's forward and reverse neighbours.
   Repeat around linked nodes until no new links are found. A list that contains only links is saturated,
   and its capacity is doubled.
3. Mark a node as dense if it saturates the maximum capacity. Dense nodes are compared with every block of their
   label and their links are aggregated as counts, so a large cluster of near duplicates is never expanded into
   pairs. Nodes in the core of a large cluster skip the full scan: the triangle inequality guarantees that they
   are all linked, so they are compared only with the cluster's boundary nodes.
4. Audit recall by comparing a sample of nodes with every block, growing the sample until it has enough linked
   nodes. If recall is too low, generate more candidates from new trees and continue the descent.
"""

import math
import warnings
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from playlog.llm import neighbour_blocks
from playlog.llm.corpus import assign_blocks, working_space
from playlog.llm.tasks import map_batches, map_groups, visit_blocks
from playlog.llm.vectors import is_valid_vector, select_vectors_by_id
from playlog.operators.columns import select_with_aliases
from playlog.operators.graphs import symmetrize_edges, connected_components
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

VISITORS_AT_ONCE = 256
# The two halves of the 128-bit hash used to deduplicate identical vectors within a label.
DIGEST = ("digest_high", "digest_low")


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    Neighbour lists start with ``n_neighbours`` entries and grow up to ``max_neighbours``. The recall audit checks
    about ``audit_size`` nodes by brute force, then expands the sample until it contains ``min_audited_linked``
    linked nodes (capped at ``audit_size``) or covers all nodes. ``leaf_size`` and ``block_size`` limit how many
    vectors a task compares or holds in memory at once.
    """

    threshold: float = 0.98
    n_neighbours: int = 8
    max_neighbours: int = 256
    n_trees: int = 8
    leaf_size: int = 128
    block_size: int = 4096
    audit_size: int = 2048
    min_recall: float = 0.99
    max_attempts: int = 5
    seed: int = 0
    min_audited_linked: int = 300


def _block_id() -> Column:
    """Return the block id for a ``space`` and block ``number``, matching `assign_blocks`."""
    return xxhash64("space", "number")


def _generate_tree_candidates(
    nodes: DataFrame, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Generate candidate neighbours from the leaves of random projection trees.

    Sorting by path makes each leaf contiguous, and range partitioning splits even heavily skewed branches.
    """
    vectors = nodes.select("node", "space", "vector")
    add_paths = partial(
        neighbour_blocks.add_paths, n_trees=config.n_trees, seed=[config.seed, attempt]
    )
    with_paths = map_batches(
        vectors,
        add_paths,
        f"{vectors.schema.toNullable().toDDL()}, paths array<bigint>",
    )
    tree_paths = materialize(with_paths).select(
        "*", posexplode("paths").alias("number", "path")
    )
    tree_paths = select_with_aliases(
        tree_paths, "node", "vector", "path", tree=xxhash64("space", "number")
    )
    sort_keys = ("tree", "path", xxhash64("node", "tree"))
    generate_candidates = partial(
        neighbour_blocks.leaf_candidates,
        leaf_size=config.leaf_size,
        k=config.n_neighbours,
        threshold=config.threshold,
    )
    sorted_paths = tree_paths.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_paths, generate_candidates, neighbour_blocks.CANDIDATES_SCHEMA
    )


def _generate_two_hop_candidates(
    graph: DataFrame, config: NNDescentConfig, step: int
) -> DataFrame:
    """Sample each node's forward and reverse neighbours, links first, and return them with their own neighbours."""
    active = graph.filter("n_close > 0") if step else graph
    edges = active.filter(~col("is_dense")).select("node", inline("neighbours"))
    adjacent = edges.unionByName(
        select_with_aliases(edges, "cosine", node="other", other="node")
    )
    sample_order = (
        col("cosine") < config.threshold,
        xxhash64("node", "other", lit(step)),
    )
    ranked = adjacent.withColumn(
        "rank", row_number().over(Window.partitionBy("node").orderBy(*sample_order))
    )
    pivots = ranked.filter(col("rank") <= config.n_neighbours).select("node", "other")
    candidate_lists = select_with_aliases(
        graph, other="node", candidates=array_append("neighbours.other", col("node"))
    )
    return lookup_join(pivots, candidate_lists, ["other"], keys_from=edges).drop(
        "other"
    )


def _refine_graph(
    graph: DataFrame, candidates: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, int]:
    """Score candidates and merge them into the neighbour lists. Return the updated graph and its link count.

    A node's vector is shuffled once per block containing any of its candidates, not once per candidate.
    """
    grouped = candidates.groupBy("node").agg(
        flatten(collect_list("candidates")).alias("candidates")
    )
    new_candidates = array_except(
        "candidates", array_append("neighbours.other", col("node"))
    )
    pending = select_with_aliases(
        grouped.join(graph.filter(~col("is_dense")), "node"),
        "node",
        candidates=new_candidates,
    )
    block_numbers = transform(
        "candidates", lambda candidate: pmod(xxhash64(candidate), "n_blocks")
    )
    queries = pending.join(nodes.drop("block"), "node").withColumn(
        "numbers", block_numbers
    )
    queries = queries.withColumn("number", explode(array_distinct("numbers")))
    block_candidates = F.filter(
        "candidates", lambda _, index: col("numbers")[index] == col("number")
    )
    scored = visit_blocks(
        nodes.select("block", "node", "vector"),
        select_with_aliases(
            queries, "node", "vector", block=_block_id(), candidates=block_candidates
        ),
        partial(
            neighbour_blocks.score_candidates,
            k=config.n_neighbours,
            threshold=config.threshold,
        ),
        neighbour_blocks.NEIGHBOURS_SCHEMA,
        VISITORS_AT_ONCE,
    )

    by_node = graph.select("node", "neighbours").union(scored).groupBy("node")
    merged = by_node.agg(
        sort_array(flatten(collect_list("neighbours")), asc=False).alias("neighbours")
    )
    n_close = size(
        F.filter("neighbours", lambda entry: entry["cosine"] >= config.threshold)
    )
    merged = merged.withColumn("n_close", least(n_close, lit(config.max_neighbours)))
    doublings = greatest(ceil(log2((col("n_close") + 1) / config.n_neighbours)), lit(0))
    capacity = least(
        config.n_neighbours * F.pow(lit(2), doublings), lit(config.max_neighbours)
    )
    neighbours = F.slice("neighbours", 1, capacity.cast("int"))
    is_dense = col("n_close") == config.max_neighbours
    updated_graph = select_with_aliases(
        merged, "node", "n_close", neighbours=neighbours, is_dense=is_dense
    )
    return materialize_with_total(updated_graph, col("n_close"))


def _descend(
    graph: DataFrame, nodes: DataFrame, config: NNDescentConfig, attempt: int
) -> DataFrame:
    graph, n_links = _refine_graph(
        graph, _generate_tree_candidates(nodes, config, attempt), nodes, config
    )
    for step in count():
        prev_n_links = n_links
        graph, n_links = _refine_graph(
            graph, _generate_two_hop_candidates(graph, config, step), nodes, config
        )
        if n_links == prev_n_links:
            return graph


def _replicate_to_blocks(queries: DataFrame, *columns: str) -> DataFrame:
    replicated = queries.withColumn(
        "number", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    return select_with_aliases(replicated, *columns, block=_block_id())


def _scanned(query_nodes: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare the query nodes with every block in their space; see `neighbour_blocks.scan_block`."""
    columns = ("node", "vector", "weight")
    queries = _replicate_to_blocks(query_nodes, *columns)
    scan = partial(neighbour_blocks.scan_block, threshold=threshold)
    block_nodes = nodes.select("block", *columns)
    return materialize(
        visit_blocks(
            block_nodes,
            queries,
            scan,
            neighbour_blocks.SCAN_RESULT_SCHEMA,
            VISITORS_AT_ONCE,
        )
    )


def _partition_dense_clusters(
    dense: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Assign a ``space`` to each dense cluster larger than a block, split into ``in_core`` and boundary nodes.

    The choice of clusters and centres affects only performance, not correctness.
    """
    farthest = explode(F.slice(reverse("neighbours.other"), 1, config.n_neighbours))
    clusters = connected_components(
        select_with_aliases(dense, src="node", dst=farthest)
    ).toDF("node", "mass")
    members = assign_blocks(
        clusters.join(dense, "node", "left_semi"),
        "mass",
        "node",
        lit(1),
        config.block_size,
    )
    members = materialize(members.filter("n_blocks > 1"))
    first_blocks = members.filter(pmod(xxhash64("node"), "n_blocks") == 0).select(
        "node", "mass"
    )
    centres = map_groups(
        nodes.join(first_blocks, "node"),
        "mass",
        neighbour_blocks.centre_of,
        neighbour_blocks.CENTRES_SCHEMA,
    )
    nearby = visit_blocks(
        nodes.select("block", "node", "vector"),
        _replicate_to_blocks(materialize(centres), "mass", "vector"),
        partial(neighbour_blocks.near_centres, threshold=config.threshold),
        neighbour_blocks.NEARBY_NODES_SCHEMA,
        VISITORS_AT_ONCE,
    )
    assigned = nearby.join(
        select_with_aliases(members, "node", own_mass="mass"), "node", "left"
    ).join(nodes, "node")
    in_core = col("is_inner") & col("mass").eqNullSafe(col("own_mass"))
    return materialize(
        select_with_aliases(
            assigned, "node", "vector", "weight", space="mass", in_core=in_core
        )
    )


def _scan_dense_nodes(
    dense: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Compute the equivalent of `_scanned` for dense nodes, skipping comparisons within a cluster core."""
    query_nodes = nodes.join(dense, "node", "left_semi")
    if dense.count() <= config.block_size:
        return _scanned(query_nodes, nodes, config.threshold)
    clustered = _partition_dense_clusters(dense, nodes, config)
    cores = clustered.filter("in_core")
    totals = materialize(
        cores.groupBy("space").agg(
            F.sum("weight").alias("total"), F.min("node").alias("root")
        )
    )
    n_others = col("total") - col("weight")
    core_links = select_with_aliases(
        lookup_join(cores, totals, ["space"]),
        "node",
        "root",
        is_visitor=lit(True),
        n_links=n_others,
    )

    boundaries = materialize(
        assign_blocks(
            clustered.filter(~col("in_core")),
            "space",
            "node",
            lit(1),
            config.block_size,
        )
    )
    block_counts = materialize(boundaries.select("space", "n_blocks").distinct())
    boundary_links = _scanned(
        lookup_join(cores, block_counts, ["space"]), boundaries, config.threshold
    )
    non_core_links = _scanned(
        query_nodes.join(cores, "node", "left_anti"), nodes, config.threshold
    )
    return non_core_links.unionByName(boundary_links).unionByName(core_links)


def _build_links(
    graph: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Build edges from ``node`` to ``root``, each adding ``n_links`` to the node's count of linked vectors."""
    edges = graph.filter(~col("is_dense")).select("node", inline("neighbours"))
    pairs = symmetrize_edges(
        select_with_aliases(
            edges.filter(col("cosine") >= config.threshold), src="node", dst="other"
        )
    )
    weighted = pairs.toDF("node", "root").join(
        select_with_aliases(nodes, root="node", n_links="weight"), "root"
    )
    dense = graph.filter("is_dense")
    if dense.isEmpty():
        return materialize(weighted)
    scanned = _scan_dense_nodes(dense, nodes, config)
    # The scan already counts each link of a dense node, once for each endpoint.
    to_non_dense = weighted.join(
        select_with_aliases(dense, root="node"), "root", "left_anti"
    )
    to_dense = scanned.filter(~col("is_visitor")).drop("is_visitor")
    combined = to_non_dense.unionByName(to_dense).join(
        graph.select("node", "is_dense"), "node"
    )
    non_dense_count = when(col("is_dense"), 0).otherwise(col("n_links"))
    from_dense = scanned.filter("is_visitor").drop("is_visitor")
    return materialize(
        select_with_aliases(
            combined, "node", "root", n_links=non_dense_count
        ).unionByName(from_dense)
    )


def _count_links(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _count_exact_links(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return the exact link count ``n_true`` for each sampled ``node`` with links. No node is scanned twice."""
    n_nodes = nodes.count()
    min_linked = min(config.min_audited_linked, config.audit_size)
    sample_key = pmod(xxhash64("node", lit(config.seed)), lit(max(n_nodes, 1)))
    samples = []
    n_linked = 0
    start = 0
    end = config.audit_size
    while True:
        scanned = _scanned(
            nodes.filter((sample_key >= start) & (sample_key < end)),
            nodes,
            config.threshold,
        )
        sample, n_new_linked = materialize_with_total(
            _count_links(scanned.filter("is_visitor"))
        )
        samples.append(sample)
        n_linked += n_new_linked
        if n_linked >= min_linked or end >= n_nodes:
            return reduce(DataFrame.union, samples).toDF("node", "n_true")
        # Estimate the required sample size from the fraction of linked nodes so far, plus a 25% margin.
        start = end
        end = math.ceil(1.25 * end * min_linked / max(n_linked, 1))


def _build_audited_links(
    nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Run NN-descent until the audit passes or attempts run out. Return the `_build_links` output and its recall.

    Recall is macro-averaged over the audited nodes that have links, so large clusters cannot mask missed
    pairs. It is None if no node has a link.
    """
    ground_truth = _count_exact_links(nodes, config)
    no_neighbours = array().cast("array<struct<cosine: double, other: bigint>>")
    graph = select_with_aliases(
        nodes, "node", neighbours=no_neighbours, is_dense=lit(False)
    )
    for attempt in range(config.max_attempts):
        graph = _descend(graph, nodes, config, attempt)
        links = _build_links(graph, nodes, config)
        compared = ground_truth.join(_count_links(links), "node", "left").fillna(
            {"n_links": 0}
        )
        recall = compared.agg(avg(col("n_links") / col("n_true"))).first()[0]
        if recall is None or recall >= config.min_recall:
            break
    else:
        warnings.warn(
            f"the audit found only {recall:.3f} of the links; use more trees",
            stacklevel=3,
        )
    return links, recall


def cluster_near_duplicate_vectors(
    df: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster vectors by linking pairs with the same label whose cosine similarity meets the threshold.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component),
    ``kept`` (whether it has that id) and the ``audited_recall`` of the whole run. Recall is undefined, and
    therefore null, if no two distinct vectors are linked. Without a label column, any pair can be linked.

    A vector is never linked if its label is null, or if it is null, zero or has null or non-finite components.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and ids are deduplicated.
    """
    with working_space(df.sparkSession) as persist_result:
        vectors = select_vectors_by_id(
            df, id_column, vector_column, label=label_column or lit(0)
        )
        is_valid = is_valid_vector("vector") & col("label").isNotNull()
        digest = {name: xxhash64(lit(name), "label", "vector") for name in DIGEST}
        members = materialize(
            select_with_aliases(vectors.filter(is_valid), "vec_id", **digest)
        )
        deduplicated = members.groupBy(*DIGEST).agg(
            F.min("vec_id").alias("node"), F.count("*").alias("weight")
        )
        spaces = select_with_aliases(
            vectors, "vector", node="vec_id", space=xxhash64("label", size("vector"))
        )
        nodes = materialize(spaces.join(deduplicated, "node"))
        nodes = materialize(
            assign_blocks(nodes, "space", "node", lit(1), config.block_size)
        )

        links, recall = _build_audited_links(nodes, config)
        components = connected_components(
            select_with_aliases(links, src="node", dst="root")
        )
        node_results = select_with_aliases(
            nodes.join(_count_links(links), "node", "left").join(
                components, "node", "left"
            ),
            *DIGEST,
            n_links=coalesce("n_links", lit(0)) + col("weight") - 1,
            component_id=coalesce("component", "node"),
        )
        linked = lookup_join(
            members, materialize(node_results.filter("n_links > 0")), DIGEST
        ).drop(*DIGEST)
        result = (
            vectors.select("vec_id")
            .join(linked, "vec_id", "left")
            .fillna({"n_links": 0})
        )
        result = result.withColumn("component_id", coalesce("component_id", "vec_id"))
        is_canonical = col("vec_id") == col("component_id")
        return persist_result(
            result.withColumns(
                {"kept": is_canonical, "audited_recall": lit(recall).cast("double")}
            )
        )
