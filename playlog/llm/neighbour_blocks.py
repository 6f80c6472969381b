"""Task-level functions for `nn_descent`, each operating on a bounded block of vectors."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from playlog.llm.arrays import (
    to_list_array,
    flatten_list_array,
    label_connected_components,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    run_offsets,
)
from playlog.llm.tasks import Batches
from playlog.llm.vectors import paired_cosines, to_unit_vectors

CANDIDATES_SCHEMA = "node bigint, candidates array<bigint>"
NEIGHBOURS_SCHEMA = (
    "node bigint, neighbours array<struct<cosine: double, other: bigint>>"
)
SCAN_RESULT_SCHEMA = "node bigint, is_visitor boolean, n_links bigint, root bigint"
CENTRES_SCHEMA = "mass bigint, space bigint, n_blocks bigint, vector array<double>"
NEARBY_NODES_SCHEMA = "mass bigint, node bigint, is_inner boolean"
# Tolerance in radians, well above the floating-point rounding error of an angle.
ANGLE_MARGIN = 1e-6


def add_paths(batches: Batches, n_trees: int, seed: list[int]) -> Batches:
    """Add ``paths``: one integer per tree, whose bits encode the vector's side of 64 random hyperplanes."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            unit_vectors, rng = to_unit_vectors(rows["vector"]), np.random.default_rng(
                seed
            )
            sign_bits = [
                np.packbits(unit_vectors @ rng.normal(size=(dimension, 64)) > 0, 1)
                for _ in range(n_trees)
            ]
            paths = np.hstack(sign_bits).view(np.int64).ravel()
            yield rows.append_column(
                "paths", to_list_array(paths, np.arange(len(rows) + 1) * n_trees)
            )


def leaf_candidates(
    batches: Batches, leaf_size: int, k: int, threshold: float
) -> Batches:
    """Split path-sorted vectors into leaves and yield each vector's in-leaf top k plus all meeting the threshold."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        trees = batch["tree"].to_numpy()
        candidates, counts = [], []
        for start, end in pairwise(
            run_offsets(trees, positions_in_runs(trees) // leaf_size).tolist()
        ):
            unit_vectors = to_unit_vectors(batch["vector"][start:end])
            cosines = unit_vectors @ unit_vectors.T
            # Each vector is its own nearest neighbour, so offset by one to get the k-th other vector.
            kth_cosine = np.sort(cosines, axis=1)[
                :, max(len(unit_vectors) - k - 1, 0), None
            ]
            is_candidate = cosines >= np.minimum(kth_cosine, threshold)
            candidates.append(nodes[start:end][np.nonzero(is_candidate)[1]])
            counts.append(is_candidate.sum(axis=1))
        candidate_lists = to_list_array(
            np.concatenate(candidates), lengths_to_offsets(np.concatenate(counts))
        )
        yield pa.record_batch({"node": nodes, "candidates": candidate_lists})


def score_candidates(
    block: pa.RecordBatch, query_batches: Batches, k: int, threshold: float
) -> Batches:
    """Score each query's candidates in the block, keeping all that meet the threshold and the top k of the rest."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    unit_vectors = to_unit_vectors(block["vector"])
    for batch in query_batches:
        candidates, offsets = flatten_list_array(batch["candidates"])
        query_indices = parent_indices(np.diff(offsets))
        cosines = paired_cosines(
            to_unit_vectors(batch["vector"]),
            unit_vectors,
            query_indices,
            np.searchsorted(nodes, candidates),
        )
        order = np.lexsort((candidates, -cosines, query_indices))
        meets_threshold = cosines[order] >= threshold
        order = order[
            meets_threshold | (positions_in_runs(query_indices, meets_threshold) < k)
        ]
        entries = pa.StructArray.from_arrays(
            [cosines[order], candidates[order]], ["cosine", "other"]
        )
        neighbours = to_list_array(
            entries,
            lengths_to_offsets(np.bincount(query_indices[order], minlength=len(batch))),
        )
        yield pa.record_batch({"node": batch["node"], "neighbours": neighbours})


def scan_block(
    block: pa.RecordBatch, query_batches: Batches, threshold: float
) -> Batches:
    """Compare query nodes with the whole block, yielding weighted degrees and component roots instead of pairs.

    Each matched query node gets the total weight of its edges into the block, and each matched block node that
    of its edges to the queries. Each also gets a ``root``, the node representing its component under these edges.
    """
    nodes = block["node"].to_numpy()
    unit_vectors = to_unit_vectors(block["vector"])
    for batch in query_batches:
        query_nodes = batch["node"].to_numpy()
        is_edge = (to_unit_vectors(batch["vector"]) @ unit_vectors.T >= threshold) & (
            query_nodes[:, None] != nodes
        )
        left, right = np.nonzero(is_edge)
        right += len(batch)
        all_nodes = np.append(query_nodes, nodes)
        weights = np.append(batch["weight"].to_numpy(), block["weight"].to_numpy())
        degrees = np.zeros(len(all_nodes), np.int64)
        np.add.at(degrees, left, weights[right])
        np.add.at(degrees, right, weights[left])
        columns = {
            "node": all_nodes,
            "is_visitor": np.arange(len(all_nodes)) < len(batch),
            "n_links": degrees,
            "root": all_nodes[label_connected_components(len(all_nodes), left, right)],
        }
        yield pa.record_batch(columns).filter(degrees > 0)


def centre_of(members: pa.RecordBatch) -> pa.RecordBatch:
    """Return the centroid of the unit vectors of the given members of one dense cluster (``mass``)."""
    centroid = to_unit_vectors(members["vector"]).mean(axis=0)
    return (
        members[:1]
        .select(["mass", "space", "n_blocks"])
        .append_column("vector", pa.array([centroid]))
    )


def near_centres(
    block: pa.RecordBatch, centroid_batches: Batches, threshold: float
) -> Batches:
    """For each centroid, yield the block's inner nodes and all nodes that could share an edge with an inner node.

    ``is_inner`` marks nodes within half the threshold angle of the centroid, so any two inner nodes share an edge.
    """
    unit_vectors = to_unit_vectors(block["vector"])
    threshold_angle = np.arccos(threshold)
    for batch in centroid_batches:
        angles = np.arccos(
            np.clip(to_unit_vectors(batch["vector"]) @ unit_vectors.T, -1, 1)
        )
        centroid_idx, node_idx = np.nonzero(
            angles <= 1.5 * threshold_angle + ANGLE_MARGIN
        )
        is_inner = angles[centroid_idx, node_idx] <= threshold_angle / 2 - ANGLE_MARGIN
        columns = {
            "mass": batch["mass"].take(centroid_idx),
            "node": block["node"].take(node_idx),
            "is_inner": is_inner,
        }
        yield pa.record_batch(columns)
