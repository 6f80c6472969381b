"""Cluster near-duplicate documents using LSH over DartMinHash signatures and exact similarity checks.

Each document is a multiset of word shingles, weighted by frequency. Two documents are joined by an edge if they
share a signature band and their weighted Jaccard similarity meets the threshold. Buckets are never expanded
into pairs of rows. Instead, documents are assigned to tiles of bounded size, where a task compares all pairs
and emits at most one edge per document:

1. Exact duplicates are collapsed to the one with the smallest id.
2. Each document's leader is the smallest id in any of its buckets. Documents with the same leader are split into
   blocks, and each block plus the leader forms a tile. This resolves large near-duplicate groups in linear time.
3. If a bucket still has documents not known to be connected, their blocks are paired in tiles, so no edge that
   could merge two clusters is missed, regardless of bucket size. A bucket with many such documents (e.g. due to
   shared boilerplate) is first split by prefix filtering on their rarest shingles, which keeps every similar pair.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from playlog.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    label_connected_components,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    run_offsets,
    salt_hashes,
)
from playlog.llm.corpus import (
    assign_blocks,
    disable_broadcast,
    deduplicate_by_id,
    select_texts_by_id,
    select_texts,
    sanitize_text,
    working_space,
)
from playlog.llm.dart_minhash import compute_dart_signatures
from playlog.llm.prefix_filter import build_prefix_buckets
from playlog.llm.tasks import CHUNK_BYTES, Batches, iter_chunks, map_batches, map_groups
from playlog.llm.words import NON_WHITESPACE, split_words
from playlog.operators.columns import select_with_aliases
from playlog.operators.graphs import connected_components
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

# Even the shortest text gets a full signature, which uses about as much memory as this many bytes of text.
SIGNATURE_BYTES = 2048
# A document counts towards the block size as one unit per this many shingles, with a minimum of one.
SHINGLES_PER_SEAT = 512
COLUMNS_AT_ONCE = 4096
# A bucket's block list is split into one row per this many bucket members.
MEMBERS_PER_LIST = 2**16
# If members outside a bucket's largest cluster span more blocks than this, splitting is cheaper than pairing blocks.
CROWDED_BLOCKS = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** n_bands``. With the defaults,
    that is 6 in 100,000 at the threshold. ``block_size`` bounds task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6
    block_size: int = 512


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened shingle hashes, sorted within each text, and their offsets. A short text is one shingle."""
    words = split_words(texts, NON_WHITESPACE)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], shingle_words), 0)
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    counts = np.maximum(words.per_text() - shingle_words + 1, 1)
    hashes = hashes[
        concat_ranges(
            words.offsets[:-1] + shingle_words * np.arange(len(texts)), counts
        )
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    return hashes, offsets


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    n_bands = similarity.n_bands
    band_size = similarity.band_size
    for chunk in iter_chunks(batches, CHUNK_BYTES // 2, SIGNATURE_BYTES):
        hashes, offsets = hash_shingles(chunk["text"], similarity.shingle_words)
        doc_indices = parent_indices(np.diff(offsets))
        runs = run_offsets(doc_indices, hashes)
        starts = runs[:-1]
        signatures = compute_dart_signatures(
            hashes[starts], np.diff(runs), doc_indices[starts], n_bands * band_size
        )
        buckets = signatures.reshape(-1, band_size).sum(axis=1).view(np.int64)
        rows = chunk.select(["doc_id", "digest"]).append_column(
            "n_shingles", pa.array(np.diff(offsets))
        )
        yield rows.append_column(
            "buckets", to_list_array(buckets, np.arange(len(chunk) + 1) * n_bands)
        )


def _build_shingle_sets(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Salt shingles with their occurrence index, so weighted Jaccard on multisets equals plain Jaccard on sets."""
    for chunk in iter_chunks(batches):
        hashes, offsets = hash_shingles(chunk["text"], similarity.shingle_words)
        elements = salt_hashes(
            hashes, positions_in_runs(parent_indices(np.diff(offsets)), hashes)
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "elements": to_binary_array(elements, offsets)}
        )


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using matrix products over shared elements."""
    codes, _ = pd.factorize(elements)
    is_shared = np.bincount(codes) > 1
    cells = np.flatnonzero(is_shared[codes])
    cells = np.sort(
        (np.cumsum(is_shared) - 1)[codes[cells]] * len(sizes)
        + parent_indices(sizes)[cells]
    )
    chunk_ids, cells = np.divmod(cells, COLUMNS_AT_ONCE * len(sizes))
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start, end in pairwise(run_offsets(chunk_ids).tolist()):
        incidence = np.zeros((cells[end - 1] // len(sizes) + 1, len(sizes)), np.float32)
        incidence.ravel()[cells[start:end]] = 1
        overlaps += incidence.T @ incidence
    return overlaps


def _link_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return an edge from each document to the smallest id in its component within the tile, omitting self-loops."""
    tile = tile.sort_by("doc_id")
    data, offsets = flatten_binary_array(tile["elements"])
    doc_ids = tile["doc_id"].to_numpy()
    sizes = np.diff(offsets) // 8
    overlaps = _intersection_sizes(data.view(np.uint64), sizes)
    is_similar = np.triu(overlaps / (sizes[:, None] + sizes - overlaps) >= threshold, 1)
    root_ids = doc_ids[label_connected_components(len(tile), *np.nonzero(is_similar))]
    return pa.record_batch(
        {"src": doc_ids[root_ids != doc_ids], "dst": root_ids[root_ids != doc_ids]}
    )


def _links_in(
    tile_assignments: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    tile_docs = lookup_join(
        disable_broadcast(tile_assignments), shingle_sets, ["doc_id"]
    )
    find_edges = partial(_link_tile, threshold=threshold)
    return materialize(
        map_groups(tile_docs, "tile", find_edges, "src bigint, dst bigint")
    )


def _blocks(members: DataFrame, group_column: str, block_size: int) -> DataFrame:
    weight = greatest(col("n_shingles") / SHINGLES_PER_SEAT, lit(1))
    return assign_blocks(members, group_column, "doc_id", weight, block_size)


def _assign_leader_tiles(doc_leaders: DataFrame, block_size: int) -> DataFrame:
    blocks = _blocks(doc_leaders, "leader", block_size)
    return materialize(
        select_with_aliases(
            blocks, tile="block", doc_id=explode(array("doc_id", "leader"))
        ).distinct()
    )


def _regroup_followers(
    doc_leaders: DataFrame, edges: DataFrame, block_size: int
) -> DataFrame:
    """Assign provisional clusters (``known``) and new blocks, separating out documents connected to their leader."""
    roots = edges.groupBy(col("src").alias("doc_id")).agg(F.min("dst").alias("known"))
    labelled = doc_leaders.join(roots, "doc_id", "left").withColumn(
        "known", coalesce("known", "doc_id")
    )
    subgroups = materialize(
        labelled.withColumn("camp", xxhash64("leader", col("known") <= col("leader")))
    )
    return _blocks(subgroups, "camp", block_size).select("doc_id", "known", "block")


def _find_unresolved_members(bucket_members: DataFrame) -> DataFrame:
    """Return members of buckets with multiple clusters. ``is_stray`` flags those outside the largest cluster."""
    cluster_sizes = bucket_members.groupBy("bucket", "known").count().groupBy("bucket")
    bucket_stats = cluster_sizes.agg(
        max_by("known", struct("count", "known")).alias("largest"),
        ceil(F.sum("count") / MEMBERS_PER_LIST).alias("n_lists"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
    )
    unresolved = lookup_join(
        bucket_members, materialize(bucket_stats.where("n_strays > 0")), ["bucket"]
    )
    return unresolved.withColumn("is_stray", ~col("known").eqNullSafe(col("largest")))


def _replace_oversized_buckets(
    unresolved: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace oversized buckets by rebucketing their members with `build_prefix_buckets`."""
    minority_members = unresolved.where(
        col("is_stray") & (col("n_strays") > CROWDED_BLOCKS)
    )
    block_counts = minority_members.groupBy("bucket").agg(
        count_distinct("block").alias("n_blocks")
    )
    oversized, n_oversized = materialize_with_total(
        block_counts.where(col("n_blocks") > CROWDED_BLOCKS)
    )
    if not n_oversized:
        return unresolved
    with working_space(shingle_sets.sparkSession) as persist_result:
        docs = lookup_join(unresolved, oversized, ["bucket"], "left_semi").select(
            "doc_id", "known", "block"
        )
        docs = disable_broadcast(materialize(docs.distinct()))
        members = build_prefix_buckets(
            shingle_sets.join(docs, "doc_id", "left_semi"), similarity.threshold
        ).join(docs, "doc_id")
        # Members that need no comparison with each other are treated as one cluster with a null id.
        rebucketed = select_with_aliases(
            members,
            "doc_id",
            "bucket",
            "block",
            known=when(col("may_be_smaller"), col("known")),
        )
        unchanged = lookup_join(unresolved, oversized, ["bucket"], "left_anti")
        return persist_result(
            unchanged.unionByName(_find_unresolved_members(materialize(rebucketed)))
        )


def _assign_remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign tiles so that members outside a bucket's largest cluster are compared with all of its blocks.

    The largest cluster needs no internal comparisons, so it is paired only with those members' blocks, bounding cost.
    """
    join_flag = explode(
        when(col("is_stray"), lit([True, False])).otherwise(lit([True]))
    )
    targets = select_with_aliases(
        unresolved, "bucket", "block", is_stray=join_flag, part=pmod("block", "n_lists")
    )
    block_lists = targets.groupBy("bucket", "is_stray", "part").agg(
        collect_set("block").alias("others")
    )
    lists_by_doc = lookup_join(unresolved, block_lists, ["bucket", "is_stray"]).groupBy(
        "doc_id", "block", "part"
    )
    paired_blocks = lists_by_doc.agg(
        array_distinct(flatten(collect_list("others"))).alias("others")
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    return materialize(
        select_with_aliases(
            paired_blocks.withColumn("other", explode("others")), "doc_id", tile=tile
        ).distinct()
    )


def _classes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with working_space(texts.sparkSession) as persist_result:
        hashed = texts.withColumn("digest", unhex(sha2("text", 256)))
        schema = (
            "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
        )
        signatures = materialize(
            map_batches(
                hashed, partial(_compute_signatures, similarity=similarity), schema
            )
        )
        canonical_ids = materialize(
            signatures.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )

        unique_docs = materialize(
            signatures.drop("digest").join(
                select_with_aliases(canonical_ids, doc_id="node"), "doc_id", "left_semi"
            )
        )
        bands = select_with_aliases(
            unique_docs, "doc_id", "n_shingles", bucket=explode("buckets")
        )
        buckets = bands.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("size")
        )
        shared_buckets = materialize(buckets.where("size > 1").drop("size"))
        memberships = materialize(lookup_join(bands, shared_buckets, ["bucket"]))
        doc_leaders = memberships.groupBy("doc_id", "n_shingles").agg(
            F.min("leader").alias("leader")
        )
        doc_leaders = materialize(doc_leaders)

        build_sets = partial(_build_shingle_sets, similarity=similarity)
        candidates = texts.join(disable_broadcast(doc_leaders), "doc_id", "left_semi")
        shingle_sets = materialize(
            map_batches(candidates, build_sets, "doc_id bigint, elements binary")
        )
        edges = _links_in(
            _assign_leader_tiles(doc_leaders, similarity.block_size),
            shingle_sets,
            similarity.threshold,
        )
        regrouped = _regroup_followers(doc_leaders, edges, similarity.block_size)
        bucket_members = materialize(
            memberships.select("doc_id", "bucket").join(regrouped, "doc_id")
        )
        tiles = _assign_remaining_tiles(
            _replace_oversized_buckets(
                materialize(_find_unresolved_members(bucket_members)),
                shingle_sets,
                similarity,
            )
        )
        components = connected_components(
            edges.union(_links_in(tiles, shingle_sets, similarity.threshold))
        )

        clusters = canonical_ids.join(components, "node", "left")
        clusters = select_with_aliases(
            clusters, "digest", class_id=coalesce("component", "node")
        )
        members = lookup_join(
            signatures.select("doc_id", "digest"), clusters, ["digest"]
        )
        return persist_result(
            select_with_aliases(
                members, "doc_id", "class_id", kept=col("doc_id") == col("class_id")
            )
        )


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the smallest id in its cluster) and a ``kept`` flag.

    Text is lowercased and split on whitespace. A text shorter than a shingle counts as one shingle, so all null,
    empty and blank texts form one cluster. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _classes(select_texts_by_id(documents, id_column, text_column), similarity)


def remove_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_near_duplicates` cluster, with all its columns."""
    documents = deduplicate_by_id(documents, id_column, sanitize_text(text_column))
    canonical = _classes(
        select_texts(documents, id_column, text_column), similarity
    ).where("kept")
    return documents.join(
        disable_broadcast(canonical),
        documents[id_column] == canonical["doc_id"],
        "left_semi",
    )
