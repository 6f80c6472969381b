"""Cosine nearest-neighbour search using multi-index hashing of binary codes.

Based on Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014). Each
code is split into m substrings, with one hash table per substring. Two codes within Hamming distance m * d + t
differ by at most d bits in one of the first t + 1 substrings, or by fewer in another. Probing the tables in
turn at increasing distances therefore finds every code within radius r after r + 1 steps. These candidates are
reranked by exact cosine similarity.

The index is sharded by a hash of the id, so dense regions of the vector space do not cause skew. Shards are
searched in rounds of increasing size. Each query carries its k-th best result from earlier rounds as a cutoff,
so a shard probes only as far as needed to improve on it and returns only results that do.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from playlog.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
)
from playlog.llm.binary_codes import BinaryCoder, hamming_distances
from playlog.llm.corpus import bounded_sample, working_space
from playlog.llm.tasks import Batches, map_batches, visit_blocks
from playlog.llm.vectors import (
    is_valid_vector,
    paired_cosines,
    to_unit_vectors,
    select_vectors_by_id,
)
from playlog.operators.columns import select_with_aliases
from playlog.sources.partitions import build_append_writer, create_empty_df, read_folder
from playlog.sources.scratch import (
    materialize,
    materialize_with_total,
    new_scratch_path,
)

SUBSTRING = np.uint16
_SUBSTRINGS = np.arange(np.iinfo(SUBSTRING).max + 1, dtype=SUBSTRING)
FLIPS = [
    _SUBSTRINGS[np.bitwise_count(_SUBSTRINGS) == n]
    for n in range(np.iinfo(SUBSTRING).bits + 1)
]
QUERIES_AT_ONCE = 32
WAVE_GROWTH = 8
NO_ROW = np.iinfo(np.int64).max

FOUND = "query_id bigint, vec_id bigint, score double"
NEAREST = "query_id bigint, rank int, vec_id bigint, score double"


class SubstringTables:
    """One hash table per substring of a shard's codes, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray):
        columns = codes.view(SUBSTRING).T
        self._rows = [np.argsort(column, kind="stable") for column in columns]
        self._sizes = [
            np.bincount(column, minlength=len(_SUBSTRINGS)) for column in columns
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]

    def probe(self, codes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the (code index, row index) matches for one step. Steps 0 to r find all rows within r bits."""
        distance, table = divmod(step, len(self._rows))
        buckets = (codes.view(SUBSTRING)[:, table, None] ^ FLIPS[distance]).ravel()
        non_empty = np.flatnonzero(self._sizes[table].take(buckets) > 0)
        sizes = self._sizes[table][buckets[non_empty]]
        starts = self._starts[table][buckets[non_empty]]
        return (
            np.repeat(non_empty // len(FLIPS[distance]), sizes),
            self._rows[table][concat_ranges(starts, sizes)],
        )


class _TopKNeighbours:
    """Track the top k rows for each query in a block that beat its cutoff from earlier rounds.

    Rows are sorted by id, so ties go to the smaller id.
    """

    def __init__(self, block: pa.RecordBatch, k: int):
        self._queries = block.select(["vec_id", "rival_id", "rival_score"])
        self.cosines = np.repeat(block["rival_score"].to_numpy()[:, None], k, axis=1)
        self.rows = np.full(self.cosines.shape, NO_ROW)

    def offer(self, queries: np.ndarray, rows: np.ndarray, cosines: np.ndarray) -> None:
        (n_queries, k), meets_cutoff = (
            self.rows.shape,
            cosines >= self.cosines[queries, -1],
        )
        queries = np.append(np.repeat(np.arange(n_queries), k), queries[meets_cutoff])
        rows = np.append(self.rows, rows[meets_cutoff])
        cosines = np.append(self.cosines, cosines[meets_cutoff])
        order = np.lexsort((rows, -cosines, queries))
        order = order[positions_in_runs(queries[order]) < k].reshape(n_queries, k)
        self.cosines, self.rows = cosines[order], rows[order]

    def as_batch(self, vec_ids: np.ndarray) -> pa.RecordBatch:
        filled_slots = np.nonzero(self.rows != NO_ROW)
        query_ids, cutoff_ids, cutoff_scores = (
            col.to_numpy() for col in self._queries.take(filled_slots[0]).columns
        )
        ids = vec_ids[self.rows[filled_slots]]
        scores = self.cosines[filled_slots]
        pairs = pa.record_batch({"query_id": query_ids, "vec_id": ids, "score": scores})
        return pairs.filter((scores > cutoff_scores) | (ids < cutoff_ids))


def _search_shard(
    shard: pa.RecordBatch,
    query_blocks: Batches,
    k: int,
    skip_own: bool,
    coder: BinaryCoder,
) -> Batches:
    """Search a shard, expanding each query's Hamming radius as far as its current k-th best cosine requires."""
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    unit_vectors = to_unit_vectors(shard["vector"])
    codes = (
        flatten_binary_array(shard["code"])[0].view(np.uint64).reshape(len(shard), -1)
    )
    tables = SubstringTables(codes)
    for block in query_blocks:
        query_ids = block["vec_id"].to_numpy()
        query_vectors = to_unit_vectors(block["vector"])
        query_codes = coder.encode(query_vectors)
        top_k = _TopKNeighbours(block, k)
        seen = (query_ids[:, None] == vec_ids) & skip_own
        step = 0
        while len(
            active_queries := np.flatnonzero(
                (radii := coder.radius_for(top_k.cosines[:, -1])) >= step
            )
        ):
            queries, rows = tables.probe(query_codes[active_queries], step)
            queries = active_queries[queries]
            distances = hamming_distances(
                query_codes.take(queries, axis=0), codes.take(rows, axis=0)
            )
            candidates = np.flatnonzero(distances <= radii[queries])
            candidates = candidates[~seen[queries[candidates], rows[candidates]]]
            queries = queries[candidates]
            rows = rows[candidates]
            step = step + 1
            seen[queries, rows] = True
            top_k.offer(
                queries,
                rows,
                paired_cosines(query_vectors, unit_vectors, queries, rows),
            )
        yield top_k.as_batch(vec_ids)


def _brute_force_shard(
    shard: pa.RecordBatch, query_blocks: Batches, k: int, skip_own: bool
) -> Batches:
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    unit_vectors = to_unit_vectors(shard["vector"])
    for block in query_blocks:
        query_ids = block["vec_id"].to_numpy()
        query_vectors = to_unit_vectors(block["vector"])
        allowed = (query_ids[:, None] != vec_ids) | (not skip_own)
        cosines = np.where(allowed, query_vectors @ unit_vectors.T, -np.inf)
        kth_index = max(len(shard) - k, 0)
        # Matrix multiplication may round identical pairs differently, so rescore everything near the cutoff too.
        cutoff = np.partition(cosines, kth_index, axis=1)[:, kth_index, None] - 1e-9
        queries, rows = np.nonzero(allowed & (cosines >= cutoff))
        top_k = _TopKNeighbours(block, k)
        top_k.offer(
            queries, rows, paired_cosines(query_vectors, unit_vectors, queries, rows)
        )
        yield top_k.as_batch(vec_ids)


def _waves(n_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive (first, last) shard range for each search round."""
    first = 0
    while first < n_shards:
        end = min(max(first * WAVE_GROWTH, 1), n_shards)
        yield first, end - 1
        first = end


@dataclass(frozen=True)
class MultiIndex:
    """A materialized table of each valid ``vec_id`` with its ``vector``, ``code`` and shard, plus the encoder.

    Queries use the same columns and validation rules as the indexed rows.
    """

    rows: DataFrame
    n_shards: int
    shard_size: int
    coder: BinaryCoder
    id_column: str
    vector_column: str

    def _in_waves(
        self, queries: DataFrame, k: int, search_fn: Callable[..., Batches]
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        top_k = create_empty_df(queries.sparkSession, NEAREST)
        for first, last in _waves(self.n_shards):
            cutoffs = (
                top_k.filter(F.col("rank") == k)
                .drop("rank")
                .toDF("vec_id", "rival_id", "rival_score")
            )
            with_cutoffs = queries.join(cutoffs, "vec_id", "left").fillna(
                {"rival_id": 0, "rival_score": -math.inf}
            )
            shard_queries = with_cutoffs.withColumn(
                "block", explode(sequence(lit(first), lit(last)))
            )
            shards = self.rows.filter(F.col("block").between(first, last))
            matches = visit_blocks(
                shards, shard_queries, partial(search_fn, k=k), FOUND, QUERIES_AT_ONCE
            )
            ranked = matches.union(top_k.drop("rank")).select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            top_k = materialize(ranked.filter(F.col("rank") <= k))
        return top_k

    def _nearest(
        self, queries: DataFrame, k: int, search_fn: Callable[..., Batches]
    ) -> DataFrame:
        """Run queries in batches of about ``shard_size``, so no shuffle exceeds twice the size of the index."""
        spark = queries.sparkSession
        results_path = new_scratch_path(queries.sparkSession, "nearest")
        with working_space(spark):
            queries = select_vectors_by_id(queries, self.id_column, self.vector_column)
            is_valid = is_valid_vector("vector") & (
                size("vector") == len(self.coder.centre)
            )
            queries, n_queries = materialize_with_total(queries.filter(is_valid))
            n_batches = math.ceil(n_queries / self.shard_size)
            for batch_index in range(n_batches):
                query_batch = queries.filter(
                    pmod(F.hash("vec_id"), lit(n_batches)) == batch_index
                )
                build_append_writer(self._in_waves(query_batch, k, search_fn)).parquet(
                    results_path
                )
        return read_folder(spark, results_path, NEAREST)

    def search(
        self, queries: DataFrame, k: int = 5, skip_own: bool = True
    ) -> DataFrame:
        """Return the approximate top k per ``query_id``: 1-based ``rank``, ``vec_id`` and cosine ``score``.

        Ties go to the smaller id. If the index has at most k rows, all are returned. ``skip_own`` excludes
        the row with the same id as the query.
        """
        return self._nearest(
            queries, k, partial(_search_shard, skip_own=skip_own, coder=self.coder)
        )

    def search_exactly(
        self, queries: DataFrame, k: int = 5, skip_own: bool = True
    ) -> DataFrame:
        """Return the exact k nearest neighbours by brute force, in the same format as `search`."""
        return self._nearest(queries, k, partial(_brute_force_shard, skip_own=skip_own))

    def recall(self, queries: DataFrame, k: int = 5, skip_own: bool = True) -> float:
        """Return the recall@k of `search` against exact search, or 1 if there are no true neighbours."""
        retrieved = select_with_aliases(
            self.search(queries, k, skip_own), "query_id", "vec_id", hit=lit(1)
        )
        ground_truth = self.search_exactly(queries, k, skip_own).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        n_hits, n_true = ground_truth.agg(count("hit"), count("*")).first()
        return n_hits / n_true if n_true else 1.0


def build_multi_index(
    df: DataFrame,
    n_bits: int = 128,
    coverage: float = 0.97,
    sample_size: int = 8192,
    shard_size: int = 2**14,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> MultiIndex:
    """Fit a binary encoder on at most ``sample_size`` distinct vectors and use it to index every row.

    ``coverage`` is the probability of finding a neighbour right at the top-k cutoff, so overall recall is higher.

    Vectors are excluded if they are null or zero, contain null or non-finite components, or do not have the most
    common dimension. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if n_bits < 64 or n_bits % 64:
        raise ValueError("a code is made of whole 64-bit words")
    vectors = select_vectors_by_id(df, id_column, vector_column).filter(
        is_valid_vector("vector")
    )
    dimension_counts = vectors.groupBy(size("vector").alias("dimension")).count()
    dimension, n_rows = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0)
    vectors = vectors.filter(size("vector") == dimension)

    sample_table = (
        bounded_sample(vectors, "vec_id", n_rows, sample_size, seed)
        .select("vector")
        .toArrow()
    )
    sample = (
        np.unique(to_unit_vectors(sample_table["vector"].combine_chunks()), axis=0)
        if n_rows
        else np.ones((1, 1))
    )
    coder = BinaryCoder.fit(
        np.random.default_rng(seed).permutation(sample), n_bits, coverage, seed
    )

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            codes = coder.encode(to_unit_vectors(batch["vector"]))
            yield batch.append_column(
                "code",
                to_binary_array(codes, np.arange(len(batch) + 1) * codes.shape[1]),
            )

    n_shards = max(math.ceil(n_rows / shard_size), 1)
    encoded = map_batches(
        vectors, encode, f"{vectors.schema.toNullable().toDDL()}, code binary"
    )
    sharded = encoded.withColumn("block", pmod(xxhash64("vec_id"), lit(n_shards)))
    return MultiIndex(
        materialize(sharded), n_shards, shard_size, coder, id_column, vector_column
    )
