"""Compute exact set intersection sizes as a tiled sparse matrix product.

A self-join on memberships would emit a row for every pair of sets with a member in common, which is
quadratic in a heavy listener's artist count. Instead, each member's sets are collected into a *basket*
(posting list), the sets are hash-partitioned into blocks as *probes*, and each task counts over the baskets
for its block and emits only qualifying pairs. Tile size is bounded in both dimensions: oversized sets are
split into slices whose partial counts Spark sums, and oversized baskets are split into shards.
"""

import math
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from playlog.operators import overlap_tile
from playlog.operators.columns import select_with_aliases
from playlog.operators.overlap_tile import RANK_BITS, count_tile_overlaps
from playlog.operators.ranking import rank_within_groups, top_per_group
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize

cloudpickle.register_pickle_by_value(overlap_tile)

# Approximate memory overhead of a tile row, measured in basket entries.
ENTRIES_PER_ROW = 16


@dataclass(frozen=True)
class TileSize:
    """Limits on the number of basket entries per task and per basket."""

    entries: int = 16_000_000
    basket: int = 250_000


def _hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(n_buckets))


@dataclass(frozen=True)
class _TileGrid:
    """Partitioning of the product into tiles: ``blocks`` of probes by ``shards`` of baskets.

    Operates on edges with a set's ``code``, a ``member``, and its ``degree`` (number of sets containing it).
    """

    blocks: int
    shards: int
    size: TileSize

    @classmethod
    def fitting(cls, degrees: DataFrame, size: TileSize) -> Self:
        """Return the coarsest grid that uses every core and whose average tile fits within ``size``.

        A basket of ``d`` sets is split into at most ``d`` rows and replicated to at most ``d`` blocks.
        """
        (max_degree,) = degrees.agg(F.max("degree")).first()
        shards = math.ceil((max_degree or 1) / size.basket)
        weight = f"double(degree + {ENTRIES_PER_ROW} * least(degree, {shards}))"
        candidates = [
            degrees.sparkSession.sparkContext.defaultParallelism * 2**step
            for step in range(24)
        ]
        loads = degrees.selectExpr(
            *(f"sum({weight} * least(degree, {n}L) / {n}L)" for n in candidates)
        ).first()
        feasible = (
            blocks
            for blocks, load in zip(candidates, loads)
            if (load or 0) <= size.entries * shards
        )
        return cls(next(feasible, candidates[-1]), shards, size)

    def tiles(self, edges: DataFrame) -> DataFrame:
        """Return one row per ``tile`` and member, with its probes in that block and basket in that shard."""
        # Spark underestimates the size of collected baskets, so force a sort-merge join to avoid a broadcast.
        joined = self._probes(edges).join(
            self._baskets(edges).hint("merge"), ["member", "copy"]
        )
        tile = (col("block") * self.shards + col("shard")).cast("int")
        # Tiles are cheap to shuffle but expensive to compute, so each gets its own partition.
        tile_rows = select_with_aliases(joined, "whole", "sliced", "basket", tile=tile)
        return tile_rows.repartitionById(self.blocks * self.shards, "tile")

    def _probes(self, edges: DataFrame) -> DataFrame:
        """Collect each member's sets per block, slicing sets larger than half a tile across blocks."""
        n_slices = ceil(F.sum(self._blocks_reached()) * 2 / self.size.entries).alias(
            "n_slices"
        )
        slices = edges.groupBy("code").agg(n_slices).filter(col("n_slices") > 1)
        is_sliced = col("n_slices").isNotNull()
        block = _hash_bucket(
            self.blocks, "code", _hash_bucket(col("n_slices"), "member")
        )
        return (
            lookup_join(edges, slices, ["code"], "left")
            .groupBy(
                "member",
                block.alias("block"),
                pmod(block, self._copies()).alias("copy"),
            )
            .agg(
                collect_list(when(~is_sliced, col("code"))).alias("whole"),
                collect_list(when(is_sliced, col("code"))).alias("sliced"),
            )
        )

    def _baskets(self, edges: DataFrame) -> DataFrame:
        """Collect each member's sets per shard, replicated once per salt value."""
        return (
            edges.groupBy(
                "member",
                "degree",
                _hash_bucket(self.shards, lit("shard"), "code").alias("shard"),
            )
            .agg(collect_list("code").alias("basket"))
            .withColumn("copy", explode(sequence(lit(0), self._copies() - 1)))
        )

    def _blocks_reached(self) -> Column:
        return least("degree", lit(self.blocks))

    def _copies(self) -> Column:
        """Return the salt factor that spreads a large basket's fan-out to many blocks across tasks."""
        return ceil(
            least("degree", lit(self.size.basket))
            * self._blocks_reached()
            / self.size.entries
        )


def compute_overlaps(
    memberships: DataFrame,
    min_shared: int,
    keep_best: int | None = None,
    size: TileSize = TileSize(),
) -> DataFrame:
    """Find the pairs of sets that share at least ``min_shared`` members.

    ``memberships`` must contain distinct, non-null pairs of set ``name`` and ``member``. The result has
    ``name``, ``size``, ``other_name``, ``other_size``, ``n_shared`` and ``jaccard``, with each pair in both
    directions. ``keep_best`` limits it to each set's top matches, ranked in ``place`` by Jaccard index,
    then by number of shared members, then by name.
    """
    memberships = materialize(memberships.select("name", "member"))
    set_sizes = memberships.groupBy("name").count().filter(col("count") >= min_shared)
    code = shiftleft("count", RANK_BITS) + col("place")
    codes = rank_within_groups(set_sizes, [], ["name"]).select(
        "name", code.alias("code")
    )
    degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
    degrees = materialize(degrees.filter(col("degree") > 1))
    edges = lookup_join(memberships, degrees, ["member"])
    edges = materialize(
        lookup_join(edges, codes, ["name"], keys_from=memberships).drop("name")
    )

    def count_overlaps(tile: pa.Table) -> pa.Table:
        return count_tile_overlaps(tile, min_shared, keep_best)

    union_size = col("size") + col("other_size") - col("n_shared")
    pairs = (
        _TileGrid.fitting(degrees, size)
        .tiles(edges)
        .groupBy("tile")
        .applyInArrow(count_overlaps, "code bigint, other_code bigint, n_shared bigint")
        .groupBy("code", "other_code")
        .agg(F.sum("n_shared").alias("n_shared"))
        .filter((col("n_shared") >= min_shared) & (col("code") != col("other_code")))
        .withColumn("size", shiftright("code", RANK_BITS))
        .withColumn("other_size", shiftright("other_code", RANK_BITS))
        .withColumn("jaccard", col("n_shared") / union_size)
    )
    if keep_best:
        # Matches that tie on both metrics have the same size, so ordering by code orders them by name.
        order = [desc("jaccard"), desc("n_shared"), "other_code"]
        pairs = top_per_group(pairs, ["code"], order, keep_best)
    # The largest sets have the most matches, so hot keys can be detected from the edges.
    named_pairs = lookup_join(pairs, codes, ["code"], keys_from=edges)
    other_codes = select_with_aliases(codes, other_name="name", other_code="code")
    named_pairs = lookup_join(
        named_pairs,
        other_codes,
        ["other_code"],
        keys_from=select_with_aliases(edges, other_code="code"),
    )
    return named_pairs.drop("code", "other_code")
