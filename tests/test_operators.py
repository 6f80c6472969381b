"""Test the general-purpose operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, struct, when

from playlog.operators import skew
from playlog.operators.as_of import as_of_join
from playlog.operators.minhash import assign_lsh_buckets
from playlog.operators.overlaps import TileSize, compute_overlaps
from playlog.operators.ranking import rank_within_groups, top_per_group
from playlog.operators.sizing import fits_broadcast, repartition_small_scan
from playlog.reports.affinity import generate_candidate_pairs
from playlog.sources.tables import read_table
from tests.support.builders import parse_timestamp
from tests.support.frames import make_df, sort_nulls_first, get_physical_plan, values


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the keys are 0 and another third are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(90_000).select("id", key.alias("key"))


def test_splits_hot_keys_without_losing_rows(spark):
    cold_df, hot_df = skew.split_by_hot_keys(make_skewed_df(spark), ["key"])
    assert values(hot_df.select("key").distinct()) == [None, 0]
    assert values(cold_df.union(hot_df), "id") == list(range(90_000))
    assert skew.split_by_hot_keys(spark.range(90_000), ["id"])[1] is None


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_df(spark)
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(0, "hot"), (0, "twice"), (7, "cold"), (None, "null")],
    )
    salted_df = skew.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert values(salted_df) == values(skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_salting_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(80_000, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    joined_df = skew.lookup_join(duplicates_df, spark.range(10).toDF("key"), ["key"])
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) <= 30_000


def test_small_lookup_is_broadcast_without_salting(spark):
    lookup_df = make_df(spark, "key bigint", [(0,)])
    assert fits_broadcast(lookup_df)
    assert not fits_broadcast(spark.range(10**9))
    assert "_salt" not in get_physical_plan(
        skew.lookup_join(make_skewed_df(spark), lookup_df, ["key"])
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        skew.lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_only_small_scans_are_repartitioned(spark, sample_tables):
    small_df = read_table(spark, sample_tables("sf0.1"), "history_responses")
    large_df = spark.range(10**12)
    assert "Exchange" in get_physical_plan(
        repartition_small_scan(small_df, "response_id")
    )
    assert repartition_small_scan(large_df, "id") is large_df


@pytest.mark.usefixtures("without_coalescing")
def test_ranks_are_consecutive_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaab"), rng.randrange(20), row_id) for row_id in range(500)
    ] + [("c", 0, 0)]
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    teams = itertools.groupby(sorted_rows, key=lambda row: row[0])
    expected = sort_nulls_first(
        (*row, rank) for _, team in teams for rank, row in enumerate(team, start=1)
    )

    scores_df = make_df(spark, "team string, score int, id int", rows)
    order_by = [desc("score"), "id"]
    assert values(rank_within_groups(scores_df, ["team"], order_by)) == expected
    assert values(top_per_group(scores_df, ["team"], order_by, 3)) == [
        row for row in expected if row[3] <= 3
    ]


@pytest.mark.parametrize("n_rows", [300, 40_000])
def test_as_of_join_matches_latest_version_at_or_before_row_time(spark, n_rows):
    rng = random.Random(0)
    times = [
        None,
        *(
            parse_timestamp("2024-03-08") + timedelta(hours=6 * step)
            for step in range(40)
        ),
    ]
    keys = ["hot"] * 5 + ["cold", None]
    rows = [
        (row_id, rng.choice([*keys, "unversioned"]), rng.choice(times))
        for row_id in range(n_rows)
    ]
    versions = [
        (rng.choice(keys), rng.choice(times[:20:3]), number) for number in range(30)
    ]

    def get_version_as_of(key, time):
        candidates = (
            (valid_from, number)
            for version_key, valid_from, number in versions
            if key and version_key == key and valid_from and time
        )
        return max(
            (version for version in candidates if version[0] <= time),
            default=(None, None),
        )[1]

    left_df = make_df(spark, "id int, key string, time timestamp_ntz", rows)
    right_df = make_df(spark, "key string, time timestamp_ntz, number int", versions)
    right_df = right_df.select("key", "time", struct("time", "number").alias("version"))
    joined_df = as_of_join(left_df, right_df, "key", "time")
    assert bool(skew.find_hot_keys(left_df, ["key"])) == (n_rows > 300)
    assert values(joined_df, "id", "version.number") == [
        (row_id, get_version_as_of(*row)) for row_id, *row in rows
    ]


def brute_force_overlaps(memberships, min_shared, top_k):
    members_by_name = defaultdict(set)
    for name, member in memberships:
        members_by_name[name].add(member)
    for name, members in members_by_name.items():
        pairs = [
            (
                name,
                other_name,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other_name, other_members in members_by_name.items()
            if other_name != name and len(members & other_members) >= min_shared
        ]
        yield from sorted(pairs, key=lambda pair: (-pair[3], -pair[2], pair[1]))[:top_k]


def assert_overlaps(spark, memberships, top_k, tile_size):
    actual_df = compute_overlaps(
        make_df(spark, "name string, member int", memberships), 2, top_k, tile_size
    )
    expected = sort_nulls_first(brute_force_overlaps(memberships, 2, top_k))
    assert values(actual_df, "name", "other_name", "n_shared", "jaccard") == expected


@pytest.mark.parametrize("keep_best", [None, 3])
def test_overlaps_are_exact_when_sets_and_baskets_exceed_tile_size(spark, keep_best):
    rng = random.Random(0)
    memberships = {(f"set {rng.randrange(60)}", rng.randrange(40)) for _ in range(300)}
    memberships |= {("in everything", member) for member in range(40)} | {
        (f"set {n}", 99) for n in range(60)
    }
    assert_overlaps(spark, memberships, keep_best, TileSize(entries=200, basket=25))


def test_overlaps_are_exact_with_high_frequency_members(spark):
    rng = random.Random(0)
    memberships = {
        (f"set {rng.randrange(1300)}", rng.randrange(200)) for _ in range(2000)
    }
    memberships |= {
        (f"set {n}", hot_member)
        for n in range(1300)
        for hot_member in (-1, -2, -3)
        if rng.random() < 0.9
    }
    assert_overlaps(spark, memberships, 3, TileSize())


def make_sets_df(spark, members):
    return make_df(spark, "set_id int, members array<string>", enumerate(members))


def test_lsh_banding_has_high_recall_at_threshold(spark):
    # Sets 2k and 2k + 1 share four of their ten members, for a Jaccard similarity of 0.4.
    members = [
        [f"{set_id // 2} {member}" for member in range(10)][3 * (set_id % 2) :][:7]
        for set_id in range(400)
    ]
    candidates = values(
        generate_candidate_pairs(make_sets_df(spark, members), 0.4, min_size=5)
    )
    assert (
        set(candidates) <= {(set_id, set_id + 1) for set_id in range(0, 400, 2)}
        and len(candidates) >= 194
    )


def test_universal_member_yields_no_candidates_and_buckets_are_independent_of_other_sets(
    spark,
):
    sets_df = make_sets_df(
        spark,
        [
            ["everyone's", *(f"{set_id} {member}" for member in range(4))]
            for set_id in range(1000)
        ],
    )
    assert values(generate_candidate_pairs(sets_df, 0.4, min_size=5)) == []
    assert values(assign_lsh_buckets(sets_df.limit(1), 0.4)) == values(
        assign_lsh_buckets(sets_df, 0.4).filter("set_id = 0")
    )
