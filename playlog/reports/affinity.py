"""Artist affinity and listener similarity reports based on play history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)

from playlog.operators.columns import with_columns_no_pushdown, select_with_aliases
from playlog.operators.minhash import assign_lsh_buckets
from playlog.operators.overlaps import compute_overlaps
from playlog.operators.plays import filter_has_artist, filter_has_track
from playlog.operators.ranking import top_per_group
from playlog.operators.sessions import find_transitions
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize


def artist_transitions(plays: DataFrame) -> DataFrame:
    """Compute the count and probability of each direct transition from one artist to another."""
    transitions = find_transitions(filter_has_artist(plays), col("artist_name"))
    counts = materialize(
        transitions.groupBy(
            col("item").alias("from_artist"), col("next_item").alias("to_artist")
        ).agg(
            count("*").alias("n_transitions"),
            count_distinct("user_name").alias("n_listeners"),
        )
    )
    outgoing_totals = counts.groupBy("from_artist").agg(
        F.sum("n_transitions").alias("n_leaving")
    )
    probability = (col("n_transitions") / col("n_leaving")).alias("probability")
    return lookup_join(counts, outgoing_totals, ["from_artist"]).select(
        *counts.columns, probability
    )


def next_track_suggestions(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """For each track, return the ``top_n`` other tracks played next in a session, ranked by distinct listeners."""
    track_cols = ["artist_name", "song_name"]
    next_track_cols = {f"next_{name}": col("next_item")[name] for name in track_cols}
    counts = (
        find_transitions(filter_has_track(plays), struct(*track_cols))
        .select("*", "item.*")
        .withColumns(next_track_cols)
        .groupBy(*track_cols, *next_track_cols)
        .agg(
            count_distinct("user_name").alias("n_listeners"),
            count("*").alias("n_moves"),
        )
    )
    top_tracks = top_per_group(
        counts,
        track_cols,
        [desc("n_listeners"), desc("n_moves"), *next_track_cols],
        top_n,
    )
    return top_tracks.select(
        *track_cols, "place", *next_track_cols, "n_listeners", "n_moves"
    )


def co_listened_artists(
    plays: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """For each artist, return the ``top_n`` artists by audience overlap, computed exactly over all listeners."""
    audiences = select_with_aliases(
        filter_has_artist(plays), name="artist_name", member="user_name"
    ).distinct()
    top_overlaps = compute_overlaps(
        audiences, min_shared, keep_best=top_n
    ).withColumnRenamed("name", "artist_name")
    return top_overlaps.select(
        "artist_name", "place", "other_name", "n_shared", "jaccard"
    )


def generate_candidate_pairs(
    sets: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Return the distinct pairs of sets that share a MinHash LSH bucket, with ``set_id < other_id``."""
    buckets = materialize(assign_lsh_buckets(sets, min_jaccard, min_size))
    collisions = lookup_join(
        buckets, select_with_aliases(buckets, "bucket", other_id="set_id"), ["bucket"]
    )
    return (
        collisions.filter(col("set_id") < col("other_id"))
        .select("set_id", "other_id")
        .distinct()
    )


def find_similar_listeners(
    plays: DataFrame, min_jaccard: float = 0.4, min_artists: int = 5
) -> DataFrame:
    """Find pairs of listeners whose artist sets have a Jaccard index of at least ``min_jaccard``.

    Identical sets are deduplicated before the search. MinHash generates candidate pairs, and each is then
    verified, so the reported metrics are exact. Regardless of the number of listeners, the false negative
    rate is about 1% at the threshold, far lower for more similar pairs, and zero for identical sets.
    """
    members = sort_array(collect_set("artist_name")).alias("members")
    user_sets = (
        filter_has_artist(plays)
        .groupBy("user_name")
        .agg(members)
        .filter(size("members") >= min_artists)
    )
    user_sets = materialize(
        user_sets.withColumn("set_id", unhex(md5(to_json("members"))))
    )
    # Each set expands into hundreds of LSH bands, so repartition even small inputs across all partitions.
    num_partitions = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = materialize(
        user_sets.drop("user_name").distinct().repartition(num_partitions, "set_id")
    )

    candidates = materialize(generate_candidate_pairs(sets, min_jaccard, min_artists))
    other_sets = select_with_aliases(sets, other_id="set_id", other_members="members")
    pairs = lookup_join(
        lookup_join(candidates, sets, ["set_id"]),
        other_sets,
        ["other_id"],
        keys_from=candidates,
    )
    pairs = pairs.unionByName(
        select_with_aliases(
            sets, "set_id", "members", other_id="set_id", other_members="members"
        )
    )
    pairs = with_columns_no_pushdown(
        pairs, n_shared=size(array_intersect("members", "other_members")).cast("bigint")
    )
    jaccard = col("n_shared") / (
        size("members") + size("other_members") - col("n_shared")
    )
    similar_sets = select_with_aliases(
        pairs, "set_id", "other_id", "n_shared", jaccard=jaccard
    )
    similar_sets = materialize(similar_sets.filter(col("jaccard") >= min_jaccard))

    matches = lookup_join(
        select_with_aliases(user_sets, "set_id", one="user_name"),
        similar_sets,
        ["set_id"],
    )
    user_pairs = lookup_join(
        matches,
        select_with_aliases(user_sets, other_id="set_id", other="user_name"),
        ["other_id"],
    )
    unique_pairs = user_pairs.filter(
        (col("set_id") != col("other_id")) | (col("one") < col("other"))
    )
    user_cols = least("one", "other").alias("user_a"), greatest("one", "other").alias(
        "user_b"
    )
    return unique_pairs.select(*user_cols, "n_shared", "jaccard")
