"""Train track embeddings, so that tracks played in similar contexts have similar vectors."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    when,
)

from playlog.operators.columns import with_columns_no_pushdown, select_with_aliases
from playlog.operators.plays import filter_has_track
from playlog.operators.ranking import rank_within_groups
from playlog.operators.sessions import find_transitions
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_metrics

CONFIDENCE = 20.0
REGULARIZATION = 0.05
ITERATIONS = 5

_TRACK_COLUMNS = ["artist_name", "song_name"]


def _assign_track_ids(plays: DataFrame) -> DataFrame:
    """Return each track's play count, ``id`` and ``artist_id`` (the artist's lowest track id, negated)."""
    tracks = rank_within_groups(
        plays.groupBy(*_TRACK_COLUMNS).agg(count("*").alias("n_plays")),
        [],
        _TRACK_COLUMNS,
    )
    tracks = tracks.withColumn("id", col("place").cast("int")).drop("place")
    artists = tracks.groupBy("artist_name").agg((-F.min("id")).alias("artist_id"))
    return materialize(lookup_join(tracks, artists, ["artist_name"]))


def _build_contexts(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each track's co-occurrence strength per ``context``: itself, its neighbours, and their artists.

    Artist contexts let rarely played tracks share information with other tracks.
    """
    plays_with_ids = lookup_join(
        plays.select("user_name", "dt_listen", *_TRACK_COLUMNS), tracks, _TRACK_COLUMNS
    )
    plays_with_ids = materialize(
        plays_with_ids.select("user_name", "dt_listen", "id", "artist_id")
    )
    transitions = find_transitions(plays_with_ids, struct("id", "artist_id"))
    symmetric_pairs = explode(
        create_map("item", "next_item", "next_item", "item")
    ).alias("track", "other")
    neighbours = transitions.select(symmetric_pairs, lit(1).alias("times"))
    track_struct = struct("id", "artist_id")
    return (
        neighbours.unionByName(
            select_with_aliases(
                tracks, track=track_struct, other=track_struct, times="n_plays"
            )
        )
        .select(
            "track.id",
            "times",
            explode(array("other.id", "other.artist_id")).alias("context"),
        )
        .groupBy("id", "context")
        .agg(log1p(F.sum("times")).alias("strength"))
    )


def _colocate_with_artist(context: Column, n_tracks: int, n_blocks: int) -> Column:
    """Remap context ids so that an artist and their tracks mostly share an ALS block.

    ALS assigns blocks by id modulo the block count, and every iteration shuffles a track's vector to each block
    holding one of its contexts. An artist's ids are consecutive, so each id range is mapped to one remainder.
    Context ids do not affect the track vectors, whereas track ids determine their random initialization.
    """
    block_size = n_tracks // n_blocks + 1
    block = floor(F.abs(context) / block_size)
    offset = F.abs(context) % block_size
    return (when(context < 0, -1 - offset).otherwise(offset) * n_blocks + block).cast(
        "int"
    )


def train_track_embeddings(
    plays: DataFrame, dimensions: int = 32, seed: int = 0
) -> DataFrame:
    """Return each track's ``n_plays`` and unit ``vector``. The dot product of two vectors measures similarity.

    Co-occurrence counts of adjacent plays within sessions are factorized with alternating least squares (ALS),
    which keeps all vectors distributed and so scales to any catalog size.
    """
    plays = filter_has_track(plays)
    tracks = _assign_track_ids(plays)
    contexts, metrics = materialize_with_metrics(
        _build_contexts(plays, tracks), n_tracks=F.max("id")
    )
    if not metrics["n_tracks"]:
        return tracks.select(
            *_TRACK_COLUMNS, "n_plays", array().cast("array<float>").alias("vector")
        )
    n_blocks = plays.sparkSession.sparkContext.defaultParallelism
    model = ALS(
        userCol="id",
        itemCol="context",
        ratingCol="strength",
        implicitPrefs=True,
        rank=dimensions,
        alpha=CONFIDENCE,
        regParam=REGULARIZATION,
        maxIter=ITERATIONS,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    ).fit(
        contexts.withColumn(
            "context",
            _colocate_with_artist(col("context"), metrics["n_tracks"], n_blocks),
        )
    )
    norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform("features", lambda x: (x / col("length")).cast("float"))
    vectors = with_columns_no_pushdown(
        model.userFactors, length=greatest(norm, lit(1e-30))
    )
    return tracks.join(
        materialize(vectors.select("id", unit_vector.alias("vector"))), "id"
    ).select(*_TRACK_COLUMNS, "n_plays", "vector")
