"""Cluster listeners by any number of weighted features, such as tags or artists."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

DIMENSIONS = 2**14
MAX_ITERATIONS = 30

# Partition the training data by point count rather than core count, so segments do not depend on the hardware.
POINTS_PER_TASK = 20_000
MIN_TASKS = 8

# Spark's default of two initialization steps can yield fewer than k centroids, which makes training fail.
INIT_STEPS = 6


def l2_normalize(weights: DataFrame) -> DataFrame:
    """Scale each ``user_name``'s vector of ``weight`` per ``feature`` to unit L2 norm."""
    weights = materialize(weights.withColumn("weight", col("weight").cast("double")))
    norms = weights.groupBy("user_name").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    normalized = (col("weight") / col("length")).alias("weight")
    return materialize(
        lookup_join(weights, norms, ["user_name"]).select(
            "user_name", "feature", normalized
        )
    )


def _hash_features(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Hash each listener's features into (index, value) ``entries``, sorted by index."""
    index = pmod(xxhash64("feature"), lit(dimensions)).alias("index")
    sign = when(F.hash("feature") < 0, -1).otherwise(1)
    # Casting to float hides rounding differences from summation order, so identical vectors give identical points.
    value = F.sum(sign * col("weight")).cast("float").alias("value")
    entries = sort_array(collect_list(struct("index", "value"))).alias("entries")
    return (
        vectors.groupBy("user_name", index).agg(value).groupBy("user_name").agg(entries)
    )


def _to_sparse_vector(entries: Column, dimensions: int) -> Column:
    """Convert sorted entries to a sparse ML vector. A JSON round trip is the only way to do so without a UDF."""
    vector = struct(
        lit(0).alias("type"),
        lit(dimensions).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    vector_json = to_json(struct(vector.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def cluster_listeners(
    vectors: DataFrame, k: int, dimensions: int = DIMENSIONS, seed: int = 0
) -> DataFrame:
    """Assign each ``user_name`` a ``segment`` from 0 to at most ``k - 1`` using k-means.

    Signed feature hashing into ``dimensions`` buckets bounds the size of every vector and centroid. It changes
    cosine similarity by about ``1 / sqrt(dimensions)``, regardless of the number of features.

    Training points are deduplicated and weighted by their count. They are sorted deterministically, so the
    segments depend only on the vectors and not on their storage layout.
    """
    points = materialize(_hash_features(vectors, dimensions))
    point_count = count("*").alias("copies")
    point_id = F.min(xxhash64("user_name")).alias("id")
    distinct_points, n_distinct = materialize_with_total(
        points.groupBy("entries").agg(point_count, point_id)
    )
    if min(k, n_distinct) < 2:
        return points.select("user_name", lit(0).alias("segment"))

    features = _to_sparse_vector(col("entries"), dimensions).alias("features")
    n_partitions = max(MIN_TASKS, n_distinct // POINTS_PER_TASK)
    training_df = distinct_points.repartition(n_partitions, "id").sortWithinPartitions(
        "id"
    )
    model = KMeans(
        k=min(k, n_distinct),
        initSteps=INIT_STEPS,
        maxIter=MAX_ITERATIONS,
        weightCol="copies",
        predictionCol="segment",
        seed=seed,
    ).fit(training_df.select("copies", features))
    return materialize(
        model.transform(points.select("user_name", features)).drop("features")
    )
