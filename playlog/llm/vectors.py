"""Validate embedding vectors and compute their cosine similarity in double precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit

from playlog.llm.corpus import deduplicate_by_id
from playlog.operators.columns import select_with_aliases

MAX_BATCH_ELEMENTS = 2**16


def select_vectors_by_id(
    df: DataFrame, id_column: str, vector_column: str, **extra_columns: str
) -> DataFrame:
    """Return one ``vector`` per ``vec_id``. Float arrays are not cast, since they widen losslessly when compared."""
    vector = col(vector_column)
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    vectors = select_with_aliases(
        df, vec_id=col(id_column).cast("bigint"), vector=vector, **extra_columns
    )
    return deduplicate_by_id(vectors, "vec_id", col("vector"))


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero, and has no null or non-finite components."""
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as L2-normalized rows. Requires a non-empty array of valid vectors of equal dimension."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def paired_cosines(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each indexed pair of unit rows. Equal pairs give bit-identical results."""
    cosines = np.empty(len(left_idx))
    batch_size = max(MAX_BATCH_ELEMENTS // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = (
            left.take(left_idx[batch], axis=0) * right.take(right_idx[batch], axis=0)
        ).sum(axis=1)
    return cosines
