"""Prefix filtering: split a large group of sets into small candidate buckets without losing any similar pair.

Implements the positional prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). The overlap of two sets is limited to their rarest shared element and the more frequent ones. They can
only be similar if those elements make up nearly all of both sets, which is rarely true of boilerplate alone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, explode, xxhash64

from playlog.llm.arrays import to_list_array, flatten_binary_array
from playlog.llm.tasks import Batches, map_batches
from playlog.operators.columns import select_with_aliases
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize


def _unpack_sets(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_binary_array(batch["elements"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "elements": to_list_array(data.view(np.int64), offsets // 8),
            }
        )


def build_prefix_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket sets of packed 64-bit ``elements``, returning ``doc_id``, ``bucket`` and ``may_be_smaller``.

    Any two sets whose Jaccard similarity meets the threshold share a bucket in which the smaller set is flagged
    ``may_be_smaller``, so pairs of unflagged members need not be compared. A set may have no bucket.
    """
    unpacked = map_batches(sets, _unpack_sets, "doc_id bigint, elements array<bigint>")
    with_size = unpacked.withColumn("size", F.size("elements"))
    elements = materialize(
        select_with_aliases(with_size, "doc_id", "size", element=explode("elements"))
    )
    # Elements that occur in exactly the same documents, such as those of one passage, share a bucket.
    doc_frequencies = elements.groupBy("element").agg(
        count("*").alias("n_holders"), bit_xor(xxhash64("doc_id")).alias("bucket")
    )
    shared_elements = lookup_join(
        elements, materialize(doc_frequencies.filter("n_holders > 1")), ["element"]
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("n_holders"), "bucket")
    buckets = shared_elements.groupBy("doc_id", "size", "n_holders", "bucket").count()
    buckets = buckets.withColumn("most_shared", F.sum("count").over(frequency_window))

    max_overlap = col("most_shared")
    size = col("size")
    may_be_smaller = max_overlap / (2 * size - max_overlap) >= threshold
    return select_with_aliases(
        buckets.filter(max_overlap / size >= threshold),
        "doc_id",
        "bucket",
        may_be_smaller=may_be_smaller,
    )
