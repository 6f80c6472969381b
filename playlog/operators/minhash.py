"""MinHash LSH banding: similar sets are likely to share a bucket, and dissimilar sets rarely do."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    xxhash64,
)

BAND_WIDTH = 5
FALSE_NEGATIVE_RATE = 0.01


def number_of_bands(threshold: float) -> int:
    """Return the number of independent bands needed to meet `FALSE_NEGATIVE_RATE` at a Jaccard threshold."""
    return math.ceil(-math.log(FALSE_NEGATIVE_RATE) / threshold**BAND_WIDTH)


def assign_lsh_buckets(
    sets: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return one row per ``set_id`` and ``bucket``, given sets of at least ``min_size`` distinct ``members``.

    Each band's signature samples several members, each the minimum under a different hash. The banding
    depends only on the arguments, so whether two sets collide is independent of the other sets.

    Reaching the threshold requires a minimum number of shared members. If that is three or more, bands that
    sampled the same member every time are dropped, so a member common to all sets cannot cause collisions
    on its own.
    """
    entries = sets.select("set_id", explode("members").alias("member"))
    bands = explode(sequence(lit(1), lit(number_of_bands(threshold)))).alias("band")
    entries = entries.select("set_id", xxhash64("member").alias("member")).select(
        "*", bands
    )
    # The high 32 bits of each MinHash value order the members, and the low 32 bits identify the member.
    id_mask = 2**32 - 1
    member_id = col("member").bitwiseAND(id_mask)
    minhashes = [
        F.min(shiftleft(xxhash64("member", "band", lit(n)), 32) + member_id)
        for n in range(BAND_WIDTH)
    ]
    signature = array(*(minhash.bitwiseAND(id_mask) for minhash in minhashes)).alias(
        "drawn"
    )
    buckets = entries.groupBy("set_id", "band").agg(signature)
    if 2 * min_size * threshold / (1 + threshold) > 2:
        buckets = buckets.filter(array_min("drawn") < array_max("drawn"))
    return buckets.select("set_id", xxhash64("band", "drawn").alias("bucket"))
