"""Detect hot keys and mitigate data skew."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playlog.operators.sizing import fits_broadcast

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 10_000
SLICES_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping of key hash to salt count for keys that would fill over half a shuffle partition.

    There are at most twice as many hot keys as shuffle partitions, regardless of data size. Sampling only
    affects how rows are distributed, never the join result.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(xxhash64(*keys).alias("key_hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    candidates = (
        sample.rollup("key_hash")
        .count()
        .filter(col("count") > MIN_HOT_ROWS * SAMPLE_FRACTION)
    )
    counts = dict(
        candidates.orderBy(desc("count")).limit(2 * n_partitions + 1).collect()
    )
    total = counts.pop(None, 0)
    threshold = total / (2 * n_partitions)
    n_slices = n_partitions * SLICES_PER_PARTITION
    return {
        key: math.ceil(n_slices * count / total)
        for key, count in counts.items()
        if count > threshold
    }


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows, which are safe to window by key, and hot-key rows (``None`` if there are none)."""
    hot_hashes = list(find_hot_keys(df, keys))
    if not hot_hashes:
        return df, None
    is_hot = xxhash64(*keys).isin(hot_hashes)
    return df.filter(~is_hot), df.filter(is_hot)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    salts: dict[int, int] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates arbitrary join key skew in ``df``.

    Salting is skipped if the lookup is within the broadcast threshold (no shuffle is needed) or the key
    columns of ``df`` are (too few rows for skew to matter). Otherwise each hot key is salted across multiple
    tasks, and only that key's lookup rows are replicated to them.

    The salt is derived from the row's hash and its input partition ID, so even exact duplicates are spread.
    It is deterministic and independent of row order, so a retried task partitions its rows identically.

    Detecting hot keys requires a scan of ``df``, or of ``keys_from`` if given as a cheaper source of the same
    keys. Callers that join the same rows repeatedly can pass the result of `find_hot_keys` as ``salts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    keys_df = (keys_from or df).select(*keys)
    if fits_broadcast(lookup) or fits_broadcast(keys_df):
        salts = {}
    elif salts is None:
        salts = find_hot_keys(keys_df, keys)
    if not salts:
        return df.join(lookup, list(keys), how)

    # The hot key table has at most a few rows per shuffle partition, so it is always safe to broadcast.
    salts_json = lit(
        json.dumps([{"_hash": key, "_salts": count} for key, count in salts.items()])
    )
    entries = from_json(salts_json, "array<struct<_hash: bigint, _salts: bigint>>")
    hot_keys = df.sparkSession.range(1, numPartitions=1).select(inline(entries))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
        with_salt_counts = side.withColumn("_hash", key_hash).join(
            broadcast(hot_keys), "_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_salts")

    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(F.hash(*df.columns).cast("bigint") + spark_partition_id(), n_salts)
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    joined = add_salt(df, row_salt).join(
        add_salt(lookup, exploded_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")
