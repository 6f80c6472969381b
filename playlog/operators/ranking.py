"""Rank rows without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from playlog.sources.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit to each input partition before the shuffle, so a skewed group shuffles at most
    ``n`` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``place``, the 1-based rank within each group. Requires non-null keys and an ordering without ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the row counts per partition
    and group go through a single task, which computes the offsets that convert those numbers to ranks.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_part").agg(
        count("*").alias("_n"), F.max("_serial").alias("_last")
    )
    last_rank = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets = materialize(
        partition_stats.select(
            *keys, "_part", (last_rank - col("_last")).alias("_offset")
        )
    )
    rank = col("_serial") + col("_offset")
    return sorted_df.join(offsets, [*keys, "_part"]).select(
        *df.columns, rank.alias("place")
    )
