"""Running totals partitioned by listen date.

Without a watermark, Spark's state store would retain every day indefinitely. Instead, each micro-batch reads
and rewrites only the affected date partitions.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from playlog.operators.plays import collect_distinct_days
from playlog.sources.partitions import (
    read_day_partitions,
    build_partition_overwrite_writer,
)
from playlog.sources.scratch import materialize
from playlog.streaming.runner import start_foreach_batch

Transform = Callable[[DataFrame], DataFrame]


def _latest_copy_index(stored: DataFrame) -> Column:
    """Return the index (0 or 1) of the latest copy for each row's day, or 0 if the day has no copy."""
    latest_copies = stored.groupBy("listen_date").agg(
        max_by("copy", "batch").alias("copy")
    )
    days_in_copy_1 = collect_distinct_days(
        latest_copies.filter(col("copy") == 1), col("listen_date")
    )
    return col("listen_date").isin(days_in_copy_1).cast("int")


def _select_copy_totals(stored: DataFrame, copy_index: Column) -> DataFrame:
    return stored.filter(col("copy") == copy_index).drop("copy", "batch")


@dataclass(frozen=True)
class DailyTotalsStore:
    """Storage for a stream's daily totals and checkpoint. ``columns`` must include ``listen_date``.

    Each day is double-buffered as two copies, each tagged with the ID of the batch that wrote it. A batch reads
    the latest copy written by an earlier batch and overwrites the other. A replayed batch therefore starts from
    the same totals and never double-counts.
    """

    spark: SparkSession
    path: str
    columns: str

    def start(
        self,
        stream: DataFrame,
        aggregate: Transform,
        merge: Transform,
        every: str | None,
    ) -> StreamingQuery:
        """Update the totals incrementally: ``aggregate`` each batch, then ``merge`` it with the stored totals."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch_totals = materialize(aggregate(batch))
            days = collect_distinct_days(batch_totals, col("listen_date"))
            previous_totals = self._stored(days).filter(col("batch") < batch_id)
            base_copy_index = _latest_copy_index(previous_totals)
            totals = merge(
                _select_copy_totals(previous_totals, base_copy_index).unionByName(
                    batch_totals
                )
            )
            versioned_totals = totals.withColumns(
                {"batch": lit(batch_id).cast("bigint"), "copy": 1 - base_copy_index}
            )
            build_partition_overwrite_writer(
                versioned_totals, "listen_date", "copy"
            ).parquet(f"{self.path}/days")

        return start_foreach_batch(stream, write_batch, f"{self.path}/progress", every)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the latest totals for the given days, or for all days by default."""
        stored = self._stored(days)
        return _select_copy_totals(stored, _latest_copy_index(stored))

    def _stored(self, days: Collection[date] | None) -> DataFrame:
        schema = f"{self.columns}, batch bigint, copy int"
        return read_day_partitions(
            self.spark, f"{self.path}/days", schema, "listen_date", days
        )
