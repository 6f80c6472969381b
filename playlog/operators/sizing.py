"""Broadcast and repartitioning decisions based on Spark's DataFrame size estimates."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playlog.session import overridden

# Spark's minimum file split size. A scan with fewer bytes per core leaves some cores idle.
TARGET_BYTES_PER_CORE = 4 * 2**20
SMALL_INPUT_BYTES = 256 * 2**10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It equals the file size for a scan and tends to overestimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    return estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


@contextmanager
def only_trivial_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast threshold so joins run in this context shuffle unless one side is very small.

    A broadcast table is collected in full on the driver. The session's threshold suits a single join, but
    a loop would incur that cost on every iteration.
    """
    threshold = str(min(_broadcast_threshold(spark), SMALL_INPUT_BYTES))
    with (
        overridden(spark, "spark.sql.autoBroadcastJoinThreshold", threshold),
        overridden(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", threshold),
    ):
        yield


def repartition_small_scan(documents: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small scan of documents before parsing. Large scans already have enough partitions.

    Documents compress about tenfold and are slow to parse, so a few megabytes are too much for one task.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if (
        documents.isStreaming
        or not SMALL_INPUT_BYTES
        < estimated_bytes(documents)
        < cores * TARGET_BYTES_PER_CORE
    ):
        return documents
    return documents.repartition(cores, id_col)
