"""Intermediate results, written to the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor. Unlike a plain checkpoint it is also columnar and has a
true size, so later steps prune its columns and Spark broadcasts it only if it really is small.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playlog.session import is_local
from playlog.sources import files
from playlog.sources.partitions import cluster_by_partition

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, create a temporary one in local mode, or else raise."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="playlog-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_temporary_folder.get() or get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a temporary folder that is deleted on exit."""
    folder = new_scratch_path(spark, "temporary")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage."""
    folder = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``df`` partitioned by ``partition_col`` to enable partition pruning."""
    folder = new_scratch_path(df.sparkSession, "rows")
    cluster_by_partition(df, partition_col).write.parquet(
        folder, partitionBy=partition_col
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute the given aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_with_total(
    df: DataFrame, amount: Column | int = 1
) -> tuple[DataFrame, int | float]:
    """Materialize ``df`` and sum ``amount`` in the same pass. By default, the total is the row count."""
    materialized, metrics = materialize_with_metrics(df, total=F.sum(lit(amount)))
    return materialized, metrics["total"] or 0
