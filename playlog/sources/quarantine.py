"""Quarantine storage for rejected rows, including the rejection reason and raw content."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quarantine:
    """A folder with one table per kind of rejected row, each partitioned by batch."""

    spark: SparkSession
    path: str

    def put(self, kind: str, batch: str, rejects: DataFrame) -> None:
        """Write a batch's rejected rows idempotently: rerunning the batch overwrites its partition."""
        partition_path = f"{self.path}/{kind}/batch={batch}"
        observation = Observation()
        rejects.observe(observation, count("*").alias("rows")).write.mode(
            "overwrite"
        ).parquet(partition_path)
        log.info("set aside %d rows in %s", observation.get["rows"], partition_path)

    def read(self, kind: str) -> DataFrame:
        """Read all rejected rows of the given kind, including the ``batch`` partition column."""
        return self.spark.read.parquet(f"{self.path}/{kind}")
