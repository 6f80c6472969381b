"""Utilities for running NumPy and Arrow code in Spark tasks with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, spark_partition_id, struct

from playlog.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    run_offsets,
)
from playlog.sources import files
from playlog.sources.scratch import get_checkpoint_folder

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2**20
ROW_OVERHEAD_BYTES = 256
SLICE_LENGTH = 2**14
TASKS_PER_SUM = 512

_ship_lock = threading.Lock()


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors via a zip archive in the shared checkpoint folder."""
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    archive_name = f"{package.name}-{sc.applicationId}.zip"
    with _ship_lock:
        # If the package is not a directory, it was submitted as an archive and is already on the executors.
        if not package.is_dir() or any(
            added_file.endswith(archive_name) for added_file in sc.listFiles
        ):
            return
        path = files.qualify_path(
            spark, f"{get_checkpoint_folder(spark)}/{archive_name}"
        )
        file_system, target = files.resolve_hadoop_path(spark, path)
        with closing(file_system.create(target, False)) as stream:
            stream.write(_zip_package(package))
        sc.addPyFile(path)


def chunk_spans(
    texts: pa.Array, chunk_bytes: int, row_bytes: int = ROW_OVERHEAD_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` without splitting a text. Even an empty text counts as ``row_bytes``."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + row_bytes
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(row_sizes)[:-1] // chunk_bytes).tolist()
    ):
        yield slice(start, end)


def iter_chunks(
    batches: Batches,
    chunk_bytes: int = CHUNK_BYTES,
    row_bytes: int = ROW_OVERHEAD_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for span in chunk_spans(batch["text"], chunk_bytes, row_bytes):
            yield batch[span]


def as_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert a non-empty table to a single record batch."""
    return pa.concat_batches(table.to_batches())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        # Python workers are reused across jobs, and Arrow's memory pool would otherwise hold its peak allocation.
        pa.default_memory_pool().release_unused()
        yield from func(batches)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_library(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(as_batch(group)))

    return df.groupBy(key).applyInArrow(process_group, schema)


def visit_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    func: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``func`` to each block present in both.

    A task holds the build side (``resident``) of one block in memory at a time. The probe side (``visitor``)
    can be arbitrarily large and is streamed in batches of at most ``batch_size`` rows.
    """
    combined = build_df.select("block", struct("*").alias("resident")).unionByName(
        probe_df.select("block", struct("*").alias("visitor")), allowMissingColumns=True
    )

    def split_batches(batches: Batches) -> Iterator[tuple[int, str, pa.RecordBatch]]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            is_probe = np.asarray(batch["visitor"].is_valid())
            for start, end in pairwise(run_offsets(blocks, is_probe).tolist()):
                side = "visitor" if is_probe[start] else "resident"
                records = pa.RecordBatch.from_struct_array(batch[side][start:end])
                for offset in range(0, len(records), batch_size):
                    yield blocks[start], side, records.slice(offset, batch_size)

    def process_partition(batches: Batches) -> Batches:
        build_block, build_batch = None, None
        for (block, side), group in groupby(
            split_batches(batches), lambda item: item[:2]
        ):
            side_batches = (records for _, _, records in group)
            if side == "resident":
                build_block = block
                build_batch = pa.concat_batches(list(side_batches))
            elif block == build_block:
                yield from func(build_batch, side_batches)

    build_side_first = combined.repartition("block").sortWithinPartitions(
        "block", col("visitor").isNotNull()
    )
    return map_batches(build_side_first, process_partition, schema)


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray | None], length: int
) -> np.ndarray:
    """Return the element-wise sum of the fixed-length float arrays that ``func`` computes per partition.

    The arrays are shuffled in slices and aggregated in two stages, so only the total is collected to the driver.
    """
    bounds = np.append(np.arange(0, length, SLICE_LENGTH), length)
    schema = "start bigint, numbers binary"

    def compute_slices(batches: Batches) -> Batches:
        if (values := func(batches)) is not None:
            slices = to_binary_array(values.astype(np.float32), bounds)
            yield pa.record_batch({"start": bounds[:-1], "numbers": slices})

    def sum_slices(group: pa.RecordBatch) -> pa.RecordBatch:
        slices = (
            flatten_binary_array(group["numbers"])[0]
            .view(np.float32)
            .reshape(len(group), -1)
        )
        sums = slices.sum(axis=0, dtype=np.float64).astype(np.float32)
        return pa.record_batch(
            {"start": group["start"][:1], "numbers": [sums.tobytes()]}
        )

    group_key = floor(spark_partition_id() / TASKS_PER_SUM) * length + col("start")
    partial_sums = map_groups(
        map_batches(df, compute_slices, schema).withColumn("team", group_key),
        "team",
        sum_slices,
        schema,
    )
    total = np.zeros(length, np.float32)
    for start, values in map_groups(
        partial_sums, "start", sum_slices, schema
    ).collect():
        total[start : start + SLICE_LENGTH] = np.frombuffer(values, np.float32)
    return total
