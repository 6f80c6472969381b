"""Binary token files with Elias-Fano encoded document boundaries.

File layout, in order and little-endian:

1. the concatenated token ids of its documents, 16 bits each if the vocabulary fits and 32 otherwise, so a
   trainer can memory-map them from offset 0;
2. the n + 1 boundaries of its n documents, as an `EliasFano` sequence;
3. the doc_ids relative to the first doc_id, as a second `EliasFano` sequence;
4. the `FOOTER`.

An output folder is complete once its ``manifest``, a Parquet table listing the files in order, is committed.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playlog.llm.arrays import to_binary_array, lengths_to_offsets, run_offsets
from playlog.llm.corpus import select_texts_by_id, working_space
from playlog.llm.elias_fano import EliasFano
from playlog.llm.memo import TOKEN_ID_DTYPE
from playlog.llm.tasks import CHUNK_BYTES, Batches, iter_chunks, map_batches
from playlog.llm.tokenizer import broadcast_encoder
from playlog.sources import files

MAGIC = b"EFTOKEN1"
# Fields: first doc_id, token count, byte sizes of the two sequences, bytes per token id, magic number.
FOOTER = struct.Struct("<qQQQB8s")
MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, n_documents bigint, n_tokens bigint"
)
DOCUMENTS_PER_READ = 512
TOKENS_PER_READ = 2**20
# Minimum tokens counted per document towards the file size limit, since boundaries are buffered until the file ends.
MIN_TOKENS_COUNTED = 256

EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _write_file(
    path: str, batches: Iterable[EncodedBatch], id_bytes: int
) -> tuple[int, int, int]:
    """Stream (doc_ids, ids, offsets) batches to a file. Return its first doc_id, document count and token count."""
    file_system, target = _resolve_path(path)
    doc_ids, lengths = [], []
    with file_system.open_output_stream(target) as stream:
        for batch_doc_ids, ids, offsets in batches:
            stream.write(ids.astype(f"<u{id_bytes}"))
            doc_ids.append(batch_doc_ids.copy())
            lengths.append(np.diff(offsets))
        doc_ids, boundaries = np.concatenate(doc_ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        sequences = [
            EliasFano.encode(values).to_bytes()
            for values in (boundaries, doc_ids - doc_ids[0])
        ]
        stream.write(b"".join(sequences))
        stream.write(
            FOOTER.pack(
                doc_ids[0], boundaries[-1], *map(len, sequences), id_bytes, MAGIC
            )
        )
    return int(doc_ids[0]), len(doc_ids), int(boundaries[-1])


class TokenFile:
    """Random-access reader for a token file. Only the two Elias-Fano sequences are held in memory."""

    def __init__(self, path: str):
        file_system, target = _resolve_path(path)
        self._file = file_system.open_input_file(target)
        footer = self._file.read_at(
            FOOTER.size, max(self._file.size() - FOOTER.size, 0)
        )
        if len(footer) < FOOTER.size or not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{path} is not a complete token file")
        (
            self._first_doc_id,
            n_tokens,
            boundary_bytes,
            doc_id_bytes,
            self._id_bytes,
            _,
        ) = FOOTER.unpack(footer)
        sequences = self._file.read_at(
            boundary_bytes + doc_id_bytes, n_tokens * self._id_bytes
        )
        self._boundaries = EliasFano.from_bytes(sequences[:boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(sequences[boundary_bytes:])

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._doc_ids.size

    def read(self, start_index: int, count: int = 1) -> EncodedBatch:
        """Return doc_ids, flat token ids and file-relative boundaries for ``count`` documents from ``start_index``."""
        indices = np.arange(start_index, start_index + count + 1)
        boundaries = self._boundaries.take(indices).astype(np.int64)
        doc_ids = self._doc_ids.take(indices[:-1]).astype(np.int64) + self._first_doc_id
        start, end = boundaries[[0, -1]] * self._id_bytes
        ids = np.frombuffer(
            self._file.read_at(end - start, start), f"<u{self._id_bytes}"
        )
        return doc_ids, ids.astype(TOKEN_ID_DTYPE), boundaries

    def scan(self, n_tokens: int = TOKENS_PER_READ) -> Iterator[EncodedBatch]:
        """Yield all documents in order, in batches of up to about ``n_tokens`` tokens. Documents are never split."""
        for base_index in range(0, len(self), DOCUMENTS_PER_READ):
            starts = self._boundaries.take(
                np.arange(base_index, min(base_index + DOCUMENTS_PER_READ, len(self)))
            )
            for start, end in pairwise(run_offsets(starts // n_tokens).tolist()):
                yield self.read(base_index + start, end - start)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 2**28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new folder in ascending doc_id order.

    The texts are range-partitioned in a single shuffle. Each task attempt writes its own files, and the manifest
    lists only those from attempts that Spark accepted, so retries cannot corrupt or duplicate data.
    The folder must be empty or absent, and on a file system that Arrow can access from every executor.

    Null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    spark = documents.sparkSession
    if files.list_modification_times(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.create_folder(spark, folder)
    folder, encoder = files.qualify_path(spark, folder), broadcast_encoder(
        spark, tokenizer_path, end_id
    )
    id_bytes = 2 if encoder.value.n_ids <= 2**16 else 4

    def encode_with_file_index(batches: Batches) -> Iterator[tuple[int, EncodedBatch]]:
        n_tokens = 0
        for chunk in iter_chunks(batches, min(8 * CHUNK_BYTES, tokens_per_file)):
            ids, offsets = encoder.value.encode(chunk["text"])
            yield n_tokens // tokens_per_file, (
                chunk["doc_id"].to_numpy(),
                ids,
                offsets,
            )
            n_tokens += max(len(ids), MIN_TOKENS_COUNTED * len(chunk))

    def write_partition(batches: Batches) -> Batches:
        for file_index, group in groupby(
            encode_with_file_index(batches), lambda item: item[0]
        ):
            name = f"{TaskContext.get().partitionId():06}-{file_index:04}-{uuid.uuid4().hex}.tokens"
            first_doc_id, n_documents, n_tokens = _write_file(
                f"{folder}/{name}", (batch for _, batch in group), id_bytes
            )
            entry = {
                "file": name,
                "first_doc_id": first_doc_id,
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    with working_space(spark):
        texts = select_texts_by_id(documents, id_column, text_column)
        manifest = map_batches(
            texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id"),
            write_partition,
            MANIFEST_SCHEMA,
        )
        start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col("n_tokens")
        manifest.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file``, where ``start`` is the total token count of all preceding files."""
    return spark.read.schema(f"{MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian uint32 bytes, regardless of their width in the file.
    """
    folder, manifest = files.qualify_path(spark, folder), read_manifest(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenFile(f"{folder}/{entry['file']}") as file:
                for doc_ids, ids, bounds in file.scan():
                    span_columns = {
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                    }
                    packed_ids = to_binary_array(ids, bounds - bounds[0])
                    yield pa.record_batch(
                        {"doc_id": doc_ids, **span_columns, "ids": packed_ids}
                    )

    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return map_batches(
        partitioned_by_file,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
