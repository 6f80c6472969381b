"""Pack related documents into training sequences using lexical retrieval.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization" (2023). Each
sequence starts from a seed document and is filled with its top unused BM25 neighbours from the whole corpus.

1. Documents are hash-partitioned into shards, and each shard is tokenized and indexed.
2. Seeds query the whole index in rounds, then claim their hits in order. A seed whose sequence is not full requests
   more hits in the next round. Only terms and document indices are transferred, and used documents are pruned from
   the index.
3. Once all unused documents fit in one shard, they are indexed together and queried sequentially.
4. Each shard slices its documents' token ids into the planned pieces.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from playlog.llm.arrays import to_binary_array, flatten_binary_array, lengths_to_offsets
from playlog.llm.bm25 import MAX_DOCUMENTS, ShardIndex
from playlog.llm.corpus import select_texts_by_id, working_space
from playlog.llm.corpus_index import (
    MAX_QUERIES,
    CorpusIndex,
    Segment,
    compute_corpus_statistics,
)
from playlog.llm.memo import TOKEN_ID_DTYPE
from playlog.llm.tasks import ROW_OVERHEAD_BYTES, iter_chunks, map_groups
from playlog.llm.tokenizer import DocumentEncoder, broadcast_encoder
from playlog.llm.words import LETTERS_AND_DIGITS, split_words
from playlog.session import overridden

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "seed_id bigint, ids binary"
)
# ``ids`` holds all of a shard's token ids, each ``id_bytes`` wide, compressed as one buffer.
SHARDS_SCHEMA = (
    "shard bigint, documents binary, postings binary, id_bytes bigint, ids binary"
)
ID_CODEC = "zstd"
# A planned piece starts ``left`` tokens before the end of the document at index ``place`` in ``shard``.
PLAN_COLUMNS = ("shard", "place", "left", "length", "sequence_id", "offset", "seed_id")
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", np.int64), ("n_tokens", np.uint32), ("n_bytes", np.uint32)]
)
SEQUENCES_PER_SHARD = 2**32
SHARDS_PER_FILE = 4
INITIAL_SEARCH_DEPTH = 32
HITS_PER_ROUND = 2**20
PIECES_PER_WRITE = 2**17


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the word count of each text."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    return words.hashes(), words.per_text()


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES


def _encode_shard(
    shard: pa.RecordBatch, encoder: DocumentEncoder
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat token ids and per-document counts in chunks, as encoding needs many times the text's memory."""
    pa.default_memory_pool().release_unused()
    for chunk in iter_chunks([shard]):
        ids, offsets = encoder.encode(chunk["text"])
        yield ids.astype(np.min_scalar_type(ids.max())), np.diff(offsets)


def _index_shard(shard: pa.RecordBatch, encoder: DocumentEncoder) -> pa.RecordBatch:
    shard = shard.sort_by("doc_id")
    ids, n_tokens = map(np.concatenate, zip(*_encode_shard(shard, encoder)))
    hashes, lengths = map(
        np.concatenate,
        zip(*(_hash_terms(chunk["text"]) for chunk in iter_chunks([shard]))),
    )
    documents = np.rec.fromarrays(
        [shard["doc_id"].to_numpy(), n_tokens, _sizes(shard["text"])], DOCUMENT_DTYPE
    )
    return pa.record_batch(
        {
            "shard": shard["shard"][:1],
            "documents": [documents.tobytes()],
            "postings": [
                Segment.of_shard(shard["shard"][0].as_py(), hashes, lengths).stored()
            ],
            "id_bytes": [ids.itemsize],
            "ids": [pa.compress(ids, ID_CODEC, asbytes=True)],
        }
    )


def compute_retrieval_order(
    index: ShardIndex, lengths: list[int], capacity: int
) -> np.ndarray:
    """Return the documents in packing order, each paired with the seed that retrieved it.

    The first document of a sequence is its seed, even if it carries over from the previous sequence. When a
    seed has no unused neighbours left, the first unused document becomes the seed for the rest of the sequence.
    """
    unused = np.ones(len(lengths), bool)
    fallback_seeds = (document for document in range(len(lengths)) if unused[document])
    order = []
    neighbours = iter(())
    seed = None
    offset = 0
    for _ in lengths:
        document = next(neighbours, None)
        if document is None:
            document = seed = next(fallback_seeds)
        unused[document] = False
        order.append((document, seed))
        if document == seed or offset == 0 or offset + lengths[document] > capacity:
            seed = document
            neighbours = index.neighbours(document, unused)
        offset = (offset + lengths[document]) % capacity
    return np.array(order)


@dataclass
class _SequenceBuffer:
    """A sequence being filled. Each piece is (document, tokens remaining at the piece's start, length, seed)."""

    seed: int
    room: int
    depth: int
    in_full: bool = False
    pieces: list[tuple[int, int, int, int]] = field(default_factory=list)


class _PackingPlanner:
    """Assigns every token to a position in a sequence. Holds only per-document metadata, not text."""

    def __init__(self, index: CorpusIndex, documents: np.ndarray, capacity: int):
        self._index = index
        self._documents = documents
        self._capacity = capacity
        self._left = documents["n_tokens"].copy()
        self._unused = np.ones(len(documents), bool)
        self._n_indexed = math.inf
        self._n_sequences = [0] * len(index.firsts)
        self._planned, self._overflowed = [], []
        self._mixed = _SequenceBuffer(0, capacity, 0)

    def _close(self, buffer: _SequenceBuffer) -> None:
        shard = int(self._index.firsts.searchsorted(buffer.seed, "right")) - 1
        sequence_id = shard * SEQUENCES_PER_SHARD + self._n_sequences[shard]
        offset = 0
        self._n_sequences[shard] += 1
        for document, remaining, length, seed in buffer.pieces:
            self._planned.append(
                (document, remaining, length, sequence_id, offset, seed)
            )
            offset += length

    def _take(self, buffer: _SequenceBuffer, document: int) -> None:
        """Append as much of a document as fits. Any overflow stays unused and gets priority as a seed."""
        remaining = int(self._left[document])
        length = min(remaining, buffer.room)
        buffer.pieces.append((document, remaining, length, buffer.seed))
        buffer.room -= length
        self._left[document], self._unused[document] = (
            remaining - length,
            remaining > length,
        )
        if remaining > length:
            self._overflowed.append(document)
        if not buffer.room:
            self._close(buffer)

    def _mix(self, document: int, remaining: int, length: int, seed: int) -> None:
        """Append a piece to the buffer shared by multiple seeds, starting a new sequence whenever it fills."""
        while length:
            part_length = min(length, self._mixed.room)
            self._mixed.pieces.append((document, remaining, part_length, seed))
            self._mixed.room -= part_length
            remaining = remaining - part_length
            length = length - part_length
            if not self._mixed.room:
                self._close(self._mixed)
                self._mixed = _SequenceBuffer(0, self._capacity, 0)

    def _opened(self, n_seeds: int, depth: int) -> Iterator[_SequenceBuffer]:
        """Yield buffers for up to ``n_seeds`` seeds: overflowed documents first, then evenly spaced unused ones."""
        unused = np.flatnonzero(self._unused)
        fallback_seeds = unused[:: max(len(unused) // max(n_seeds, 1), 1)][
            :n_seeds
        ].tolist()
        seeds = [
            seed
            for seed in dict.fromkeys(self._overflowed + fallback_seeds)
            if self._unused[seed]
        ]
        self._overflowed = seeds[n_seeds:]
        for seed in seeds[:n_seeds]:
            while self._unused[seed]:
                self._take(buffer := _SequenceBuffer(seed, self._capacity, depth), seed)
            if buffer.room:
                yield buffer

    def _compact(self, buffers: list[_SequenceBuffer]) -> None:
        """Compact the index initially and whenever half of it is used, retaining the seeds of open buffers."""
        needed = self._unused.copy()
        needed[[buffer.seed for buffer in buffers]] = True
        if 2 * needed.sum() <= self._n_indexed:
            self._index, self._n_indexed = self._index.compacted(needed), needed.sum()

    def _wave(
        self, buffers: list[_SequenceBuffer]
    ) -> tuple[list[_SequenceBuffer], int]:
        """Run one retrieval round. Return the buffers to retry and the number with no neighbours left."""
        buffers, pending, n_exhausted = (
            sorted(buffers, key=lambda buffer: buffer.seed),
            [],
            0,
        )
        queries = map(
            np.array,
            zip(*((buffer.seed, buffer.in_full, buffer.depth) for buffer in buffers)),
        )
        for buffer, hits in zip(
            buffers, self._index.neighbours(*queries, self._unused)
        ):
            for document in hits[self._unused[hits]].tolist():
                self._take(buffer, document)
                if not buffer.room:
                    break
            else:
                if len(hits) == buffer.depth:
                    buffer.depth = min(4 * buffer.depth, HITS_PER_ROUND)
                    pending.append(buffer)
                elif not buffer.in_full:
                    buffer.in_full = True
                    pending.append(buffer)
                else:
                    n_exhausted += 1
                    for piece in buffer.pieces:
                        self._mix(*piece)
        return pending, n_exhausted

    def _drained(self) -> pa.Table:
        document, *columns, seed = (
            np.array(self._planned, np.int64).reshape(-1, 6).T.copy()
        )
        shard, self._planned = (
            self._index.firsts.searchsorted(document, "right") - 1,
            [],
        )
        local_index = document - self._index.firsts[shard]
        return pa.table(
            [shard, local_index, *columns, self._documents["doc_id"][seed]],
            names=PLAN_COLUMNS,
        )

    def plan(self, shard_bytes: int) -> Iterator[pa.Table]:
        """Yield the planned pieces of all documents in tables of bounded size."""
        buffers, n_exhausted = [], 0
        while (
            exceeds_shard := self._documents["n_bytes"].sum(where=self._unused)
            > shard_bytes
        ) or buffers:
            if exceeds_shard:
                n_sequences = int(self._left.sum()) / self._capacity
                # Leave half the tokens as candidates. Seeds without neighbours consume few, so allow extra seeds.
                n_seeds = min(
                    math.ceil(n_sequences / 2) + 4 * n_exhausted, MAX_QUERIES
                ) - len(buffers)
                depth = INITIAL_SEARCH_DEPTH + 2 * math.ceil(
                    self._unused.sum() / n_sequences
                )
                buffers += self._opened(max(n_seeds, 0), depth)
            if buffers:
                self._compact(buffers)
                n_queries = max(
                    np.searchsorted(
                        np.cumsum([buffer.depth for buffer in buffers]), HITS_PER_ROUND
                    ),
                    1,
                )
                pending, n_exhausted = self._wave(buffers[:n_queries])
                buffers = pending + buffers[n_queries:]
            if len(self._planned) >= PIECES_PER_WRITE:
                yield self._drained()
        if len(leftover := np.flatnonzero(self._unused)):
            lengths = self._left[leftover].tolist()
            # The retrieval order assumes it starts on a sequence boundary, so append the unfinished sequence last.
            unfinished, self._mixed = self._mixed, _SequenceBuffer(0, self._capacity, 0)
            for document, seed in compute_retrieval_order(
                self._index.subset(leftover), lengths, self._capacity
            ):
                self._mix(
                    leftover[document],
                    lengths[document],
                    lengths[document],
                    leftover[seed],
                )
            for piece in unfinished.pieces:
                self._mix(*piece)
        self._close(self._mixed)
        yield self._drained()


def _slice_shard(shard: pa.Table, plan: pa.Table) -> pa.Table:
    [shard_row] = shard.to_pylist()
    documents = np.frombuffer(shard_row["documents"], DOCUMENT_DTYPE)
    id_bytes = shard_row["id_bytes"]
    offsets = lengths_to_offsets(documents["n_tokens"])
    ids = np.frombuffer(
        pa.decompress(shard_row["ids"], int(offsets[-1]) * id_bytes, ID_CODEC),
        f"u{id_bytes}",
    )
    local_index, remaining, length = (
        plan[name].to_numpy() for name in ("place", "left", "length")
    )
    doc_tokens = np.diff(offsets)[local_index]
    tokens = np.concatenate(
        [
            ids[start:][:n]
            for start, n in zip(offsets[local_index + 1] - remaining, length)
        ],
        dtype=TOKEN_ID_DTYPE,
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"][local_index],
            "start": doc_tokens - remaining,
            "length": length,
            "doc_tokens": doc_tokens,
            "sequence_id": plan["sequence_id"],
            "offset": plan["offset"],
            "seed_id": plan["seed_id"],
            "ids": to_binary_array(tokens, lengths_to_offsets(length)),
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    shard_bytes: int = 6 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of related text.

    Returns one row per piece. A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at
    ``start``, and is placed at ``offset`` in ``sequence_id``. Its ``ids`` are encoded as little-endian uint32,
    and ``seed_id`` is the document whose query retrieved it. Sequence ids are unique but not consecutive.

    Every sequence is full except one. A shard holds about ``shard_bytes`` of text, which bounds task memory
    but does not restrict the neighbour search. The texts are read twice, and shuffled and tokenized once.

    Null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    # Hash partitioning gives uneven shards, so target half of the index's document limit.
    shard_bytes = min(shard_bytes, MAX_DOCUMENTS * ROW_OVERHEAD_BYTES // 2)

    def index_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        return _index_shard(shard, encoder.value)

    with working_space(spark) as checkpoint:
        texts = select_texts_by_id(documents, id_column, text_column)
        n_bytes = texts.select(
            F.sum(octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        if not n_bytes:
            return spark.createDataFrame([], PIECES_SCHEMA)
        n_shards = math.ceil(n_bytes / shard_bytes)
        sharded_texts = texts.withColumn(
            "shard", pmod(xxhash64("doc_id"), lit(n_shards))
        )
        # Limit rows per file: each row is several megabytes, and Parquet would read all of a file's rows at once.
        with overridden(
            spark, "spark.sql.files.maxRecordsPerFile", str(SHARDS_PER_FILE)
        ):
            shards = checkpoint(
                map_groups(sharded_texts, "shard", index_shard, SHARDS_SCHEMA)
            )

        metadata = shards.select("shard", "documents").toArrow().sort_by("shard")
        metadata_bytes, offsets = flatten_binary_array(
            metadata["documents"].combine_chunks()
        )
        shard_starts = (
            offsets[
                np.searchsorted(metadata["shard"].to_numpy(), np.arange(n_shards + 1))
            ]
            // DOCUMENT_DTYPE.itemsize
        )
        segments = shards.select("postings")
        index = CorpusIndex(
            segments,
            shard_starts,
            spark.sparkContext.broadcast(compute_corpus_statistics(segments)),
        )
        plan_tables = _PackingPlanner(
            index, metadata_bytes.view(DOCUMENT_DTYPE), capacity
        ).plan(shard_bytes)
        plan = reduce(
            DataFrame.union,
            (checkpoint(spark.createDataFrame(table)) for table in plan_tables),
        )
    return (
        shards.drop("postings")
        .groupBy("shard")
        .cogroup(plan.groupBy("shard"))
        .applyInArrow(_slice_shard, PIECES_SCHEMA)
    )
