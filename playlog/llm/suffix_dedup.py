"""Deduplicate long substrings across a corpus using longest previous factors, keeping the first occurrence.

A window is a substring of ``min_length`` bytes. It duplicates an earlier one if and only if the longest previous
factor at its start is at least that long. This needs no corpus-wide suffix array, as long as equal windows land in
the same shard. Suffixes are therefore sharded by their anchor (minimizer), the minimum hash of the shorter substrings
in their window (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004):

1. Consecutive windows with the same anchor form a segment. Anchors are counted using one row per segment.
2. A segment with a unique anchor has no duplicates. Only the bytes of the other segments are shuffled.
3. Each shard sorts its suffixes and computes their longest previous factors.
4. A skewed anchor, too frequent for one shard, is salted across several. The first occurrences in each shard are
   reprocessed with longer anchors, eventually the whole window, until no anchor is skewed.

Hashes are only used for partitioning. Windows are compared by their bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from playlog.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    to_binary_array,
    sliding_uint64,
    flatten_binary_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from playlog.llm.corpus import (
    disable_broadcast,
    deduplicate_by_id,
    assign_group_partition,
    select_texts_by_id,
    select_texts,
    sanitize_text,
    working_space,
)
from playlog.llm.previous_factors import longest_previous_factors, build_suffix_array
from playlog.llm.tasks import Batches, iter_chunks, map_batches, map_groups
from playlog.operators.columns import select_with_aliases
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

# Number of candidate anchor positions per window in the first passes. Later passes use a single position.
ANCHOR_WINDOW_SIZES = (64, 8)
PIECE_BYTES = 2**16

ANCHORS_SCHEMA = "doc_id bigint, origin bigint, start int, n_windows int, anchor bigint"
SEGMENTS_SCHEMA = (
    "shard bigint, is_split boolean, doc_id bigint, origin bigint, text binary"
)
# A run of windows from ``origin`` to ``end``. ``text`` is set for unresolved runs and empty for duplicates.
RUNS_SCHEMA = "doc_id bigint, origin bigint, end bigint, text binary"


def _split_into_pieces(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into binary pieces of bounded size, overlapping so that each window is in exactly one piece."""
    last_window = octet_length("text").cast("bigint") - min_length
    origins = when(last_window >= 0, sequence(lit(0), last_window, lit(PIECE_BYTES)))
    binary_texts = select_with_aliases(texts, "doc_id", text=col("text").cast("binary"))
    piece = substring(
        "text", col("origin").cast("int") + 1, PIECE_BYTES + min_length - 1
    )
    return select_with_aliases(
        binary_texts.withColumn("origin", explode(origins)),
        "doc_id",
        "origin",
        text=piece,
    )


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from ``width`` to ``target_width``, at most doubling each time."""
    while width < target_width:
        step = min(width, target_width - width)
        width += step
        yield step


def _find_segment_starts(
    data: np.ndarray, min_length: int, places: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the anchor's position differs from the previous window's."""
    anchor_length = min_length - places + 1
    initial_width = min(anchor_length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - initial_width + 1]
        & LOW_BYTE_MASKS[initial_width]
    )
    for step in _doubling_steps(initial_width, anchor_length):
        hashes = (
            hashes[:-step] * np.uint64(pow(int(GOLDEN_GAMMA), step, 2**64))
            + hashes[step:]
        )
    anchors = hashes
    for step in _doubling_steps(1, places):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    is_start = np.ones(len(anchors) + 1, bool)
    is_start[1:-1] = (anchors[1:] != anchors[:-1]) | (
        anchors[:-1] == hashes[: len(anchors) - 1]
    )
    return anchors, is_start


def _find_anchors(batches: Batches, min_length: int, places: int) -> Batches:
    for chunk in iter_chunks(batches, 2 * PIECE_BYTES, row_bytes=0):
        data, offsets = flatten_binary_array(chunk["text"])
        anchors, is_start = _find_segment_starts(data, min_length, places)
        past_last_window = offsets[1:] - min_length + 1
        is_start[offsets[:-1]] = is_start[past_last_window] = True
        bounds = np.flatnonzero(is_start)
        piece_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_piece = bounds[:-1] < past_last_window[piece_indices]
        starts = bounds[:-1][in_piece]
        piece_indices = piece_indices[in_piece]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(piece_indices),
                "origin": chunk["origin"].take(piece_indices),
                "start": (starts - offsets[piece_indices]).astype(np.int32),
                "n_windows": np.diff(bounds)[in_piece].astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
            }
        )


def _plan_segments(
    pieces: DataFrame, min_length: int, places: int, shard_segments: int
) -> DataFrame:
    """Assign shards to ``segments`` with a recurring anchor and group them by piece, omitting pieces with none."""
    with working_space(pieces.sparkSession) as checkpoint:
        find_anchors = partial(_find_anchors, min_length=min_length, places=places)
        anchors = materialize(map_batches(pieces, find_anchors, ANCHORS_SCHEMA))
        counts = anchors.groupBy("anchor").count().filter("count > 1")
        recurring, n_segments = materialize_with_total(counts, col("count"))
        n_partitions = ceil(col("count") / shard_segments)
        partition = assign_group_partition(
            "anchor", struct("doc_id", "origin", "start"), n_partitions
        )
        shard = pmod(partition, lit(max(math.ceil(n_segments / shard_segments), 1)))
        segment = struct(
            "start",
            "n_windows",
            shard.alias("shard"),
            (n_partitions > 1).alias("is_split"),
        )
        by_piece = lookup_join(anchors, recurring, ["anchor"]).groupBy(
            "doc_id", "origin"
        )
        return checkpoint(by_piece.agg(collect_list(segment).alias("segments")))


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _extract_segments(batches: Batches, min_length: int) -> Batches:
    for chunk in iter_chunks(batches, 2 * PIECE_BYTES, row_bytes=0):
        data, offsets = flatten_binary_array(chunk["text"])
        piece_indices = parent_indices(chunk["segments"].value_lengths().to_numpy())
        starts, n_windows, shards, is_split = chunk["segments"].flatten().flatten()
        starts = starts.to_numpy()
        lengths = n_windows.to_numpy() + min_length - 1
        yield pa.record_batch(
            {
                "shard": shards,
                "is_split": is_split,
                "doc_id": chunk["doc_id"].take(piece_indices),
                "origin": chunk["origin"].to_numpy()[piece_indices] + starts,
                "text": _extract_substrings(
                    data, offsets[piece_indices] + starts, lengths
                ),
            }
        )


def _find_shard_duplicates(shard: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return runs of duplicate windows in this shard, plus unresolved runs that may have a match in another."""
    shard = shard.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
    data, offsets = flatten_binary_array(shard["text"])
    n_windows = np.diff(offsets) - min_length + 1
    window_starts = concat_ranges(offsets[:-1], n_windows)
    segment_indices = parent_indices(n_windows)
    is_duplicate = (
        longest_previous_factors(
            *build_suffix_array(data, window_starts, min_length), at_least=min_length
        )
        > 0
    )

    run_bounds = run_offsets(segment_indices, is_duplicate)
    should_emit = (
        is_duplicate[run_bounds[:-1]]
        | np.asarray(shard["is_split"])[segment_indices[run_bounds[:-1]]]
    )
    run_starts = run_bounds[:-1][should_emit]
    lengths = np.diff(run_bounds)[should_emit] + min_length - 1
    starts = window_starts[run_starts]
    segment_indices = segment_indices[run_starts]
    is_duplicate = is_duplicate[run_starts]
    origins = (
        shard["origin"].to_numpy()[segment_indices] + starts - offsets[segment_indices]
    )
    unresolved_texts = _extract_substrings(
        data, starts, np.where(is_duplicate, 0, lengths)
    )
    doc_ids = shard["doc_id"].take(segment_indices)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "origin": origins,
            "end": origins + lengths,
            "text": unresolved_texts,
        }
    )


def _merge_overlapping_spans(runs: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping runs into a sorted ``removed`` array of spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("origin")
    # Runs never share a window, so a run that starts later also ends later.
    is_new_span = col("origin") > lag("end", 1, -1).over(doc_window)
    cumulative_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_runs = runs.withColumn("is_apart", is_new_span).withColumn(
        "span", count_if("is_apart").over(cumulative_window)
    )
    spans = numbered_runs.groupBy("doc_id", "span").agg(
        F.min("origin").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def _find_duplicate_spans(
    texts: DataFrame, min_length: int, shard_segments: int
) -> DataFrame:
    if min_length < 1 or shard_segments < 2:
        raise ValueError(
            "a window needs at least one byte, and a shard at least two segments"
        )
    with working_space(texts.sparkSession) as checkpoint:
        pieces, duplicate_runs = _split_into_pieces(texts, min_length), []
        is_unresolved = octet_length("text") > 0
        for places in chain(ANCHOR_WINDOW_SIZES, repeat(1)):
            plan = _plan_segments(
                pieces, min_length, min(places, 2 * min_length // 3 + 1), shard_segments
            )
            extract = partial(_extract_segments, min_length=min_length)
            segments = map_batches(
                pieces.join(disable_broadcast(plan), ["doc_id", "origin"]),
                extract,
                SEGMENTS_SCHEMA,
            )
            runs = map_groups(
                segments,
                "shard",
                partial(_find_shard_duplicates, min_length=min_length),
                RUNS_SCHEMA,
            )
            runs, n_unresolved = materialize_with_total(runs, is_unresolved.cast("int"))
            duplicate_runs.append(runs.filter(~is_unresolved).drop("text"))
            if not n_unresolved:
                return checkpoint(
                    _merge_overlapping_spans(reduce(DataFrame.union, duplicate_runs))
                )
            pieces = runs.filter(is_unresolved).drop("end")


def _join_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    joined = df.join(disable_broadcast(spans), "doc_id", "left")
    return joined.withColumn("removed", coalesce("removed", array()))


def _iter_retained_parts(chunk: pa.RecordBatch) -> Iterator[list[bytes]]:
    for text, spans in zip(
        chunk["text"].cast(pa.binary()).to_pylist(), chunk["removed"].to_pylist()
    ):
        bounds = [
            0,
            *(span[endpoint] for span in spans for endpoint in ("start", "end")),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_spans_from_bytes(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        retained = pa.array(map(b"".join, _iter_retained_parts(chunk)), pa.binary())
        yield chunk.select(["doc_id", "removed"]).append_column("kept", retained)


def _remove_spans_from_texts(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        retained = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_retained_parts(chunk)
        ]
        yield chunk.select(["others"]).append_column(
            "text", pa.array(retained, pa.string())
        )


def remove_duplicate_spans(
    documents: DataFrame,
    min_length: int = 100,
    shard_segments: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings are
    matched against the original input, may overlap their earlier occurrence, and never span documents.
    ``shard_segments`` bounds task memory and does not affect the result.

    Returns one row per ``doc_id`` with the maximal ``removed`` spans (``start`` and ``end`` byte offsets) and
    the ``kept`` bytes. Null text is treated as empty. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    texts = select_texts_by_id(documents, id_column, text_column)
    texts_with_spans = _join_spans(
        texts, _find_duplicate_spans(texts, min_length, shard_segments)
    )
    schema = (
        "doc_id bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return map_batches(texts_with_spans, _remove_spans_from_bytes, schema)


def deduplicate_substrings(
    documents: DataFrame,
    min_length: int = 100,
    shard_segments: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with what `remove_duplicate_spans` retains (possibly nothing), preserving other columns.

    Partially removed multi-byte characters are dropped entirely, so the text remains valid UTF-8.
    """
    documents = deduplicate_by_id(documents, id_column, sanitize_text(text_column))
    spans = _find_duplicate_spans(
        select_texts(documents, id_column, text_column), min_length, shard_segments
    )
    passthrough = struct("*").withField(text_column, lit(""))
    df = select_with_aliases(
        documents,
        doc_id=col(id_column).cast("bigint"),
        others=passthrough,
        text=sanitize_text(text_column),
    )
    deduplicated = map_batches(
        _join_spans(df, spans),
        _remove_spans_from_texts,
        df.drop("doc_id").schema.toNullable().toDDL(),
    )
    return select_with_aliases(
        deduplicated, row=col("others").withField(text_column, col("text"))
    ).select("row.*")
