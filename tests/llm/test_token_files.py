"""Tests for Elias-Fano encoding and token file round trips."""

import math
import random
import shutil
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playlog.llm.elias_fano import EliasFano
from playlog.llm.queries import WORD_TOKENIZER_FILE
from playlog.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from playlog.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_text,
    unpacked,
    with_edge_case_ids,
)
from tests.support.frames import values


def round_trip(numbers: list[int]) -> list[int]:
    sequence = EliasFano.from_bytes(
        EliasFano.encode(np.array(numbers, np.uint64)).to_bytes()
    )
    return sequence.take(np.arange(len(numbers))[::-1]).tolist()[::-1]


@given(st.lists(st.integers(0, 20)) | st.lists(st.integers(0, 2**64 - 1)))
def test_sorted_sequences_round_trip(numbers):
    assert round_trip(sorted(numbers)) == sorted(numbers)


def test_select_handles_all_zero_and_all_one_blocks():
    numbers = [0] * 3000 + [5, 2**40] + [2**41] * 3000
    assert round_trip(numbers) == numbers


def test_encoded_size_is_near_theoretical_minimum():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 3000, 100_000))
    min_bits_per_value = math.log2(math.e * boundaries[-1] / len(boundaries))
    assert (
        8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
        < min_bits_per_value + 1
    )


def test_rejects_unsorted_sequence_and_out_of_range_index():
    with pytest.raises(ValueError, match="must not decrease"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).take([2])


@pytest.mark.usefixtures("without_coalescing")
@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_documents_round_trip_in_id_order(spark, tmp_path, end_id, id_type):
    rng = random.Random(0)
    output_dir = tmp_path / "token files"
    sample_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 50)) for _ in range(300)),
    ]
    texts = dict(
        zip(
            [
                -(2**63),
                2**63 - 1,
                *rng.sample(range(-(10**6), 10**6), len(sample_texts) - 2),
            ],
            sample_texts,
        )
    )
    corpus_df = documents(spark, with_edge_case_ids(texts))
    write_token_files(
        corpus_df,
        str(output_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id,
        tokens_per_file=1000,
    )

    tokens_by_doc = {
        doc_id: library_ids(texts[doc_id], end_id=end_id) for doc_id in sorted(texts)
    }
    manifest_rows = values(
        read_manifest(spark, str(output_dir)), "start", "file", "n_tokens"
    )
    memmaps = [
        np.memmap(output_dir / name, id_type, "r", shape=n_tokens)
        for _, name, n_tokens in manifest_rows
    ]
    assert len(manifest_rows) > 8 and np.concatenate(memmaps).tolist() == sum(
        tokens_by_doc.values(), []
    )
    with TokenFile(str(output_dir / manifest_rows[0][1])) as file:
        assert file.read(1)[1].tolist() == list(tokens_by_doc.values())[1]

    # Simulate an orphan file left by a task attempt on a lost executor.
    shutil.copy(output_dir / manifest_rows[0][1], output_dir / "abandoned.tokens")
    actual = [
        (*row[:3], unpacked(row[3]))
        for row in values(read_token_files(spark, str(output_dir)))
    ]
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert actual == [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]


def test_limits_tokens_per_batch_and_documents_per_file(spark, tmp_path):
    texts = ["a " * 999] * 10 + [""] * 3000
    corpus_df = documents(spark, list(enumerate(texts)))
    write_token_files(
        corpus_df,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
        tokens_per_file=2**18,
    )

    batches = []
    for _, name, n_documents in values(
        read_manifest(spark, str(tmp_path)), "start", "file", "n_documents"
    ):
        assert n_documents <= 2048
        with TokenFile(str(tmp_path / name)) as file:
            batches += file.scan(n_tokens=2000)
    doc_ids, token_ids, _ = zip(*batches)
    assert max(map(len, token_ids)) == 2000
    assert np.concatenate(doc_ids).tolist() == list(range(len(texts)))
    assert np.concatenate(token_ids).tolist() == [
        token for text in texts for token in library_ids(text)
    ]


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    write_token_files(*write_args)
    assert values(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_rejects_truncated_file(tmp_path):
    (tmp_path / "cut.tokens").write_bytes(bytes(100))
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(str(tmp_path / "cut.tokens"))
