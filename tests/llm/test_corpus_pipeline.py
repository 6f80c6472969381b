"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from playlog.sources.scratch import materialize
from tests.llm.support import library_ids, generate_text, with_conflicting_columns
from tests.support.frames import make_df, values

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_applies_and_preserves_clean_documents(spark):
    rng = random.Random(0)
    clean_texts = {
        n: generate_text(rng, 150, "ka lo mi ne su" if n < 5 else "sch ung ei ber ü")
        for n in range(10)
    }
    unique_text = generate_text(rng, 100, "ka lo mi ne su")
    dirty_texts = {
        10: None,
        11: "12345 %%%",
        12: "東京 大阪",
        13: clean_texts[0],
        14: clean_texts[1].replace(" ", " extra ", 1),
        15: f"{unique_text}|{clean_texts[2][:400]}",
        16: clean_texts[3][:300],
    }
    rows = [
        (n, text, "aa" if n < 5 else "bb", "web", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [(n, text, None, None, None) for n, text in dirty_texts.items()] + [
        rows[4],
        (None, *rows[5][1:]),
    ]
    docs_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, "unused"))
        )
    language_filtered_df, near_deduped_df, substring_deduped_df, packed_df = results

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert values(language_filtered_df, "doc_id") == [
        None,
        *sorted([*clean_texts, 4]),
        13,
        14,
        15,
        16,
    ]
    assert values(near_deduped_df, "doc_id") == [*clean_texts, 15, 16]
    expected = {**clean_texts, 15: f"{unique_text}|"}
    assert values(substring_deduped_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected.items()
    ]
    assert values(packed_df.groupBy("doc_id").sum("length")) == [
        (n, len(library_ids(t))) for n, t in expected.items()
    ]
    for doc_id, start, length, checksum in values(
        packed_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(
            np.array(library_ids(expected[doc_id])[start : start + length], "<u4")
        )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    make_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == []
