"""Test corpora and vectors. All text is synthetic and includes deliberate edge cases."""

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playlog.llm.queries import END_OF_DOCUMENT_ID, WORD_TOKENIZER_FILE
from playlog.llm.tokenizer import resolve_tokenizer_path
from tests.support.frames import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t",
    "a",
    "12 34 !?",
    "it's IT'S we'll 'twas\r\n\r\n  two  spaces \n",
    "naïve Ünïcödé İstanbul ΣΟΦΟΣ J̌ e ́ 東京 🎸🎸 no break em\u0085line",
    "nul\0byte \x1c\x1f unit <|endoftext|>after",
    "x" * 5000,
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "count",
    "ids",
    "kept",
    "node",
    "others",
    "removed",
    "row",
    "score",
    "shard",
    "vector",
)
INVALID_VECTORS = (
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po du ve"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows, coalesced to two partitions, with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, vector, label) rows, with conflicting columns added."""
    return with_conflicting_columns(
        make_df(
            spark, "vec_id bigint, embedding array<float>, label int", rows
        ).coalesce(2)
    )


def with_edge_case_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Add rows that must not affect results: an exact duplicate, a duplicate id with empty text, and a null id."""
    doc_id, text = next(item for item in texts.items() if item[1])
    return [*texts.items(), (doc_id, text), (doc_id, ""), (None, text)]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def cosine_similarity_matrix(vectors) -> np.ndarray:
    vectors = np.asarray(vectors, np.float32).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def library_ids(
    text: str | None, name: str = WORD_TOKENIZER_FILE, end_id: int = END_OF_DOCUMENT_ID
) -> list[int]:
    """Encode the full text with the tokenizers library and append ``end_id``."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
