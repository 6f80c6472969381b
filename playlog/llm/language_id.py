"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A word in
any language's vocabulary is scored by its log frequency in each language. Other words back off to the mean
score of their longest n-grams found in the model. A text's score is the mean over its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count_distinct,
    get,
    lit,
    log,
    pmod,
    xxhash64,
)

from playlog.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    salt_hashes,
    span_hashes,
)
from playlog.llm.corpus import sanitize_text, working_space
from playlog.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    chunk_spans,
    iter_chunks,
    map_batches,
    ship_library,
)
from playlog.llm.words import LETTERS, WordSpans, split_words
from playlog.operators.columns import select_with_aliases
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

UNDETERMINED = "und"
WHOLE_WORD_ORDER = 0
# A feature unseen in a language is treated as this many times rarer than the minimum retained frequency.
UNSEEN_PENALTY = 10
MAX_LANGUAGES = 4096
MAX_MODEL_ENTRIES = 20_000_000


def _pad_words(words: WordSpans, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the words at ``indices``, each padded with a space on both sides."""
    lengths = words.ends[indices] - words.starts[indices]
    offsets = lengths_to_offsets(lengths + 2)
    data = words.data.take(
        concat_ranges(words.starts[indices] - 1, lengths + 2), mode="clip"
    )
    data[offsets[:-1]] = data[offsets[1:] - 1] = ord(" ")
    return data, offsets


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each hash and the position of one occurrence of each distinct hash."""
    codes, uniques = pd.factorize(hashes)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


class _PaddedWords:
    """Space-padded words for extracting whole-word and character n-gram features."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._data, self._offsets = data, offsets
        self._characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        self._first_character = np.searchsorted(self._characters, offsets)

    def features(
        self, word_ids: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of each n-gram in the given words, or of each whole word for order 0."""
        if order == WHOLE_WORD_ORDER:
            starts = self._offsets[word_ids]
            ends = self._offsets[word_ids + 1]
        else:
            char_starts = self._first_character[word_ids]
            char_ends = self._first_character[word_ids + 1]
            if order == 1:
                # Skip the padding: every language has the space unigram, so it would match words in any script.
                char_starts = char_starts + 1
                char_ends = char_ends - 1
            ngram_counts = np.maximum(char_ends - char_starts - order + 1, 0)
            word_ids = np.repeat(word_ids, ngram_counts)
            positions = concat_ranges(char_starts, ngram_counts)
            starts = self._characters[positions]
            ends = self._characters[positions + order]
        return word_ids, salt_hashes(span_hashes(self._data, starts, ends), order).view(
            np.int64
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sparse mapping from features to per-language weights.

    For each feature, ``knowers`` holds the ids of the languages that contain it, and ``gains`` holds its log
    frequency in each of them relative to an unseen feature.
    """

    languages: list[str]
    max_order: int
    features: np.ndarray
    offsets: np.ndarray
    knowers: np.ndarray
    gains: np.ndarray

    @cached_property
    def _rows(self) -> pd.Index:
        return pd.Index(self.features)

    def _word_gains(self, padded_words: _PaddedWords, n_words: int) -> np.ndarray:
        """Return a matrix of gains with one row per language and one column per word."""
        gains = np.zeros(len(self.languages) * n_words)
        unmatched = np.arange(n_words)
        for order in (WHOLE_WORD_ORDER, *range(self.max_order, 0, -1)):
            word_ids, features = padded_words.features(unmatched, order)
            rows = self._rows.get_indexer(features)
            word_ids = word_ids[rows >= 0]
            rows = rows[rows >= 0]
            n_matches = np.bincount(word_ids, minlength=n_words)
            n_languages = self.offsets[rows + 1] - self.offsets[rows]
            word_ids = np.repeat(word_ids, n_languages)
            entries = concat_ranges(self.offsets[rows], n_languages)
            np.add.at(
                gains,
                self.knowers[entries] * n_words + word_ids,
                self.gains[entries] / n_matches[word_ids],
            )
            unmatched = unmatched[n_matches[unmatched] == 0]
        return gains.reshape(len(self.languages), n_words)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict ``lang`` and ``score`` for each text. Texts must be non-null; see `detect_language`."""
        words = split_words(texts, LETTERS)
        codes, positions = _factorize_hashes(words.hashes())
        text_indices = parent_indices(words.per_text())
        # The extra row is a baseline language with no features. It comes last, so it loses every tie.
        means = np.zeros((len(self.languages) + 1, len(texts)))
        for row, gains in zip(
            means,
            self._word_gains(
                _PaddedWords(*_pad_words(words, positions)), len(positions)
            ),
        ):
            row[:] = np.bincount(text_indices, gains[codes], len(texts)) / np.maximum(
                words.per_text(), 1
            )
        is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        best = np.where(is_scorable, means.argmax(axis=0), len(self.languages))
        scores = is_scorable / np.exp(means - means.max(axis=0)).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def _count_words(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, 4 * CHUNK_BYTES):
        words = split_words(chunk["text"], LETTERS)
        language_ids = np.repeat(chunk["language"].to_numpy(), words.per_text())
        codes, positions = _factorize_hashes(salt_hashes(words.hashes(), language_ids))
        padded_words = to_binary_array(*_pad_words(words, positions))
        yield pa.record_batch(
            {
                "language": language_ids[positions],
                "text": padded_words,
                "n": np.bincount(codes),
            }
        )


def _count_features(batches: Batches, max_order: int) -> Batches:
    for chunk in iter_chunks(batches, row_bytes=0):
        padded_words = _PaddedWords(*flatten_binary_array(chunk["text"]))
        for order in range(max_order + 1):
            word_ids, features = padded_words.features(np.arange(len(chunk)), order)
            rows = pa.table(
                chunk.select(["language", "n"]).take(word_ids)
            ).append_column("feature", [features])
            counts = rows.group_by(
                ["language", "feature"], use_threads=False
            ).aggregate([("n", "sum")])
            yield from counts.append_column(
                "order", [np.full(len(counts), order)]
            ).to_batches()


def _sample_training_data(
    labelled: DataFrame, max_documents: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a sample of up to roughly ``max_documents`` texts per language.

    The sample's ``language`` column is an index into the returned list.
    """
    text_counts = labelled.groupBy("lang").agg(count_distinct(xxhash64("text")))
    sizes = sorted(text_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = [language for language, _ in sizes]
    language_id = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    sample_rates = lit([max_documents / size for _, size in sizes]).cast(
        "array<double>"
    )
    hash_fraction = pmod(xxhash64("text"), lit(2**52)) / 2**52
    indexed = select_with_aliases(labelled, "text", language=language_id.cast("int"))
    # Sample by text hash so that retries are deterministic. Duplicate texts count once.
    return (
        languages,
        indexed.where(hash_fraction < get(sample_rates, "language")).distinct(),
    )


def train_language_model(
    documents: DataFrame,
    max_documents_per_language: int = 10_000,
    min_frequency: float = 1e-5,
    max_order: int = 5,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train a model on distinct labelled texts, downsampled to roughly ``max_documents_per_language``.

    Words and n-grams with a relative frequency below ``min_frequency`` in their language and order are pruned.
    This caps the model at ``1 / min_frequency`` entries per language and order, regardless of corpus size.
    """
    labelled = select_with_aliases(
        documents, text=sanitize_text(text_column), lang=col(lang_column).cast("string")
    )
    with working_space(documents.sparkSession):
        languages, sample = _sample_training_data(
            labelled.dropna(subset="lang"), max_documents_per_language
        )
        word_counts = map_batches(
            sample, _count_words, "language int, text binary, n bigint"
        )
        word_counts = word_counts.groupBy("language", "text").agg(F.sum("n").alias("n"))
        schema = "language int, feature bigint, n_sum bigint, order bigint"
        counts = map_batches(
            word_counts, partial(_count_features, max_order=max_order), schema
        )
        counts = materialize(
            counts.groupBy("language", "order", "feature").agg(
                F.sum("n_sum").alias("n")
            )
        )
        totals = materialize(
            counts.groupBy("language", "order").agg(F.sum("n").alias("total"))
        )
        freq_ratio = col("n") / col("total") / min_frequency
        frequent = lookup_join(counts, totals, ["language", "order"]).where(
            freq_ratio >= 1
        )
        entries, n_entries = materialize_with_total(
            select_with_aliases(
                frequent,
                "feature",
                "language",
                gain=log(freq_ratio * UNSEEN_PENALTY).cast("float"),
            )
        )
        if n_entries > MAX_MODEL_ENTRIES:
            raise ValueError(
                f"a model of {n_entries} entries is too large to broadcast; raise min_frequency"
            )
        table = entries.toArrow().sort_by(
            [("feature", "ascending"), ("language", "ascending")]
        )
    features, n_languages = np.unique(table["feature"].to_numpy(), return_counts=True)
    language_ids = table["language"].to_numpy().astype(np.int64)
    gains = table["gain"].to_numpy()
    return LanguageModel(
        languages,
        max_order,
        features,
        lengths_to_offsets(n_languages),
        language_ids,
        gains,
    )


def detect_language(
    spark: SparkSession, text: Column | str, model: LanguageModel
) -> Column:
    """Return a struct column with the whole text's most likely ``lang`` and a ``score`` from 0 to 1.

    The score is that language's likelihood for an average word, normalized over the model's languages plus a
    baseline with no features, so mixed-language texts and unknown scripts score low. Ties are broken by
    language name. Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. No shuffle is required.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in chunk_spans(texts, 2 * CHUNK_BYTES):
                yield broadcast_model.value.predict(texts[span])

    return predict(sanitize_text(text))


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows whose text scores above ``min_score`` in one of the model's languages.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.where(sanitize_text(text_column).rlike(r"\p{L}"))
    return documents.where(
        detect_language(documents.sparkSession, text_column, model)["score"] > min_score
    )
