"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playlog.llm.arrays import flatten_binary_array
from playlog.llm.memo import (
    TOKEN_ID_DTYPE,
    TokenCache,
    encode_word_lists,
    pack_token_ids,
)
from playlog.llm.pre_tokens import (
    is_plain_word,
    supports_fast_pre_tokenization,
    pre_tokenize_texts,
    to_byte_level,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Sample text used to detect whether whitespace or word position affects a tokenizer's ids.
PROBE_TEXT = " Two  words,\tthen\nabcdefghijklmnopqrstuvwxyz 12 3.5 it 's\r\n\n\v\f - - e ́ naïve 東京 end "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


class DocumentEncoder:
    """Encodes whole texts without adding special tokens, then appends ``end_id`` to each.

    A tokenizer that drops whitespace gives a word the same ids regardless of position. In that case words are
    cached and only cache misses go through the library, which is several times faster. Other tokenizers receive
    whole texts. If the pre-tokenization rules are known, "Word", "word," and "(word)" share the cached ids for
    their letters.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A Spark task has one core, but the library would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> TokenCache | None:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            token.isalpha() or any(map(str.isspace, token)) for token in added_tokens
        ):
            return None
        per_word_ids = [
            token_id
            for ids in self._encode_words(PROBE_TEXT.split())
            for token_id in ids
        ]
        return (
            TokenCache() if [per_word_ids] == self._encode_texts([PROBE_TEXT]) else None
        )

    @cached_property
    def _cuts_words(self) -> bool:
        return supports_fast_pre_tokenization(json.loads(self._definition))

    @property
    def n_ids(self) -> int:
        """The largest possible token id plus one."""
        return max(self._end_id, *self._tokenizer.get_vocab().values()) + 1

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, skipping normalization and pre-tokenization for those that contain only a-z."""
        is_plain = [
            word.isascii() and word.isalpha() and word.islower() for word in words
        ]
        fallback_ids = iter(
            self._encode_texts(
                [word for word, plain in zip(words, is_plain) if not plain]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(word)] if plain else next(fallback_ids)
            for word, plain in zip(words, is_plain)
        ]

    def _encode_parts(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens, passing those of plain words directly to the tokenizer model."""
        is_plain = np.asarray(is_plain_word(pa.array(pre_tokens, pa.string()))).tolist()
        fallback_ids = iter(
            self._encode_texts(
                [part for part, plain in zip(pre_tokens, is_plain) if not plain]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(part)] if plain else next(fallback_ids)
            for part, plain in zip(to_byte_level(pre_tokens), is_plain)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        if self._memo and self._cuts_words:
            *spans, text_offsets = pre_tokenize_texts(texts)
            data, byte_offsets = flatten_binary_array(
                self._memo.look_up_spans(*spans, self._encode_parts)
            )
            ids = data.view(TOKEN_ID_DTYPE)
            offsets = byte_offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize
        elif self._memo:
            look_up = partial(self._memo.look_up, encode=self._encode_words)
            ids, offsets = encode_word_lists(pc.ascii_split_whitespace(texts), look_up)
        else:
            rows = [
                pack_token_ids(self._encode_texts([text])) for text in texts.to_pylist()
            ]
            data, offsets = flatten_binary_array(
                pa.chunked_array(rows, pa.binary()).combine_chunks()
            )
            ids = data.view(TOKEN_ID_DTYPE)
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Broadcast:
    """Broadcast a `DocumentEncoder`, so each Python worker builds it once and reuses its word cache across tasks."""
    return spark.sparkContext.broadcast(
        DocumentEncoder(Path(tokenizer_path).read_text("utf-8"), end_id)
    )
