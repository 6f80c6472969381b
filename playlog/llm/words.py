"""Vectorized splitting of texts into lowercase words, without creating a Python object per word."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlog.llm.arrays import flatten_binary_array, span_hashes

# Splitting modes. A word is a run of characters from one group. Each group lists the initials of its Unicode
# categories: letters, marks, numbers, punctuation, symbols and controls. Whitespace belongs to no group.
LETTERS = ("LM",)
LETTERS_AND_DIGITS = ("LMN",)
WORDS_AND_SYMBOLS = ("LMN", "PSC")
NON_WHITESPACE = ("LMNPSC",)


class WordSpans(NamedTuple):
    """Word spans in lowercase UTF-8 ``data``. Text i contains the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)


def _code_point_group(code_point: int, groups: Sequence[str]) -> int:
    character = chr(code_point)
    category = "Z" if character.isspace() else unicodedata.category(character)[0]
    return next(
        (group_id for group_id, group in enumerate(groups, 1) if category in group), 0
    )


def _byte_groups(data: np.ndarray, groups: Sequence[str]) -> np.ndarray:
    """Map each byte to the 1-based group id of its character, or 0 if the character is in no group."""
    ascii_groups = bytes(
        _code_point_group(code_point, groups) for code_point in range(128)
    ).ljust(256, b"\0")
    group_ids = np.frombuffer(bytearray(data).translate(ascii_groups), np.uint8)
    positions = np.flatnonzero(data >= 0x80)
    if len(positions):
        non_ascii_bytes = data[positions]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct = np.flatnonzero(np.bincount(code_points))
        group_lookup = np.zeros(distinct[-1] + 1, np.uint8)
        group_lookup[distinct] = [
            _code_point_group(code_point, groups) for code_point in distinct.tolist()
        ]
        group_ids[positions] = group_lookup[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
    return group_ids


def split_words(texts: pa.Array, groups: Sequence[str]) -> WordSpans:
    """Split texts into lowercase words using one of the modes above. ``texts`` must not contain nulls."""
    data, offsets = flatten_binary_array(pc.utf8_lower(texts))
    byte_groups = _byte_groups(data, groups)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_groups[1:] != byte_groups[:-1]
    is_boundary[offsets] = True
    in_word = byte_groups != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))
