"""Vectorized pre-tokenization that lowercases words and splits them into letters, digits and symbols.

Only plain words are split: those whose characters never combine and lowercase the same in every Unicode version.
"""

import codecs
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlog.llm.arrays import flatten_binary_array, concat_ranges
from playlog.llm.words import WordSpans

NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Cyrillic and Chinese letters, plus ASCII except for symbols that start a contraction or an added token.
PLAIN_WORD_PATTERN = "^[!-&(-;=-~À-ÖØ-öø-įı-žЀ-џ一-龥]*$"
# Exclusive upper bound on the code points of plain characters.
CODE_POINT_LIMIT = 0xA000

SPACE, SIGN, LETTER, DIGIT, NOT_PLAIN = range(5)
# Byte-level vocabularies map visible bytes to their Latin-1 characters and the rest to code points from 256 up.
NON_PRINTABLE_BYTES = [n for n in range(256) if n == 0x20 or not chr(n).isprintable()]
BYTE_TO_UNICODE = "".join(
    chr(256 + NON_PRINTABLE_BYTES.index(n) if n in NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


def supports_fast_pre_tokenization(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer splits plain words into the same pre-tokens as `pre_tokenize_texts`."""
    return (
        tokenizer_config.get("normalizer")
        == {"type": "Sequence", "normalizers": NORMALIZERS}
        and tokenizer_config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": PRE_TOKENIZERS}
        and all(
            "<" in token["content"]
            for token in tokenizer_config.get("added_tokens", ())
        )
    )


def is_plain_word(words: pa.Array) -> pa.Array:
    """Return a boolean mask of the words that match `PLAIN_WORD_PATTERN`."""
    return pc.match_substring_regex(words, PLAIN_WORD_PATTERN)


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and lowercase offset.

    Only plain characters have an offset, and lowercasing them preserves their UTF-8 byte length.
    """
    classes = np.full(CODE_POINT_LIMIT + 1, NOT_PLAIN, np.uint8)
    case_offsets = np.zeros(CODE_POINT_LIMIT + 1, "<i4")
    classes[list(string.whitespace.encode())] = SPACE
    for n in np.flatnonzero(
        is_plain_word(pa.array(map(chr, range(CODE_POINT_LIMIT))))
    ).tolist():
        classes[n] = LETTER if chr(n).isalpha() else DIGIT if chr(n).isdigit() else SIGN
        case_offsets[n] = ord(chr(n).lower()) - n
    return classes, case_offsets


def _lowercase_and_classify(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes with plain characters lowercased, and the character class of each byte."""
    class_lookup, case_offsets = _characters()
    data = raw | (raw - ord("A") < len(string.ascii_uppercase)).view(np.uint8) * (
        ord("a") - ord("A")
    )
    classes = np.frombuffer(
        bytearray(raw).translate(class_lookup[:256].tobytes()), np.uint8
    )
    positions = np.flatnonzero(raw >= 0x80)
    non_ascii = raw.take(positions)
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<i4")
    classes[positions] = class_lookup.take(code_points, mode="clip").take(
        np.cumsum(non_ascii >= 0xC0) - 1
    )
    lowercased = code_points + case_offsets.take(code_points, mode="clip")
    data[positions] = np.frombuffer(
        lowercased.astype("<i4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return data, classes


def pre_tokenize_texts(texts: pa.Array) -> WordSpans:
    """Lowercase each plain word and split it into letter runs, symbol runs and single digits.

    Words are delimited by ASCII whitespace. Non-plain words are left unchanged.
    """
    raw, offsets = flatten_binary_array(texts)
    data, classes = _lowercase_and_classify(raw)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == DIGIT)
    is_boundary[offsets] = True
    in_word = classes != SPACE
    if len(
        non_plain_starts := np.flatnonzero((classes == NOT_PLAIN) & is_boundary[:-1])
    ):
        is_word_boundary = np.ones_like(is_boundary)
        is_word_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_word_boundary[offsets] = True
        word_bounds = np.flatnonzero(is_word_boundary)
        word_indices = (
            np.unique(word_bounds.searchsorted(non_plain_starts, "right")) - 1
        )
        to_restore = concat_ranges(
            word_bounds[word_indices],
            word_bounds[word_indices + 1] - word_bounds[word_indices],
        )
        data[to_restore], is_boundary[to_restore] = raw.take(
            to_restore
        ), is_word_boundary.take(to_restore)
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def to_byte_level(pre_tokens: list[str]) -> list[str]:
    """Convert pre-tokens to their byte-level vocabulary representation. They must not contain spaces."""
    text, _ = codecs.charmap_decode(
        " ".join([*pre_tokens, ""]).encode(), "strict", BYTE_TO_UNICODE
    )
    return text.split(BYTE_TO_UNICODE[0x20])[:-1]
