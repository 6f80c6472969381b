"""Reference implementations that compute expected results by brute force or with third-party libraries."""

import base64
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import tiktoken

from playlog.llm.byte_bpe import SPLIT_PATTERN
from playlog.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import reference_connected_components


def reference_substring_dedup(texts: dict, window_size: int) -> list[tuple]:
    """Return (id, removed spans, remaining bytes) per document by tracking every sliding window seen."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        rows.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, is_dup in zip(data, duplicate_mask) if not is_dup),
            )
        )
    return rows


def reference_near_dedup(texts: dict) -> list[tuple]:
    """Return (id, cluster id, keep flag) per document, using 5-word shingles and multiset Jaccard >= 0.8."""

    def count_shingles(text):
        words = (text or "").lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    pairs = (
        pair
        for pair in combinations(bags, 2)
        if not bags[pair[0]].keys().isdisjoint(bags[pair[1]])
    )
    edges = (
        (a, b)
        for a, b in pairs
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    )
    return sorted(
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in reference_connected_components(bags, edges).items()
    )


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    """Load a BPE ranks file as a tiktoken encoding."""
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
