"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from vasculum.llm.arrays import (
    lengths_to_offsets,
    expand_list_indices,
    flatten_to_bytes,
)

_SPACE = 0x20

# Byte translation tables that lowercase A-Z and map word separators to a space.
SPLIT_AT_WHITE_SPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it."""
    data, offsets = flatten_to_bytes(texts)
    normalized = (
        np.insert(data, offsets, _SPACE).tobytes().translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T

    # Read each word in 8-byte chunks, and hash each chunk with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) // 8
    word_idx, chunk_idx = expand_list_indices(chunk_counts)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    remaining_bytes = ends[word_idx] - chunk_starts
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    chunks = (
        uint64_view[chunk_starts] & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = np.add.reduceat(
        _mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` word hashes along the last axis."""
    n_windows = word_hashes.shape[-1] - width + 1
    combined = word_hashes[..., :n_windows]
    for offset in range(1, width):
        combined = (
            combined * _GOLDEN_RATIO_64 + word_hashes[..., offset : offset + n_windows]
        )
    return _mix64(combined)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat int64 array of each text's distinct shingle hashes, and each text's offsets into it.

    A text with fewer than ``width`` words has a single shingle of all its words. A text with no words has none.
    """
    word_hashes, word_offsets = hash_words(texts, SPLIT_AT_WHITE_SPACE)
    word_counts = np.diff(word_offsets)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width - 1), 0)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, shingle_idx = expand_list_indices(shingle_counts)
    shingles = hash_windows(padded, width)[
        word_offsets[text_idx] + text_idx * (width - 1) + shingle_idx
    ].view(np.int64)

    for start, end in pairwise(lengths_to_offsets(shingle_counts)):
        shingles[start:end].sort()
    is_distinct = (shingle_idx == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_distinct], lengths_to_offsets(
        np.bincount(text_idx[is_distinct], minlength=len(texts))
    )
