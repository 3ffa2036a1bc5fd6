"""SimHash fingerprints of sliding windows, and exact search by Hamming distance."""

from collections.abc import Collection, Iterator

import numpy as np

from vasculum.llm.arrays import (
    lengths_to_offsets,
    expand_list_indices,
    iter_chunk_slices,
)

_BITS = 64
_BLOCKS = 4
_BLOCK_VALUES = 1 << _BITS // _BLOCKS
_WINDOW_BATCH_SIZE = 1 << 14
_PAIR_BATCH_SIZE = 1 << 18


def iter_window_fingerprints(
    word_hashes: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(size, start, fingerprints)`` batches of consecutive windows, covering every window of every size.

    A fingerprint bit is set if it is set in more than half of the window's word hashes. A window's bit counts are
    the difference of two prefix sums, so the cost does not depend on the window size.
    """
    counter_dtype = np.min_scalar_type(max(sizes))
    for start in range(0, len(word_hashes), _WINDOW_BATCH_SIZE):
        batch = word_hashes[start : start + _WINDOW_BATCH_SIZE + max(sizes) - 1]
        # Several counters are packed into each uint64. Carries between them cancel out in the differences.
        bits = np.unpackbits(np.insert(batch, 0, 0).view(np.uint8)).astype(
            counter_dtype, copy=False
        )
        prefix_sums = np.cumsum(
            bits.view(np.uint64).reshape(len(batch) + 1, -1), axis=0
        )
        for size in sizes:
            if size <= len(batch):
                bit_counts = (
                    prefix_sums[size:][:_WINDOW_BATCH_SIZE]
                    - prefix_sums[:-size][:_WINDOW_BATCH_SIZE]
                ).view(counter_dtype)
                yield size, start, np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """An index for finding all stored fingerprints within Hamming distance ``radius`` of a query.

    Two such fingerprints differ by at most ``radius // 4`` bits in one of their four blocks, so each is indexed under
    all block values within that distance (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
    hashing", 2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(bucket_keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and stored fingerprint indices of each pair within the radius, at most once per block.

        Pairs are compared and yielded in batches so that a large bucket does not exhaust memory.
        """
        for block, (occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            bucket_starts = offsets.take(bucket_keys := block[hits])
            bucket_sizes = offsets[1:].take(bucket_keys) - bucket_starts
            for batch in iter_chunk_slices(bucket_sizes, _PAIR_BATCH_SIZE):
                hit_idx, bucket_pos = expand_list_indices(bucket_sizes[batch])
                query_idx = hits[batch][hit_idx]
                stored_idx = entries[bucket_starts[batch][hit_idx] + bucket_pos]
                within_radius = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints[stored_idx]
                    )
                    <= self._radius
                )
                if within_radius.any():
                    yield query_idx[within_radius], stored_idx[within_radius]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
