"""Byte-pair encoding (BPE) merges with a bucket queue, vectorised over the distinct pre-tokens of a batch.

The tokens form a linked list. Each merge rank has a bucket of the list positions at which that merge is possible,
and a hierarchical bitmap finds the lowest non-empty bucket. Deletion is lazy: entries invalidated by a neighbouring
merge are skipped when their bucket is popped. No step rescans a pre-token, so the cost per byte is no higher for a
million-byte pre-token than for a short one.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from vasculum.llm.arrays import lengths_to_offsets, find_run_starts

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions, keyed by ranks below ``limit``.

    A set bit in the first bitmap marks a non-empty bucket, and a set bit in each higher level marks a non-zero word
    in the level below. The top level is a single word.
    """

    def __init__(self, limit: int) -> None:
        self._limit = limit
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._bitmaps = [[0] * (limit // _WORD_BITS + 1)]
        while len(self._bitmaps[-1]) > 1:
            self._bitmaps.append([0] * (len(self._bitmaps[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks at or above the limit are ignored."""
        order = np.flatnonzero(ranks < self._limit)
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = find_run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._buckets:
                self._mark(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            lowest_set_bit = (bitmap[rank] & -bitmap[rank]).bit_length() - 1
            rank = rank * _WORD_BITS + lowest_set_bit
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] &= ~(1 << bit)
            if bitmap[index]:
                break


class MergeTable:
    """A lookup table from token pairs to merged tokens. A token's id is its rank; ``none`` is an unused sentinel id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.none = max(ranks.values()) + 1
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, results = zip(*sorted(merges), (np.iinfo(np.int64).max, self.none))
        self._pairs = np.array(pairs, np.int64)
        self._results = np.array(results, np.int32)

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the byte strings delimited by ``offsets`` and return the concatenated tokens and their offsets.

        Equivalent to repeatedly merging the lowest-ranked pair, taking the leftmost on ties.
        """
        # Sentinels separate the strings and pad both ends. They never take part in a merge.
        sentinel_positions = offsets + np.arange(len(offsets))
        tokens = np.insert(self._byte_tokens[data], offsets, self.none)
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = self._merged(tokens, np.roll(tokens, -1))
        queue = RankQueue(self.none)
        queue.push(pair_ranks, positions)

        while queue:
            rank, entries = queue.pop()
            valid_entries = np.sort(entries[pair_ranks[entries] == rank])
            if not len(valid_entries):
                continue
            left_pos = _drop_overlapping_pairs(
                valid_entries[find_run_starts(valid_entries)], next_pos
            )
            successors = next_pos[next_pos[left_pos]]
            prev_tokens = tokens[prev_pos[left_pos]]
            prev_tokens[1:][successors[:-1] == left_pos[1:]] = rank
            left_ranks = self._merged(prev_tokens, rank)
            right_ranks = self._merged(rank, tokens[successors])

            # A merge can create a lower-ranked pair, which must merge before the rest of this bucket in that string.
            creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
            if creates_lower_rank.any():
                queue.push(pair_ranks[valid_entries], valid_entries)
                ready = _mask_through_first_marked(
                    creates_lower_rank, np.searchsorted(sentinel_positions, left_pos)
                )
                left_pos = left_pos[ready]
                successors = successors[ready]
                left_ranks = left_ranks[ready]
                right_ranks = right_ranks[ready]

            right_pos = next_pos[left_pos]
            tokens[left_pos], tokens[right_pos], pair_ranks[right_pos] = (
                rank,
                self.none,
                self.none,
            )
            next_pos[left_pos], prev_pos[successors] = successors, left_pos
            pair_ranks[left_pos] = right_ranks
            pair_ranks[prev_pos[left_pos]] = left_ranks
            queue.push(
                np.concatenate([right_ranks, left_ranks]),
                np.concatenate([left_pos, prev_pos[left_pos]]),
            )

        is_token = tokens != self.none
        return tokens[is_token], lengths_to_offsets(is_token)[sentinel_positions]

    def _merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._results[indices], self.none
        )


def _drop_overlapping_pairs(left_pos: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each chain of overlapping pairs (as in ``aaaa``), starting with the first."""
    overlaps = next_pos[left_pos[:-1]] == left_pos[1:]
    if not overlaps.any():
        return left_pos
    indices = np.arange(len(left_pos))
    chain_starts = np.maximum.accumulate(
        np.where(np.insert(overlaps, 0, False), 0, indices)
    )
    return left_pos[(indices - chain_starts) % 2 == 0]


def _mask_through_first_marked(marked: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask selecting each group's elements up to and including its first marked one, or all if none is marked.

    ``groups`` must be sorted in ascending order.
    """
    marked_before = lengths_to_offsets(marked)[:-1]
    return marked_before == marked_before[np.searchsorted(groups, groups)]
