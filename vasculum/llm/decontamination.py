"""Benchmark decontamination: detect benchmark items that have leaked into documents.

Each text is scanned in full with a sliding window of each item's size. Windows whose SimHash is within a Hamming
radius of an item's become candidates and are verified with an exact weighted-shingle similarity. No radius covers
every truncated or edited copy, so the windows around an item's rarest shingles are also searched, which guarantees
no false negatives. The documents are never shuffled: the benchmark is broadcast in blocks of bounded size.

Words are lowercased runs of letters, marks and digits, so matching ignores case, punctuation and whitespace.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, concat, expr, sort_array

from vasculum.llm.arrays import (
    lengths_to_offsets,
    expand_list_indices,
    to_list_array,
    iter_chunk_slices,
    find_run_starts,
    iter_text_slices,
)
from vasculum.llm.frames import checkpoint_and_clean_shuffle, make_temp_column_name
from vasculum.llm.shingles import SPLIT_AT_PUNCTUATION, hash_windows, hash_words
from vasculum.llm.simhash import HammingIndex, iter_window_fingerprints
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import RunningAggregate, partition_ordered_groups
from vasculum.sources.scratch import release

_LEAKS_SCHEMA = "array<struct<item_id: bigint, first_word: bigint, words: bigint, similarity: double>>"
_SLICE_BYTES = 1 << 21
_CANDIDATES_AT_ONCE = 1 << 18
_VERIFY_BATCH_WORDS = 1 << 19
_FILTER_BITS = 22
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    A window's similarity to an item is the fraction of the item's shingle weight that it contains, and must be at
    least ``threshold`` to count as a leak. A shingle that occurs in n distinct items has weight 1/n, which
    down-weights shared prompt templates.

    Window sizes are item sizes rounded down to ``size_bits`` significant bits, so items of similar size share a
    pass, and each item is indexed at every window offset. A SimHash match within ``radius`` of 64 bits lets the
    search skip verifying lower-scoring windows in the same text. Neither setting affects recall.

    The benchmark is searched in blocks of ``block_words`` words plus at most one item. This does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    radius: int = 7
    size_bits: int = 3
    block_words: int = 500_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.size_bits, self.block_words, self.radius + 1)
            < 1
            or self.threshold <= 0
        ):
            raise ValueError(f"out of range: {self}")

    def window_size(self, item_size: int) -> int:
        dropped_bits = max(item_size.bit_length() - self.size_bits, 0)
        return item_size >> dropped_bits << dropped_bits


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    column: str = "leaks",
) -> DataFrame:
    """Add or replace ``column`` with the items of ``benchmark`` (``item_id``, ``text``) found in each ``text``.

    The column is a sorted array with one struct per item: ``item_id`` and the best window's ``first_word``
    (zero-based), length in ``words`` and ``similarity``. Rows are processed independently, so document ids and
    duplicate rows have no effect. A null or empty text has no leaks, and an item without words matches nothing. An
    item shorter than a shingle must match in full. Benchmark rows are deduplicated, and a null ``item_id`` is
    reported as null.
    """
    items = _build_weighted_items(benchmark, config)
    result = docs = docs.withColumn(column, array().cast(_LEAKS_SCHEMA))
    for iteration, (block_id,) in enumerate(items.select("block").distinct().collect()):
        if iteration:
            docs, previous_docs = checkpoint_and_clean_shuffle(result), docs
            release(previous_docs)
        block_leaks = _find_block_leaks(items.filter(col("block") == block_id), config)
        result = docs.withColumn(column, sort_array(concat(column, block_leaks)))
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``with_leaks`` finds no leaks."""
    leaks_col = make_temp_column_name("leaks")
    return (
        with_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return hash_words(pc.utf8_lower(cleaned_texts), SPLIT_AT_PUNCTUATION)


def _build_weighted_items(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each benchmark item's ``item_id``, hashed ``words``, shingle ``weights`` and ``block``."""

    @arrow_udf("array<bigint>")
    def hash_words_udf(texts: pa.Array) -> pa.Array:
        words, text_offsets = _hash_normalized_words(texts)
        return to_list_array(words.view(np.int64), text_offsets)

    items = checkpoint_and_clean_shuffle(
        benchmark.select(
            col("item_id").cast("bigint"), hash_words_udf("text").alias("words")
        )
        .filter("size(words) > 0")
        .distinct()
        .withColumn("wording", expr("sha2(string(words), 256)"))
    )
    width = config.shingle_words
    shingles_sql = f"transform(sequence(1, greatest(size(words) - {width - 1}, 1)), start -> slice(words, start, {width}))"
    shingles = items.dropDuplicates(["wording"]).selectExpr(
        "wording", f"posexplode({shingles_sql}) AS (place, shingle)"
    )
    weights = (
        join_hot(
            shingles,
            shingles.groupBy("shingle").agg(
                expr("1 / count(DISTINCT wording) AS weight")
            ),
            "shingle",
        )
        .groupBy("wording")
        .agg(expr("sort_array(collect_list(struct(place, weight))).weight AS weights"))
    )
    running_totals = partition_ordered_groups(
        join_hot(items, weights, "wording"), [], ["wording", "item_id"]
    ).with_running(before=RunningAggregate("sum", "size(words)"))
    return checkpoint_and_clean_shuffle(
        running_totals.result().selectExpr(
            "*", f"before DIV {config.block_words} AS block"
        )
    )


def _find_block_leaks(block: DataFrame, config: LeakSearchConfig) -> Column:
    broadcast_items = block.sparkSession.sparkContext.broadcast(
        block.select("item_id", "words", "weights").toArrow()
    )

    @arrow_udf(_LEAKS_SCHEMA)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ItemIndex(broadcast_items.value, config)
        for batch in batches:
            yield from map(index.leaks, iter_text_slices(batch, _SLICE_BYTES))

    return find_leaks_udf("text")


def _batch_candidates(candidates: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine small candidate arrays into larger sorted, deduplicated batches for verification."""
    buffer, buffered_count = [], 0
    for chunk in candidates:
        if buffered_count >= _CANDIDATES_AT_ONCE:
            yield np.unique(np.concatenate(buffer, axis=1), axis=1)
            buffer, buffered_count = [], 0
        buffer.append(chunk)
        buffered_count += chunk.shape[1]
    if buffered_count:
        yield np.unique(np.concatenate(buffer, axis=1), axis=1)


def _get_covered_positions(ends: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted, distinct positions in the ranges of ``length`` ending at the sorted ``ends`` (inclusive)."""
    new_position_counts = np.minimum(np.diff(ends, prepend=ends[0] - length), length)
    range_idx, offset = expand_list_indices(new_position_counts)
    return (ends - new_position_counts + 1)[range_idx] + offset


class _ItemIndex:
    """Per-task search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        self._search = config
        self._ids = items["item_id"].combine_chunks()
        self._words = [
            words.values.to_numpy().view(np.uint64) for words in items["words"]
        ]
        self._weights = [weights.values.to_numpy() for weights in items["weights"]]
        self._sizes = np.array([len(words) for words in self._words])

        windows_by_size = defaultdict(list)
        for item_idx, words in enumerate(self._words):
            for size, start, fingerprints in iter_window_fingerprints(
                words, [config.window_size(len(words))]
            ):
                window_offsets = start + np.arange(len(fingerprints))
                windows_by_size[size].append(
                    (
                        fingerprints,
                        np.full(len(window_offsets), item_idx),
                        window_offsets,
                    )
                )
        self._by_size = {}
        for size, chunks in windows_by_size.items():
            fingerprints, item_indices, window_offsets = map(
                np.concatenate, zip(*chunks)
            )
            self._by_size[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                window_offsets,
            )

        keys_by_width = defaultdict(list)
        for item_idx, words in enumerate(self._words):
            keys = self._key_shingles(item_idx)
            keys_by_width[min(config.shingle_words, len(words))].append(
                (keys, np.full(len(keys), item_idx))
            )
        self._by_width = {
            width: tuple(map(np.concatenate, zip(*chunks)))
            for width, chunks in keys_by_width.items()
        }
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        for keys, _ in self._by_width.values():
            self._may_be_key[keys >> (64 - _FILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _hash_normalized_words(texts)
        simhash_matches = self._best(
            self._candidates(words, text_offsets), words, text_offsets
        )
        windows, similarity = self._best(
            self._contenders(*simhash_matches, words, text_offsets), words, text_offsets
        )

        leak_indices = np.flatnonzero(similarity >= self._search.threshold)
        leak_indices = leak_indices[np.argsort(windows[1, leak_indices])]
        item_idx, text_idx, start = windows[:, leak_indices]
        clipped_start = np.maximum(start, text_offsets[text_idx])
        clipped_end = np.minimum(
            start + self._sizes[item_idx], text_offsets[text_idx + 1]
        )
        leak_structs = pa.StructArray.from_arrays(
            [
                self._ids.take(item_idx),
                clipped_start - text_offsets[text_idx],
                clipped_end - clipped_start,
                similarity[leak_indices],
            ],
            names=["item_id", "first_word", "words", "similarity"],
        )
        return to_list_array(
            leak_structs,
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        )

    def _candidates(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield SimHash candidates as three-row arrays: item index, text index and the item's start in ``words``."""
        for size, chunk_start, fingerprints in iter_window_fingerprints(
            words, self._by_size
        ):
            index, item_indices, window_offsets = self._by_size[size]
            for window_idx, entry_idx in index.search(fingerprints):
                start = chunk_start + window_idx
                text_idx = np.searchsorted(text_offsets, start, side="right") - 1
                yield np.stack(
                    [
                        item_indices[entry_idx],
                        text_idx,
                        start - window_offsets[entry_idx],
                    ]
                )[:, start + size <= text_offsets[text_idx + 1]]

    def _shingles(self, item_idx: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item's sorted, distinct shingle hashes with their counts and weights."""
        shingles = hash_windows(
            self._words[item_idx],
            min(self._search.shingle_words, self._sizes[item_idx]),
        )
        unique_shingles, first_positions, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        return unique_shingles, counts, self._weights[item_idx][first_positions]

    def _key_shingles(self, item_idx: int) -> np.ndarray:
        """Return the item's highest-weight shingles, at least one of which a window needs to reach the threshold."""
        item_shingles, counts, weights = self._shingles(item_idx)
        weight_order = np.argsort(weights, kind="stable")
        cumulative_weights = np.cumsum((counts * weights)[weight_order])
        return item_shingles[
            weight_order[
                cumulative_weights / cumulative_weights[-1]
                >= self._search.threshold - _ROUNDING_TOLERANCE
            ]
        ]

    def _key_places(
        self, words: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each item with key shingles in ``words``, their sorted positions and all shingles of that width."""
        for width, (keys, item_indices) in self._by_width.items():
            if width > len(words):
                continue
            shingles = hash_windows(words, width)
            positions = np.flatnonzero(
                self._may_be_key[shingles >> (64 - _FILTER_BITS)]
            )
            positions = positions[np.argsort(shingles[positions])]
            starts, ends = (
                shingles[positions].searchsorted(keys, side)
                for side in ("left", "right")
            )
            matched_keys = np.flatnonzero(starts < ends)
            for item_keys in np.split(
                matched_keys, find_run_starts(item_indices[matched_keys])
            )[1:]:
                key_idx, offset = expand_list_indices(
                    ends[item_keys] - starts[item_keys]
                )
                yield item_indices[item_keys[0]], np.sort(
                    positions[starts[item_keys][key_idx] + offset]
                ), shingles

    def _contenders(
        self,
        simhash_windows: np.ndarray,
        similarity: np.ndarray,
        words: np.ndarray,
        text_offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield a superset of the windows that reach both the threshold and their text's best SimHash match score.

        Every such window contains a key shingle. Prefix sums that count every repeated shingle give an upper bound
        on its similarity.
        """
        for item_idx, positions, shingles in self._key_places(words):
            item_shingles, counts, weights = self._shingles(item_idx)
            span = counts.sum()
            nearby_positions = _get_covered_positions(
                positions + span - 1, 2 * span - 1
            )
            nearby_shingles = shingles.take(nearby_positions, mode="clip")
            lookup_idx = item_shingles.searchsorted(nearby_shingles).clip(
                max=len(item_shingles) - 1
            )
            prefix_sums = (
                np.insert(
                    np.cumsum(
                        weights[lookup_idx]
                        * (item_shingles[lookup_idx] == nearby_shingles)
                    ),
                    0,
                    0,
                )
                / (counts * weights).sum()
            )

            min_similarity = np.full(len(text_offsets), self._search.threshold, float)
            item_slice = slice(
                *simhash_windows[0].searchsorted([item_idx, item_idx + 1])
            )
            np.maximum.at(
                min_similarity, simhash_windows[1, item_slice], similarity[item_slice]
            )

            text_indices = np.searchsorted(text_offsets, positions, side="right") - 1
            # Each position adds only the windows that contain it but not the previous position in the same text.
            new_window_counts = np.minimum(np.diff(positions, prepend=0), span)
            new_window_counts[find_run_starts(text_indices)] = span
            for chunk in iter_chunk_slices(new_window_counts, _CANDIDATES_AT_ONCE):
                position_idx, offset = expand_list_indices(new_window_counts[chunk])
                text_idx = text_indices[chunk][position_idx]
                start = positions[chunk][position_idx] - offset
                prefix_idx = nearby_positions.searchsorted(start)
                is_candidate = (
                    prefix_sums[prefix_idx + span] - prefix_sums[prefix_idx]
                    >= min_similarity[text_idx] - _ROUNDING_TOLERANCE
                )
                yield np.stack([np.full(len(text_idx), item_idx), text_idx, start])[
                    :, is_candidate
                ]

    def _best(
        self,
        candidates: Iterable[np.ndarray],
        words: np.ndarray,
        text_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the most similar candidate per text and item with its similarity, breaking ties by earliest start.

        Only the best candidates so far are kept in memory, since a template shared by many items can make every
        window a candidate.
        """
        windows = np.empty((3, 0), np.int64)
        similarity = np.empty(0)
        for batch in _batch_candidates(candidates):
            item_idx, text_idx, start = windows = np.concatenate(
                [windows, batch], axis=1
            )
            similarity = np.concatenate(
                [similarity, self._verified(batch, words, text_offsets)]
            )
            order = np.lexsort((start, -similarity, text_idx, item_idx))
            best_indices = order[
                find_run_starts(item_idx[order] * len(text_offsets) + text_idx[order])
            ]
            windows = windows[:, best_indices]
            similarity = similarity[best_indices]
        return windows, similarity

    def _verified(
        self, candidates: np.ndarray, words: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Compute the exact similarity of each candidate. ``candidates`` must be sorted by item."""
        item_idx, text_idx, start = candidates
        similarity = np.zeros(len(item_idx))
        for run_start, run_end in pairwise([*find_run_starts(item_idx), len(item_idx)]):
            item_size = self._sizes[item_idx[run_start]]
            batch_size = max(_VERIFY_BATCH_WORDS // item_size, 1)
            for batch in np.split(
                np.arange(run_start, run_end),
                range(batch_size, run_end - run_start, batch_size),
            ):
                positions = start[batch, None] + np.arange(item_size)
                in_bounds = (positions >= text_offsets[text_idx[batch], None]) & (
                    positions < text_offsets[text_idx[batch] + 1, None]
                )
                similarity[batch] = self._similarity(
                    item_idx[run_start], words.take(positions, mode="clip") * in_bounds
                )
        return similarity

    def _similarity(self, item_idx: int, windows: np.ndarray) -> np.ndarray:
        """Return the fraction of the item's shingle weight in each row of word hashes, using multiset intersection."""
        width = min(self._search.shingle_words, windows.shape[1])
        item_shingles, counts, weights = self._shingles(item_idx)
        shingles = hash_windows(windows, width)
        lookup_idx = item_shingles.searchsorted(shingles).clip(
            max=len(item_shingles) - 1
        )
        flat_indices = (
            lookup_idx + len(item_shingles) * np.arange(len(windows))[:, None]
        )[item_shingles[lookup_idx] == shingles]
        match_counts = np.bincount(
            flat_indices, minlength=len(windows) * len(item_shingles)
        ).reshape(len(windows), -1)
        return np.round(
            (np.minimum(match_counts, counts) * weights).sum(axis=1)
            / (counts * weights).sum(),
            12,
        )
