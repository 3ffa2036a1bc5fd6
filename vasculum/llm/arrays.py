"""Helpers for the ragged arrays that tasks work on: many short lists, stored end to end."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of the lists with these lengths starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_list_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of the lists with these lengths, the number of its list and its place within it."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - lengths_to_offsets(counts)[owners]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), dtype=bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def iter_chunk_slices(counts: np.ndarray, size: int) -> Iterator[slice]:
    """Cut lists of these lengths into consecutive portions of ``size`` elements plus at most one list."""
    return starmap(
        slice,
        pairwise(
            [
                *find_run_starts(lengths_to_offsets(counts)[:-1] // size).tolist(),
                len(counts),
            ]
        ),
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts end to end, and the bounds of each text. A null text has no bytes."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def iter_text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cut a batch into consecutive slices of about ``size`` bytes, which bounds a task's working memory.

    No text is cut, and null texts become empty.
    """
    texts = texts.fill_null("")
    return (
        texts[part]
        for part in iter_chunk_slices(pc.binary_length(texts).to_numpy(), size)
    )
