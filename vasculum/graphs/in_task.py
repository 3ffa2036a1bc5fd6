"""Partition-local connected components over bounded chunks of edges. The only graph step that runs in Python."""

import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 500


def local_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component, per chunk of edges ``(a, b, a_rank, b_rank)``."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[codes], 2)

        parents = np.arange(len(rank_order))
        while len(left):
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            roots_differ = parents[left] != parents[right]
            left = parents[left[roots_differ]]
            right = parents[right[roots_differ]]

        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch({"node": nodes, "component": nodes.take(parents)})
