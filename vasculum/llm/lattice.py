"""The forward-backward algorithm for summing over all segmentations of words into vocabulary pieces."""

from collections.abc import Mapping
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from vasculum.llm.arrays import expand_list_indices, flatten_to_bytes, find_run_starts

# End-of-word sentinel. It is outside the byte range, so no piece contains it.
_END = 256


class PieceTrie:
    """A trie over a byte-level vocabulary, for vectorised matching of pieces at many positions."""

    def __init__(self, pieces: Mapping[bytes, int]) -> None:
        self.size = max(pieces.values()) + 1
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._arcs = pd.Index(
            [nodes[prefix[:-1]] * (_END + 1) + prefix[-1] for prefix in prefixes]
        )
        self._pieces = np.array([pieces.get(prefix, -1) for prefix in prefixes])

    def occurrences(self, symbols: np.ndarray) -> np.ndarray:
        """Return every piece match in ``symbols`` as an array with three rows: start, end and piece id."""
        starts = np.arange(len(symbols))
        nodes = np.full(len(symbols), -1)
        matches = []
        for length in count(1):
            nodes = self._arcs.get_indexer(
                nodes * (_END + 1) + symbols[starts + length - 1]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            terminal_idx = np.flatnonzero(self._pieces[nodes] >= 0)
            matches.append(
                [
                    starts[terminal_idx],
                    starts[terminal_idx] + length,
                    self._pieces[nodes[terminal_idx]],
                ]
            )
            if not len(starts):
                return np.concatenate(matches, axis=1)


class Lattice:
    """A segmentation lattice with a node at every byte boundary of each word and an edge for every matching piece.

    Piece probabilities are given in log space, with one row per piece and one column per model.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = flatten_to_bytes(words)
        lengths = np.diff(offsets)
        self._word, self._done = expand_list_indices(lengths + 1)
        self._to_go = lengths[self._word] - self._done
        self._starts, self._ends, self._pieces = trie.occurrences(
            np.insert(data.astype(np.int16), offsets[1:], _END)
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations."""
        return self._path_sums(log_probabilities, self._starts, self._ends, self._done)[
            self._to_go == 0
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by word frequency."""
        forward = self._path_sums(
            log_probabilities[:, None], self._starts, self._ends, self._done
        )[:, 0]
        backward = self._path_sums(
            log_probabilities[:, None], self._ends, self._starts, self._to_go
        )[:, 0]
        word_ids = self._word[self._starts]
        edge_scores = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        posteriors = np.exp(edge_scores - forward[self._to_go == 0][word_ids])
        return np.bincount(
            self._pieces, posteriors * frequencies[word_ids], len(log_probabilities)
        )

    def _path_sums(
        self,
        log_probabilities: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum-exp over all paths from depth 0 to each node, vectorised across words at each depth."""
        order = np.argsort(depths[targets] * len(depths) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        log_sums = np.zeros((len(depths), log_probabilities.shape[1]))
        for start, end in pairwise(
            [*find_run_starts(depths[targets]).tolist(), len(targets)]
        ):
            path_scores = (
                log_sums[sources[start:end]] + log_probabilities[pieces[start:end]]
            )
            target_offsets = find_run_starts(targets[start:end])
            log_sums[targets[start:end][target_offsets]] = np.logaddexp.reduceat(
                path_scores, target_offsets
            )
        return log_sums
