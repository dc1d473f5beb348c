"""Vectorised forward-backward over all segmentations of byte strings into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from burdenmart.llm.batches import flatten_to_bytes, offsets_to_segment_ids
from burdenmart.llm.vocabulary import validate_byte_level_vocabulary


class PieceTrie:
    """An array-backed trie of the pieces in a byte-level vocabulary.

    Node 0 is the root. The others are numbered by depth and then in byte order, so node n has the
    n-th smallest transition key, where a key is parent * 256 + byte.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        validate_byte_level_vocabulary(pieces)
        self.n_pieces = len(pieces)
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        self._keys = np.array(
            [-1, *(node_ids[p[:-1]] * 256 + p[-1] for p in sorted_prefixes[1:])]
        )
        self._piece_at = np.full(len(sorted_prefixes), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        byte_pairs = [
            int.from_bytes(prefix[-2:]) for prefix in sorted_prefixes if len(prefix) > 1
        ]
        self._inside_a_piece = np.isin(np.arange(1 << 16), byte_pairs)

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at byte pairs that occur in no piece; return the chunks and per-text offsets.

        Every segmentation has a boundary at these points, so a text's likelihood is the product of
        its chunks' likelihoods, and duplicate chunks (mostly words) only need to be scored once.
        """
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece in `data` with `end <= limits[start]`."""
        start = np.arange(len(data), dtype=np.int32)
        end, node = start, np.zeros(len(data), np.int64)
        matches = [(start[:0], start[:0], start[:0])]
        while len(start):
            key = node * 256 + data[end]
            node = np.searchsorted(self._keys, key, side="right") - 1
            is_prefix, end = self._keys[node] == key, end + 1
            is_piece = is_prefix & (self._piece_at[node] >= 0)
            matches.append(
                (start[is_piece], end[is_piece], self._piece_at[node[is_piece]])
            )
            can_extend = is_prefix & (end < limits[start])
            start = start[can_extend]
            end = end[can_extend]
            node = node[can_extend]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for a batch of strings: a state per byte boundary and an edge per piece.

    Its methods take log probabilities with a row per piece and a column per model.
    """

    def __init__(self, strings: pa.Array, trie: PieceTrie) -> None:
        data, offsets = flatten_to_bytes(strings)
        string_ids = offsets_to_segment_ids(offsets).astype(np.int32)
        start, end, self._piece = trie.occurrences(data, offsets[1:][string_ids])
        self._string = string_ids[start]
        self._source, self._target = start + self._string, end + self._string
        self._first = (offsets[:-1] + np.arange(len(strings))).astype(np.int32)
        self._last = (offsets[1:] + np.arange(len(strings))).astype(np.int32)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per string and model, marginalised over all segmentations."""
        return self._sweep(self._source, self._target, self._first, log_probabilities)[
            self._last
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected piece counts under one model, weighting the strings by `weights`."""
        log_weights = log_probabilities[:, None]
        forward = self._sweep(self._source, self._target, self._first, log_weights)[
            :, 0
        ]
        backward = self._sweep(self._target, self._source, self._last, log_weights)[
            :, 0
        ]
        log_joint = (
            forward[self._source]
            + log_probabilities[self._piece]
            + backward[self._target]
        )
        posterior = np.exp(log_joint - forward[self._last][self._string])
        return np.bincount(
            self._piece, posterior * weights[self._string], len(log_probabilities)
        )

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        origins: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Compute each state's log-sum-exp over all paths from its string's origin.

        Step n computes the states n bytes from their origin, vectorised across all strings.
        """
        step = np.abs(target - origins[self._string])
        order = np.argsort(step.astype(np.int64) << 32 | target)
        source = source[order]
        target = target[order]
        piece_ids = self._piece[order]
        edge_offsets = np.append(
            np.flatnonzero(np.diff(target, prepend=-1)), len(target)
        )
        states = target[edge_offsets[:-1]]
        step_ends = np.cumsum(np.bincount(step[order[edge_offsets[:-1]]])).tolist()

        log_sums = np.zeros((self._last.max(initial=0) + 1, log_weights.shape[1]))
        for start, end in zip(step_ends, step_ends[1:]):
            edges = slice(edge_offsets[start], edge_offsets[end])
            path_scores = log_sums[source[edges]] + log_weights[piece_ids[edges]]
            state_offsets = edge_offsets[start:end] - edges.start
            log_sums[states[start:end]] = np.logaddexp.reduceat(
                path_scores, state_offsets
            )
        return log_sums
