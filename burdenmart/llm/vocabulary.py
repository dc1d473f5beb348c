"""Byte-level vocabularies and a minimal perfect hash for vectorized token lookup."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from burdenmart.llm.batches import hash_values, lengths_to_offsets, mix_hashes

_LEVEL_SEED_STEP = 0x9E3779B97F4A7C15
_BITS_PER_KEY = 2


def read_rank_file(filename: str, directory: str | None = None) -> list[bytes]:
    """Read the tokens from a `.tiktoken` file in rank order.

    The file is read on the driver from `directory`, which defaults to `$TOKENIZER_DIR`.
    """
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as rank_file:
        records = [line.split() for line in rank_file if line.strip()]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in records}
    if set(tokens_by_rank) != set(range(len(records))):
        raise ValueError(
            f"the ranks in {filename} are not 0 to {len(records) - 1}, once each"
        )
    return [tokens_by_rank[rank] for rank in range(len(records))]


def validate_byte_level_vocabulary(tokens: Sequence[bytes]) -> None:
    """Raise `ValueError` unless the tokens are distinct and include all 256 single bytes."""
    distinct = set(tokens)
    if len(distinct) < len(tokens):
        raise ValueError("the vocabulary repeats a token")
    if not distinct.issuperset(bytes([byte]) for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )


class PerfectHash:
    """A minimal perfect hash of n distinct tokens to slots 0 to n - 1, with no probing or chaining.

    Uses the cascading bit arrays of BBHash (Limasset et al., 2017). Each level stores the keys that
    hash without a collision and passes the rest to the next level. A key's slot is the rank of its
    bit: the number of set bits before it. Out-of-vocabulary strings can also map to a slot, so
    `find` compares the bytes.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        hashes = hash_values(self.tokens)
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("two tokens have the same hash")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        pending = hashes
        while len(pending):
            n_bits = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            bit_indices = _bit_at_level(pending, len(self._levels), n_bits)
            is_unique = np.bincount(bit_indices, minlength=n_bits) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            n_assigned = len(hashes) - len(pending)
            self._levels.append(
                (words, n_assigned + lengths_to_offsets(np.bitwise_count(words)))
            )
            pending = pending[~is_unique[bit_indices]]
        self._position_in_slot = np.argsort(self.slots(hashes))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each hash, or -1 if its bit is not set at any level."""
        slots = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_indices, bit_offsets = np.divmod(
                _bit_at_level(hashes[pending], level, 64 * len(words)), 64
            )
            bit_masks = np.uint64(1) << bit_offsets.astype(np.uint64)
            is_set = words[word_indices] & bit_masks != 0
            ranks = rank_offsets[word_indices] + np.bitwise_count(
                words[word_indices] & (bit_masks - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots

    def find(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value in `tokens`, or -1 if it is not in the vocabulary."""
        positions = self._position_in_slot[self.slots(hash_values(values))]
        is_token = pc.equal(self.tokens.take(positions), values.cast(pa.large_binary()))
        return np.where(is_token.to_numpy(zero_copy_only=False), positions, -1)


def _bit_at_level(hashes: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    seeded_hashes = hashes + np.uint64(level * _LEVEL_SEED_STEP % 2**64)
    return (mix_hashes(seeded_hashes) % np.uint64(n_bits)).astype(np.int64)
