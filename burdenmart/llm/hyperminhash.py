"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2020).

Each shingle is hashed into one of 256 buckets. A bucket's register encodes its minimum hash in 16
bits, like a float: 5 bits for the leading zero count and 10 for the mantissa. The top bit flags an
empty bucket filled from another bucket (densification), so LSH banding also works on short texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from burdenmart.llm.batches import (
    hash_values,
    lengths_to_offsets,
    mix_hashes,
    sorted_distinct,
)

NUM_REGISTERS = 256
REGISTER_BYTES = 2

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_DENSIFIED_FLAG = np.uint16(1 << 15)
_EMPTY_HASH = np.iinfo(np.uint64).max
_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# For each bucket, a fixed random order of buckets to probe when it is empty (Shrivastava, 2017).
_DENSIFICATION_ORDER = (
    mix_hashes(np.arange(1, NUM_REGISTERS**2 + 1, dtype=np.uint64))
    .reshape(NUM_REGISTERS, NUM_REGISTERS)
    .argsort(axis=1)
    .astype(np.uint8)
)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `shingle_words` words.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    `shingle_words` yields a single shingle of all its words, and a text without words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    n_words = np.bincount(text_ids, minlength=len(texts))

    # Zero-pad each text to complete short shingles and prevent them from spanning two texts.
    padding = shingle_words - 1
    padded = np.zeros(len(words) + padding * len(texts), np.uint64)
    word_hashes = hash_values(words.dictionary)[words.indices.to_numpy()]
    padded[np.arange(len(words)) + padding * text_ids] = word_hashes
    hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for shift in range(shingle_words):
        hashes = hashes * _WORD_MULTIPLIER + padded[shift : shift + len(hashes)]
    hashes = mix_hashes(hashes)

    counts = np.where(n_words > 0, np.maximum(n_words - padding, 1), 0)
    starts = lengths_to_offsets(n_words + padding)
    return [
        sorted_distinct(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def build_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers per set. An empty set has all registers flagged as densified."""
    sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
    hashes = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
    buckets = (hashes % NUM_REGISTERS).astype(np.int64)
    min_hashes = np.full(len(shingle_sets) * NUM_REGISTERS, _EMPTY_HASH, np.uint64)
    register_indices = (
        np.repeat(np.arange(len(shingle_sets)) * NUM_REGISTERS, sizes) + buckets
    )
    np.minimum.at(min_hashes, register_indices, hashes >> _BUCKET_BITS)
    is_filled = min_hashes != _EMPTY_HASH

    fraction, exponent = np.frexp(min_hashes / 2.0 ** (64 - _BUCKET_BITS))
    leading_zeros = np.clip(-exponent, 0, _MAX_LEADING_ZEROS).astype(np.uint16)
    mantissa = np.ldexp(fraction, _MANTISSA_BITS + 1).astype(np.uint16) % (
        1 << _MANTISSA_BITS
    )
    registers = np.where(
        is_filled, leading_zeros << _MANTISSA_BITS | mantissa, _DENSIFIED_FLAG
    )

    empty_indices = np.flatnonzero(~is_filled & np.repeat(sizes > 0, NUM_REGISTERS))
    for probe_buckets in _DENSIFICATION_ORDER.T:
        if not len(empty_indices):
            break
        empty_buckets = empty_indices % NUM_REGISTERS
        source_indices = empty_indices - empty_buckets + probe_buckets[empty_buckets]
        is_source_filled = is_filled[source_indices]
        registers[empty_indices[is_source_filled]] |= registers[
            source_indices[is_source_filled]
        ]
        empty_indices = empty_indices[~is_source_filled]
    return registers.reshape(len(shingle_sets), NUM_REGISTERS)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between a non-empty set and each of the other sets.

    Returns the estimates and the number of buckets used for each. An estimate is the fraction of
    matching registers among the buckets filled by either set, corrected for expected collisions.
    """
    is_filled = sketch < _DENSIFIED_FLAG
    n_buckets = (is_filled | (other_sketches < _DENSIFIED_FLAG)).sum(axis=1)
    n_matches = (is_filled & (other_sketches == sketch)).sum(axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_buckets, n_buckets


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed, with the set's hashes per bucket as its
    rate. For hashes with z leading zeros, a register spans a width of 2^-(z + 1 + mantissa bits),
    so the collision probability is that width times the integral of the two densities' product.
    """
    rate = size / NUM_REGISTERS
    other_rates = other_sizes / NUM_REGISTERS
    bin_edges = 2.0 ** -np.arange(_MAX_LEADING_ZEROS + 2)
    mass = np.diff(np.exp(-np.outer(rate + other_rates, bin_edges)), axis=1)
    widths = bin_edges[1:] / 2**_MANTISSA_BITS
    return NUM_REGISTERS * rate * other_rates / (rate + other_rates) * (mass @ widths)
