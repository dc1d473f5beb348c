"""Turning functions of Arrow arrays into columns, and the array idioms that they share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def apply_arrow_udf(
    compute: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """A column computed batch by batch from the Arrow arrays of `inputs`.

    Working on a batch of texts takes a few dozen times its size in memory. So unless the session
    has its own limit on the bytes of a batch, this gives it one.
    """
    settings = SparkSession.active().conf
    if settings.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        settings.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def per_batch(*arrays: pa.Array) -> pa.Array:
        return compute(*arrays)

    per_batch.__name__ = compute.__name__.strip("_")
    return F.arrow_udf(per_batch, return_type)(*inputs)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text and of the end."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of `values` along their first axis; 0 for an empty run."""
    dtype = np.result_type(values, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but by sorting, which is several times faster on hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed `budget` by at most their last item."""
    portion = lengths_to_offsets(sizes)[:-1] // budget
    bounds = [*np.flatnonzero(np.diff(portion, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string or binary value."""
    items = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: one-to-one, and every input bit moves every output bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
