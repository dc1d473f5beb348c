"""Byte-level BPE as column functions, with the same ids as tiktoken's `encode_ordinary`.

Text is split into pre-tokens, and each distinct pre-token in a batch is encoded in two steps:
a minimal perfect hash looks up exact vocabulary matches, and only the misses go through BPE
merging, which uses a heap over a linked list of their bytes. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from burdenmart.llm.batches import apply_arrow_udf, flatten_to_bytes, lengths_to_offsets
from burdenmart.llm.columns import as_column, text_or_empty
from burdenmart.llm.pretokens import pretokenize_batch
from burdenmart.llm.vocabulary import (
    PerfectHash,
    validate_byte_level_vocabulary,
    read_rank_file,
)

RANK_FILE = "byte_bpe_50k.tiktoken"

_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_PIECE_LENGTH = 48


class BytePairTokenizer:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        validate_byte_level_vocabulary(tokens)
        self._whole_tokens = PerfectHash(tokens)
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._merged: dict[str, tuple[int, ...]] = {}

    @classmethod
    def load(
        cls, directory: str | None = None, filename: str = RANK_FILE
    ) -> BytePairTokenizer:
        """Load a tokenizer from a rank file in `directory` (default: `$TOKENIZER_DIR`)."""
        return cls(read_rank_file(filename, directory))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array<int> of token ids, without truncation or special tokens.

        Null or empty text yields an empty array. Encoding a pre-token of n bytes is O(n log n),
        and rank ties are broken by merging the leftmost pair first. No other column is read, and
        every row gets a result, including duplicates.
        """
        return apply_arrow_udf(self.encode_batch, "array<int>", text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to bytes; a partial sequence may not be valid UTF-8.

        Returns null if the array is null or contains a null or unknown id.
        """
        tokens = self._whole_tokens.tokens

        def decode_batch(batch: pa.Array) -> pa.Array:
            return join_tokens(batch, tokens)

        # Without the cast, Spark fuses this UDF with `encode` and re-encodes for other uses of ids.
        return apply_arrow_udf(
            decode_batch, "binary", as_column(ids).cast("array<bigint>")
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text, returning a struct of token `ids` and `decoded` bytes.

        Uses one Python worker per task, whereas `encode` and `decode` would use one each.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            decoded = join_tokens(ids, self._whole_tokens.tokens)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return_type = "struct<ids: array<int>, decoded: binary>"
        return apply_arrow_udf(encode_and_decode, return_type, text_or_empty(text))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a batch, which must not contain nulls."""
        pieces, piece_offsets = pretokenize_batch(texts)
        ids = self.encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        vocab_ids = self._whole_tokens.find(pieces)
        is_miss = vocab_ids < 0
        merged = list(
            map(
                self.encode_piece, pieces.filter(is_miss).to_numpy(zero_copy_only=False)
            )
        )
        lengths = np.ones(len(pieces), np.int64)
        lengths[is_miss] = list(map(len, merged))
        ids = np.repeat(vocab_ids, lengths).astype(np.int32)
        ids[ids < 0] = np.fromiter(chain.from_iterable(merged), np.int32)
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Return the token ids for one pre-token, using a bounded per-task cache."""
        ids = self._merged.get(piece)
        if ids is None:
            ids = merge_bytes(piece.encode(), self._ranks)
            if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                if len(self._merged) >= _MAX_CACHE_ENTRIES:
                    self._merged.clear()
                self._merged[piece] = ids
        return ids


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Merge the lowest-ranked adjacent pair until no pair forms a token; return the token ids.

    Parts form a linked list indexed by byte offset. The heap uses lazy deletion: an entry made
    stale by an adjacent merge is skipped when popped, as it no longer spans exactly two parts.
    """
    if piece in ranks:
        return (ranks[piece],)
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    previous_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle >= end or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], previous_start[end] = end, size, start
        left_start = previous_start[start]
        right_end = next_start[end]
        if start > 0 and (rank := get_rank(piece[left_start:end])) is not None:
            heappush(heap, (rank, left_start, end))
        if end < size and (rank := get_rank(piece[start:right_end])) is not None:
            heappush(heap, (rank, start, right_end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return tuple(ids)


def join_tokens(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Concatenate the token bytes for each id list; null if the list is null or any id invalid."""
    id_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(tokens))
    data, byte_offsets = flatten_to_bytes(tokens.take(np.where(is_unknown, 0, ids)))
    is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
    is_null[
        np.searchsorted(id_offsets, np.flatnonzero(is_unknown), side="right") - 1
    ] = True
    bounds = byte_offsets[id_offsets]
    decoded = [data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]
    return pa.array(decoded, pa.binary(), mask=is_null)
