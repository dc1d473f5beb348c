"""Incremental token counting that avoids re-encoding whole documents after edits.

`token_tree` builds a segment tree over each document's pre-tokens, which can be stored alongside
the text. `apply_edits` re-encodes only the affected leaves, plus any context in which a pre-token
boundary could shift, and updates their ancestors. Both are column functions and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenmart.llm.batches import apply_arrow_udf, lengths_to_offsets
from burdenmart.llm.bpe import BytePairTokenizer
from burdenmart.llm.columns import as_column, text_or_empty
from burdenmart.llm.pretokens import SPLIT_PATTERN, pretokenize_batch

PIECES_PER_LEAF = 16
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
EDIT_RESULT_TYPE = (
    f"struct<text: string, tree: {TREE_TYPE},"
    " n_tokens_before: bigint, n_edits: bigint, n_reencoded: bigint>"
)

# The split pattern has no lookbehind and reads at most this many characters past a match.
_LOOKAHEAD = 2
_MAX_LEAF_CHARS = 1024
_ARROW_TREE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_COUNT_FIELDS = dict.fromkeys(["n_tokens_before", "n_edits", "n_reencoded"], pa.int64())
_ARROW_EDIT_RESULT = pa.struct(
    {"text": pa.string(), "tree": _ARROW_TREE, **_COUNT_FIELDS}
)


def token_tree(text: Column | str, tokenizer: BytePairTokenizer) -> Column:
    """Build the segment tree for each text as `TREE_TYPE`. Null text is treated as empty."""

    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array(map(vars, _build_trees(texts, tokenizer)), _ARROW_TREE)

    return apply_arrow_udf(build_trees, TREE_TYPE, text_or_empty(text))


def token_count(tree: Column | str) -> Column:
    """Return a document's token count from the root of its segment tree."""
    return F.get(as_column(tree)["tokens"], 1).cast("bigint")


def apply_edits(
    text: Column | str,
    edits: Column | str,
    tokenizer: BytePairTokenizer,
    tree: Column | str | None = None,
) -> Column:
    """Apply edits to each text and return the updated text and tree as `EDIT_RESULT_TYPE`.

    `edits` has type `EDITS_TYPE`. Edits are applied in order, each replacing the code points in
    [`start`, `end`) of the previous edit's result. Out-of-range offsets are clamped. An edit is an
    insertion if `end` is null or before `start`, and a deletion if `replacement` is null. A null
    array, edit or `start` is a no-op, and null text is treated as empty.

    `tree` holds previously stored trees. A tree is built from scratch if it is omitted, null or
    does not match the text length. The token count always equals that of a full encoding.
    `n_reencoded` is measured in characters.
    """

    def edit_batch(
        texts: pa.Array, edit_lists: pa.Array, stored_trees: pa.Array | None = None
    ):
        trees = (
            _build_trees(texts, tokenizer)
            if stored_trees is None
            else _deserialize_trees(stored_trees)
        )
        rows = zip(texts.to_pylist(), trees, edit_lists.to_pylist())
        return pa.array(
            [edit_document(*row, tokenizer) for row in rows], _ARROW_EDIT_RESULT
        )

    tree_cols = [] if tree is None else [tree]
    return apply_arrow_udf(
        edit_batch, EDIT_RESULT_TYPE, text_or_empty(text), edits, *tree_cols
    )


class TokenTree:
    """A segment tree of character and token counts whose leaves cover consecutive pre-tokens.

    Stored as a complete binary tree: node 1 is the root and the children of node i are 2i and
    2i + 1. Leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_leaves(cls, chars: Sequence[int], tokens: Sequence[int]) -> TokenTree:
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing character `position`."""
        first_leaf = len(self.chars) // 2
        if position <= 0:
            return first_leaf, 0
        node, start = 1, 0
        while node < first_leaf:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace_leaves(
        self, first_leaf: int, last_leaf: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace the pre-tokens in `first_leaf` through `last_leaf` with ones of the given sizes.

        The new pre-tokens are distributed across the same leaves, so only their paths to the root
        change. If the leaves would become too large to re-encode cheaply on the next edit, the
        tree is rebuilt with more leaves.
        """
        n_leaves = last_leaf - first_leaf + 1
        if sum(chars) > n_leaves * _MAX_LEAF_CHARS:
            leaf_starts = range(0, len(chars), PIECES_PER_LEAF)
            for sums, sizes in ((self.chars, chars), (self.tokens, tokens)):
                new_leaves = [
                    sum(sizes[start : start + PIECES_PER_LEAF]) for start in leaf_starts
                ]
                sums[:] = _build_sum_tree(
                    sums[len(sums) // 2 : first_leaf]
                    + new_leaves
                    + sums[last_leaf + 1 :]
                )
            return
        chunk_size = -(-len(chars) // n_leaves)
        for index in range(n_leaves):
            chunk = slice(index * chunk_size, (index + 1) * chunk_size)
            self._set_leaf(first_leaf + index, sum(chars[chunk]), sum(tokens[chunk]))

    def _set_leaf(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def edit_document(
    text: str,
    tree: TokenTree | None,
    edits: Iterable[dict | None] | None,
    tokenizer: BytePairTokenizer,
) -> dict:
    """Apply edits to a single document. See `apply_edits` for the semantics."""
    n_edits = n_reencoded = 0
    if tree is None or tree.chars[1:2] != [len(text)]:
        tree = TokenTree.of_leaves([], [])
        n_reencoded += _reencode(text, tree, 0, 0, tokenizer)
    n_tokens_before = tree.tokens[1]
    for edit in edits or ():
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["end"] or 0, start), len(text))
        text = text[:start] + (edit["replacement"] or "") + text[end:]
        n_reencoded += _reencode(text, tree, start, end, tokenizer)
        n_edits += 1
    counts = {
        "n_tokens_before": n_tokens_before,
        "n_edits": n_edits,
        "n_reencoded": n_reencoded,
    }
    return {"text": text, "tree": vars(tree), **counts}


def _build_trees(texts: pa.Array, tokenizer: BytePairTokenizer) -> Iterator[TokenTree]:
    pieces, piece_offsets = pretokenize_batch(texts)
    token_ids = tokenizer.encode_pieces(pieces.dictionary)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(pieces.dictionary).take(pieces.indices).to_numpy()
    )
    token_offsets = lengths_to_offsets(
        pc.list_value_length(token_ids).take(pieces.indices).to_numpy()
    )
    for start, end in zip(piece_offsets, piece_offsets[1:]):
        leaf_bounds = np.append(np.arange(start, end, PIECES_PER_LEAF), end)
        yield TokenTree.of_leaves(
            np.diff(char_offsets[leaf_bounds]).tolist(),
            np.diff(token_offsets[leaf_bounds]).tolist(),
        )


def _deserialize_trees(trees: pa.Array) -> Iterator[TokenTree | None]:
    for chars, tokens in zip(
        *(sums.to_numpy(zero_copy_only=False) for sums in trees.flatten())
    ):
        yield None if chars is None else TokenTree(chars.tolist(), tokens.tolist())


def _reencode(
    text: str, tree: TokenTree, start: int, end: int, tokenizer: BytePairTokenizer
) -> int:
    """Update `tree` in place to match `text` after the old range [`start`, `end`) was replaced.

    Pre-tokenization restarts at a leaf boundary that the edit cannot have moved. It stops at the
    first old leaf boundary after the edit that is still a pre-token boundary, since the remaining
    text splits as before. Returns the number of characters re-encoded.
    """
    length_delta = len(text) - tree.chars[1]
    first_leaf, restart_offset = tree.leaf_at(start - _LOOKAHEAD)
    last_leaf = first_leaf
    last_leaf_end = restart_offset + tree.chars[first_leaf]
    pieces = SPLIT_PATTERN.finditer(text, restart_offset)
    position, chars, tokens = restart_offset, [], []
    while last_leaf_end < end or last_leaf_end + length_delta != position:
        if last_leaf_end < end or last_leaf_end + length_delta < position:
            last_leaf += 1
            last_leaf_end += tree.chars[last_leaf]
        else:
            piece = next(pieces).group()
            chars.append(len(piece))
            tokens.append(len(tokenizer.encode_piece(piece)))
            position += len(piece)
    tree.replace_leaves(first_leaf, last_leaf, chars, tokens)
    return position - restart_offset


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    """Build an array-backed sum tree, zero-padding the leaves to a power of two."""
    n_leaves = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * n_leaves + list(leaves) + [0] * (n_leaves - len(leaves))
    for node in range(n_leaves - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes
