"""Document-level statistics for text quality filtering in any whitespace-delimited language."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from burdenmart.llm.batches import (
    apply_arrow_udf,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    mix_hashes,
)
from burdenmart.llm.columns import text_or_empty

STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "letterless_word_share",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
_PROSE_PUNCTUATION = frozenset(".,;:?'\"()-–—‘’“”«»¿¡。、，")
_SHORT_WORD_LENGTH = 3
_ITEM_BITS = 40


def text_statistics(text: Column | str) -> Column:
    """Compute `STATISTICS` as a struct of doubles. All fields are 0 for null or blank text.

    Character ratios exclude whitespace. Repetition ratios count every occurrence after the first.
    """
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return apply_arrow_udf(measure_texts, f"struct<{fields}>", text_or_empty(text))


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute `text_statistics` for one batch, classifying characters once per distinct word."""
    words, word_text_ids = _drop_blank_parts(pc.utf8_split_whitespace(texts))
    lines, line_text_ids = _drop_blank_parts(pc.split_pattern(texts, "\n"))
    word_codes = words.indices.to_numpy().astype(np.uint64)

    def count_by_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, minlength=len(texts))

    def duplicate_ratio(text_ids: np.ndarray, items: np.ndarray) -> np.ndarray:
        pair_text_ids, _, counts = _count_pairs(text_ids, items)
        return _safe_ratio(
            count_by_text(pair_text_ids, counts - 1), count_by_text(text_ids)
        )

    text_ids, word_ids, word_counts = _count_pairs(word_text_ids, word_codes)
    class_counts = _count_char_classes(words.dictionary)[word_ids]
    word_lengths = class_counts.sum(axis=1)
    letter_counts = class_counts[:, _LOWER] + class_counts[:, _UPPER]
    char_counts = sum_segments(
        class_counts * word_counts[:, None], lengths_to_offsets(count_by_text(text_ids))
    )
    n_words = count_by_text(word_text_ids)
    n_chars = char_counts.sum(axis=1)
    n_letters = char_counts[:, _LOWER] + char_counts[:, _UPPER]
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_ids, word_counts)
    in_same_text = word_text_ids[:-2] == word_text_ids[2:]
    trigram_hashes = (
        mix_hashes(
            mix_hashes(word_codes[:-2] << 32 | word_codes[1:-1]) + word_codes[2:]
        )
        >> 64 - _ITEM_BITS
    )

    stats = {
        "n_words": n_words.astype(np.float64),
        "mean_word_length": _safe_ratio(n_chars, n_words),
        "words_per_line": _safe_ratio(n_words, count_by_text(line_text_ids)),
        "letter_share": _safe_ratio(n_letters, n_chars),
        "capital_share": _safe_ratio(char_counts[:, _UPPER], n_letters),
        "digit_share": _safe_ratio(char_counts[:, _DIGIT], n_chars),
        "punctuation_share": _safe_ratio(char_counts[:, _PUNCTUATION], n_chars),
        "symbol_share": _safe_ratio(char_counts[:, _SYMBOL], n_chars),
        "letterless_word_share": _safe_ratio(
            count_by_text(text_ids, word_counts * (letter_counts == 0)), n_words
        ),
        "short_word_share": _safe_ratio(
            count_by_text(text_ids, word_counts * (word_lengths <= _SHORT_WORD_LENGTH)),
            n_words,
        ),
        "top_word_share": _safe_ratio(np.maximum(top_word_counts - 1, 0), n_words),
        "repeated_word_share": _safe_ratio(
            count_by_text(text_ids, word_counts - 1), n_words
        ),
        "repeated_trigram_share": duplicate_ratio(
            word_text_ids[2:][in_same_text], trigram_hashes[in_same_text]
        ),
        "repeated_line_share": duplicate_ratio(line_text_ids, lines.indices.to_numpy()),
    }
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTICS], list(STATISTICS)
    )


def _drop_blank_parts(parts: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the trimmed non-blank parts, dictionary-encoded, and their source text indices."""
    trimmed = pc.utf8_trim_whitespace(parts.flatten())
    is_non_blank = pc.not_equal(trimmed, "")
    text_ids = pc.list_parent_indices(parts).filter(is_non_blank).to_numpy()
    return trimmed.filter(is_non_blank).dictionary_encode(), text_ids


def _count_pairs(
    text_ids: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text ID, item) pairs and their counts as parallel arrays."""
    pairs, counts = np.unique(
        text_ids << _ITEM_BITS | items.astype(np.int64), return_counts=True
    )
    return pairs >> _ITEM_BITS, pairs % (1 << _ITEM_BITS), counts


def _count_char_classes(words: pa.Array) -> np.ndarray:
    """Count the characters of each class in each word."""
    code_points = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.int64)
    class_lookup[distinct_code_points] = [
        _classify_char(chr(code_point)) for code_point in distinct_code_points
    ]
    word_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(words).to_numpy())
    )
    flat_indices = word_ids * len(_CHAR_CLASSES) + class_lookup[code_points]
    return np.bincount(flat_indices, minlength=len(words) * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION if char in _PROSE_PUNCTUATION else _SYMBOL


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
