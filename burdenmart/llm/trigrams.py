"""Boolean trigram queries derived from regular expressions, and an inverted index to evaluate them.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Every text that
matches a regex also satisfies its query, so the index is a prefilter with no false negatives.
Trigrams are built from UTF-8 bytes with A-Z lowercased, so one index supports both case-sensitive
and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from burdenmart.llm.batches import flatten_to_bytes, sorted_distinct

_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """An AND of `terms` if `needs_all`, otherwise an OR. Each term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset[bytes | Query]

    def trigrams(self) -> set[bytes]:
        trigram_sets = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern[str]) -> Query:
    """Build the prefilter query for `pattern`, or return `MATCH_ALL` if no trigram is required."""
    if not pattern.flags & re.ASCII:
        raise ValueError(
            "only with re.ASCII does ignoring case mean what the index assumes"
        )
    return _analyze_sequence(_parser.parse(pattern.pattern, pattern.flags)).condition


class TrigramIndex:
    """An inverted index over one batch, mapping the given trigrams to sorted text indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        self._all_texts = np.arange(len(texts))
        sorted_trigrams = sorted(trigrams)
        indexed_codes = np.array(
            [int.from_bytes(trigram) for trigram in sorted_trigrams], np.int64
        )
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[indexed_codes] = True

        data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
        trigram_codes = (data[:-2].astype(np.int32) << 8 | data[1:-1]) << 8 | data[2:]
        positions = np.flatnonzero(is_indexed[trigram_codes])
        text_ids = np.searchsorted(offsets, positions, side="right") - 1
        entries = (trigram_codes[positions].astype(np.int64) << 32 | text_ids)[
            positions + 3 <= offsets[text_ids + 1]
        ]
        entries = sorted_distinct(entries)
        posting_lists = np.split(
            entries % (1 << 32), np.searchsorted(entries, indexed_codes[1:] << 32)
        )
        self._postings = dict(zip(sorted_trigrams, posting_lists))

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy `query`."""
        if isinstance(query, bytes):
            return self._postings[query]
        if not query.needs_all:
            return sorted_distinct(
                np.concatenate([self.candidates(term) for term in query.terms])
            )
        text_ids = self._all_texts
        for term in sorted(query.terms, key=lambda term: isinstance(term, Query)):
            if len(text_ids):
                text_ids = np.intersect1d(
                    text_ids, self.candidates(term), assume_unique=True
                )
        return text_ids


@dataclass(frozen=True)
class _RegexInfo:
    """Constraints on the strings matched by a regex subexpression.

    Every match has a prefix in `heads`, has a suffix in `tails` and satisfies the query `inside`.
    If `is_exact`, both sets contain the complete matching strings.
    """

    heads: frozenset[bytes]
    tails: frozenset[bytes]
    inside: Query
    is_exact: bool

    @property
    def condition(self) -> Query:
        return _all_of(
            self.inside, _any_string_query(self.heads), _any_string_query(self.tails)
        )


def _exact_info(strings: Iterable[bytes]) -> _RegexInfo:
    strings = frozenset(strings)
    return _RegexInfo(strings, strings, MATCH_ALL, is_exact=True)


_EMPTY_STRING_INFO = _exact_info([b""])
_UNKNOWN_INFO = _RegexInfo(
    _EMPTY_STRING_INFO.heads, _EMPTY_STRING_INFO.tails, MATCH_ALL, is_exact=False
)


def _analyze_sequence(parts: Iterable[tuple]) -> _RegexInfo:
    return reduce(
        _concatenate, (_analyze_node(*part) for part in parts), _EMPTY_STRING_INFO
    )


def _analyze_node(op, argument) -> _RegexInfo:
    if op is ops.LITERAL:
        return _analyze_char_class([(op, argument)])
    if op is ops.IN:
        return _analyze_char_class(argument)
    if op is ops.BRANCH:
        return reduce(_alternate, map(_analyze_sequence, argument[1]))
    if op is ops.SUBPATTERN and not argument[1] & re.UNICODE:
        return _analyze_sequence(argument[3])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, parts = argument
        body_info = _analyze_sequence(parts)
        if (min_repeats, max_repeats) == (0, 1):
            return _alternate(_EMPTY_STRING_INFO, body_info)
        required_info = reduce(
            _concatenate, [body_info] * min(min_repeats, 3), _EMPTY_STRING_INFO
        )
        return (
            required_info
            if min_repeats == max_repeats <= 3
            else _concatenate(required_info, _UNKNOWN_INFO)
        )
    return (
        _EMPTY_STRING_INFO
        if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT)
        else _UNKNOWN_INFO
    )


def _analyze_char_class(items: Iterable[tuple]) -> _RegexInfo:
    code_points = []
    for op, argument in items:
        if op is ops.LITERAL:
            code_points.append(argument)
        elif op is ops.RANGE and argument[1] - argument[0] < _MAX_CHAR_CLASS_SIZE:
            code_points.extend(range(argument[0], argument[1] + 1))
        else:
            return _UNKNOWN_INFO
    members = {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }
    return (
        _exact_info(members) if len(members) <= _MAX_CHAR_CLASS_SIZE else _UNKNOWN_INFO
    )


def _concatenate(left: _RegexInfo, right: _RegexInfo) -> _RegexInfo:
    if len(left.tails) * len(right.heads) > _MAX_STRINGS:
        return _RegexInfo(
            left.heads, right.tails, _all_of(left.condition, right.condition), False
        )
    boundary_strings = frozenset(
        suffix + prefix for suffix, prefix in product(left.tails, right.heads)
    )
    if left.is_exact and right.is_exact:
        return _exact_info(boundary_strings)
    return _RegexInfo(
        heads=boundary_strings if left.is_exact else left.heads,
        tails=boundary_strings if right.is_exact else right.tails,
        inside=_all_of(left.inside, right.inside, _any_string_query(boundary_strings)),
        is_exact=False,
    )


def _alternate(left: _RegexInfo, right: _RegexInfo) -> _RegexInfo:
    if left.is_exact and right.is_exact:
        return _exact_info(left.heads | right.heads)
    query = _any_of(left.condition, right.condition)
    return _RegexInfo(
        left.heads | right.heads, left.tails | right.tails, query, is_exact=False
    )


def _any_string_query(strings: Iterable[bytes]) -> Query:
    trigram_sets = (
        frozenset(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings
    )
    return _any_of(*(Query(True, terms) for terms in trigram_sets))


def _all_of(*queries: Query) -> Query:
    terms = (query.terms if query.needs_all else {query} for query in queries)
    return Query(True, frozenset().union(*terms))


def _any_of(*queries: Query) -> Query:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(set(queries)) == 1 else Query(False, frozenset(queries))
