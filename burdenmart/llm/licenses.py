"""Licence detection using ordered signature rules, without Python UDFs.

Text is tokenized into words, so case, punctuation, comment markers and line breaks are ignored.
A single set intersection finds the rule keywords in the text, and only rules whose keyword is
present evaluate their regex. Overlapping detections are resolved by priority and containment.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenmart.llm.columns import evaluate_once, split_words
from burdenmart.llm.license_signatures import SIGNATURES, Signature

_RULES_TYPE = (
    "array<struct<label: string, keyword: string, pattern: string, priority: int,"
    " confidence: double, is_base: boolean, order: int>>"
)


def scan_licenses(
    text: Column | str, signatures: Sequence[Signature] = SIGNATURES
) -> Column:
    """Scan the full text and return a struct of `n_words`, `detections`, `labels` and `score`.

    Each detection has `start` and `end` (0-based word offsets, end exclusive; see `split_words`)
    and its signature's `order`, `label`, `priority`, `confidence` and `is_base`. A detection is
    suppressed if it overlaps one of higher priority or is contained in one of equal priority; for
    identical spans, the earlier signature wins. Base detections are never suppressed, and
    unlabelled signatures only suppress others. `labels` is sorted and deduplicated, and `score` is
    the maximum confidence.

    Null or empty text yields no words, no detections and a score of 0. Each row is processed
    independently, without reading other columns or shuffling, in time linear in the text length.
    """
    rule_records = [
        asdict(signature) | {"order": order}
        for order, signature in enumerate(signatures)
    ]
    rules = _large_literal(rule_records, _RULES_TYPE)
    keywords = _large_literal(
        sorted({signature.keyword for signature in signatures}), "array<string>"
    )

    def scan_words(words: Column) -> Column:
        matched_keywords = F.array_intersect(words, keywords)
        resolved = evaluate_once(
            matched_keywords, lambda matched: _detect_licenses(words, matched, rules)
        )
        return evaluate_once(
            resolved, lambda detections: _summarize_detections(words, detections)
        )

    return evaluate_once(split_words(text), scan_words)


def _detect_licenses(words: Column, keywords: Column, rules: Column) -> Column:
    candidate_rules = F.filter(
        rules, lambda rule: F.array_contains(keywords, rule["keyword"])
    )

    def find_matches_per_rule(padded_text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules,
            lambda rule: F.regexp_like(padded_text, _whole_word_pattern(rule)),
        )
        return F.transform(
            matching_rules, lambda rule: _find_rule_matches(padded_text, rule)
        )

    padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return F.when(
        F.size(keywords) > 0,
        evaluate_once(
            evaluate_once(padded_text, find_matches_per_rule), _resolve_overlaps
        ),
    ).otherwise(F.array())


def _whole_word_pattern(rule: Column) -> Column:
    return F.concat(F.lit(" ("), rule["pattern"], F.lit(")(?= )"))


def _find_rule_matches(padded_text: Column, rule: Column) -> Column:
    """Return all matches of a rule, finding word offsets by bracketing matches and re-splitting."""

    def find_indices(words: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.array_compact(
            F.transform(words, lambda word, idx: F.when(predicate(word), idx))
        )

    def extract_detections(words: Column) -> Column:
        return F.zip_with(
            find_indices(words, lambda word: word.startswith("<")),
            find_indices(words, lambda word: word.endswith(">")),
            lambda first, last: F.struct(
                first.cast("bigint").alias("start"),
                (last + 1).cast("bigint").alias("end"),
                *(
                    rule[field].alias(field)
                    for field in ("order", "label", "priority", "confidence", "is_base")
                ),
            ),
        )

    marked_text = F.regexp_replace(
        padded_text, _whole_word_pattern(rule), F.lit(" <$1>")
    )
    return evaluate_once(F.split(F.trim(marked_text), " "), extract_detections)


def _resolve_overlaps(per_rule: Column) -> Column:
    """Return the unsuppressed detections, ordered by position in the text.

    Matches of the same rule never overlap, so at most one per rule starts at any word. After
    sorting, overlapping detections are therefore at most (rule count * longest match) positions
    apart, and only that window needs checking.
    """

    def drop_suppressed(detections: Column, radius: Column) -> Column:
        def should_keep(detection: Column, idx: Column) -> Column:
            window = F.slice(
                detections, F.greatest(idx - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            is_suppressed = F.exists(
                window, lambda other: _suppresses(other, detection)
            )
            return detection["is_base"] | (
                detection["label"].isNotNull() & ~is_suppressed
            )

        return F.filter(detections, should_keep)

    def resolve_sorted(detections: Column) -> Column:
        max_length = F.array_max(
            F.transform(detections, lambda span: span["end"] - span["start"])
        )
        window_radius = (max_length * F.size(per_rule)).cast("int")
        return evaluate_once(
            window_radius, lambda radius: drop_suppressed(detections, radius)
        )

    return evaluate_once(F.sort_array(F.flatten(per_rule)), resolve_sorted)


def _suppresses(other: Column, target: Column) -> Column:
    overlaps = (other["start"] < target["end"]) & (target["start"] < other["end"])
    contains = (other["start"] <= target["start"]) & (target["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > target["end"] - target["start"]
    wins_tie = contains & (is_longer | (other["order"] < target["order"]))
    return overlaps & F.when(
        other["priority"] == target["priority"], wins_tie
    ).otherwise(other["priority"] > target["priority"])


def _summarize_detections(words: Column, detections: Column) -> Column:
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        detections.alias("detections"),
        F.sort_array(F.array_distinct(detections["label"])).alias("labels"),
        F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias("score"),
    )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
