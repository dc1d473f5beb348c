import random
import re
from re import _constants as ops
from re import _parser

from burdenmart.llm.jobs import license_report
from burdenmart.llm.license_signatures import SIGNATURES
from burdenmart.llm.licenses import scan_licenses
from tests.llm.corpus import ASCII_LOWER, EDGE_CASE_TEXTS, evaluate, read_stored_rows
from tests.plan_checks import explain_plan

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "GNU Lesser General\n * Public Licence, v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License as published by the Free Software Foundation, either "
    "version 3 of the License": ["agpl-3"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Dual: MIT license or Apache License 2.0. All rights reserved.": [
        "all-rights-reserved",
        "apache-2",
        "mit",
    ],
    "This photo is not in the public domain, and the code is GPL-compatible.": [],
    "Er kam mit dem Zug. Thunder the mit licenses, acc by ncc.": [],
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def example(parsed_pattern, rng):
    """Generate a random string that matches a parsed regex."""
    text = ""
    for op, argument in parsed_pattern:
        if op is ops.LITERAL:
            text += chr(argument)
        elif op is ops.RANGE:
            text += chr(rng.randint(*argument))
        elif op is ops.IN:
            text += example([rng.choice(argument)], rng)
        elif op is ops.BRANCH:
            text += example(rng.choice(argument[1]), rng)
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            count = rng.randint(argument[0], min(argument[1], 3))
            text += "".join(example(argument[2], rng) for _ in range(count))
        else:
            assert op is ops.NOT_LITERAL
            text += "z"
    return text


def brute_force(text):
    """Return (start, end, order) detections by running all rules and comparing matches pairwise."""
    normalized = f" {' '.join(split_words(text))} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            order,
            rule,
        )
        for order, rule in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def is_suppressed(start, end, order, rule):
        return any(
            other_rule.priority > rule.priority
            or other_rule.priority == rule.priority
            and other_start <= start < end <= other_end
            and (other_end - other_start, -other_order) > (end - start, -order)
            for other_start, other_end, other_order, other_rule in matches
            if other_start < end and start < other_end
        )

    return sorted(
        m[:3] for m in matches if m[3].is_base or m[3].label and not is_suppressed(*m)
    )


def test_signature_matches_contain_their_keyword():
    rng = random.Random(0)
    for signature in SIGNATURES:
        parsed_pattern = _parser.parse(signature.pattern)
        for text in (example(parsed_pattern, rng) for _ in range(40)):
            assert signature.keyword in text.split(" "), signature
            assert text.split(" ") == split_words(text), signature


def test_assigns_most_specific_labels_to_known_notices(spark):
    scans = evaluate(spark, NOTICES, scan_licenses("text"))
    assert dict(zip(NOTICES, (scan.labels for scan in scans))) == NOTICES
    assert all(
        0 <= scan.score <= 1 and bool(scan.score) == bool(scan.labels) for scan in scans
    )


def test_keyword_prefilter_and_overlap_suppression_match_brute_force(spark):
    rng = random.Random(1)
    phrases = [
        example(_parser.parse(signature.pattern), rng) for signature in SIGNATURES
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *phrases,
        *(" ".join(rng.choices(phrases, k=12)) for _ in range(60)),
    ]
    for text, scan in zip(texts, evaluate(spark, texts, scan_licenses("text"))):
        assert [detection[:3] for detection in scan.detections] == brute_force(
            text
        ), text
        assert scan.n_words == len(split_words(text))


def test_handles_long_texts_duplicates_and_empty_input(spark):
    texts = [
        "word " * 200_000 + "cc-by-nc",
        "CC BY-NC. " * 20_000,
        "CC BY-NC. " * 20_000,
    ]
    sparse_scan, dense_scan, duplicate_scan = evaluate(
        spark, texts, scan_licenses("text")
    )
    assert [detection.start for detection in sparse_scan.detections] == [200_000]
    assert len(dense_scan.detections) == 20_000 and dense_scan == duplicate_scan
    assert evaluate(spark, [], scan_licenses("text")) == []


def test_job_counts_base_phrases_in_one_pass_without_udf_or_shuffle(spark, sample_dir):
    expected = []
    for doc in read_stored_rows(sample_dir, "documents"):
        words = split_words(doc["text"])
        labels_by_position = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        span = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        labels = ",".join(sorted(set(labels_by_position.values())))
        expected.append(
            (doc["doc_id"], len(words), len(labels_by_position), *span, labels)
        )
    report = license_report(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", explain_plan(report))
    assert explain_plan(report).count("translate(") == 1
    rows = sorted(report.collect())
    assert [row[:6] for row in rows] == sorted(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
