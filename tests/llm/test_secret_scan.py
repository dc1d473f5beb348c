import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from burdenmart.llm.jobs import secret_report
from burdenmart.llm.secret_scan import DEFAULT_RULES, FORMAT_RULES, SecretScanner
from burdenmart.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate, random_text, read_stored_rows

# All credentials in this file are synthetic test data.
FILLER = "Zz9Yy8Xx7W" * 8
FAKE_SECRETS = {
    "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{FILLER}\n",
    "temporary_access": f"ASIA{FILLER[:16].upper()}",
    "github_token": f"ghp_{FILLER[:36]}",
    "gitlab_token": f"glpat-{FILLER[:20]}",
    "slack_token": f"xoxb-{FILLER[:20]}",
    "slack_webhook": f"https://hooks.slack.com/services/{FILLER[:30]}",
    "google_api_key": f"AIza{FILLER[:35]}",
    "stripe_key": f"sk_live_{FILLER[:24]}",
    "sendgrid_key": f"SG.{FILLER[:22]}.{FILLER[:43]}",
    "npm_token": f"npm_{FILLER[:36]}",
    "pypi_token": f"pypi-AgE{FILLER[:60]}",
    "huggingface_token": f"hf_{FILLER[:34]}",
    "json_web_token": f"eyJ{FILLER[:12]}.eyJ{FILLER[:12]}.{FILLER[:12]}",
    "auth_header": f"Authorization: Bearer {FILLER[:20]}",
    "url_password": f"db://someone:{FILLER[:10]}@example.invalid",
}

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
BASE_DEFINITIONS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_DEFINITIONS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def candidates(pattern, texts):
    query = build_trigram_query(re.compile(pattern, re.ASCII))
    return TrigramIndex(pa.array(texts), query.trigrams()).candidates(query).tolist()


def random_pattern(rng, depth=3):
    if not depth:
        return rng.choice(r"a b ab Ba abc bca é [ab] [^a] . \b (?=a)".split())
    left = random_pattern(rng, depth - 1)
    right = random_pattern(rng, depth - 1)
    quantifier = (
        rng.choice(["?", "*", "+", "{2}", "{1,2}", "{4}", "+?"]) if depth < 3 else ""
    )
    return rng.choice(
        [left + right] * 2 + [f"({left}|{right})", f"(?:{left}){quantifier}{right}"]
    )


def test_trigram_index_has_no_false_negatives():
    rng = random.Random(3)
    texts = ["".join(rng.choices("aabbcBé ", k=rng.randint(0, 14))) for _ in range(400)]
    n_pruned = 0
    for _ in range(500):
        pattern = rng.choice(["", "(?i)"]) + random_pattern(rng)
        candidate_ids = candidates(pattern, texts)
        matching_ids = {
            n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }
        assert matching_ids <= set(candidate_ids), pattern
        n_pruned += len(texts) - len(candidate_ids)
    assert n_pruned > 500 * len(texts) / 3


def test_postings_are_intersected_and_respect_text_boundaries():
    texts = ["my API_KEY", "apikey", "api key", "api", "key", ""]
    assert candidates("(?i)api_?key", texts) == [0, 1]


def test_only_hex_rule_requires_full_scan():
    patterns = {rule.kind: re.compile(rule.pattern, re.ASCII) for rule in DEFAULT_RULES}
    assert [
        kind
        for kind, pattern in patterns.items()
        if build_trigram_query(pattern) == MATCH_ALL
    ] == ["hex"]


def test_detects_and_redacts_each_token_format(spark):
    assert list(FAKE_SECRETS) == [rule.kind for rule in FORMAT_RULES]
    texts = [f"é {secret} end" for secret in FAKE_SECRETS.values()]
    scanner = SecretScanner()
    detections = evaluate(spark, texts, scanner.find("text"))
    assert [[span.kind for span in spans] for spans in detections] == [
        [kind] for kind in FAKE_SECRETS
    ]
    assert not any(
        "zz9" in text.lower() for text in evaluate(spark, texts, scanner.redact("text"))
    )
    assert not any(evaluate(spark, texts, scanner.find(scanner.redact("text"))))


@pytest.mark.parametrize("is_cut_off", [False, True])
def test_fully_redacts_private_keys_in_any_layout(spark, is_cut_off):
    line_breaks = ["\n", "\r\n", "\n    ", r"\n", " "]
    encryption_headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0F0F", ""]
    headers_by_kind = {
        "PRIVATE KEY": [],
        "RSA PRIVATE KEY": encryption_headers,
        "PGP PRIVATE KEY BLOCK": [""],
    }
    texts = []
    for kind, headers in headers_by_kind.items():
        closing_lines = [] if is_cut_off else ["Zz9=", f"-----END {kind}-----"]
        lines = [
            f"-----BEGIN {kind}-----",
            *headers,
            FILLER[:64],
            FILLER[:64],
            *closing_lines,
        ]
        texts += [
            f"key: {line_break.join(lines)}\nplain words" for line_break in line_breaks
        ]
    redacted = evaluate(spark, texts, SecretScanner().redact("text"))
    assert set(redacted) == {"key: [REDACTED]\nplain words"}


def test_redacts_url_password_regardless_of_credential_length(spark):
    # The usernames and passwords are synthetic test data.
    credentials = [
        ("u" * n, "Z" * m) for n, m in [(4, 129), (4, 200), (65, 3), (5_000, 100_000)]
    ]
    texts = [
        f"https://{user}:{password}@example.invalid" for user, password in credentials
    ]
    expected = [f"https://{user}:[REDACTED]@example.invalid" for user, _ in credentials]
    incomplete_urls = ["://u:" + "Z:" * 200_000, "://u:ZZZ" * 50_000]
    redacted = evaluate(spark, texts + incomplete_urls, SecretScanner().redact("text"))
    assert redacted == expected + incomplete_urls


def test_detects_each_unterminated_key_header_separately():
    (spans,) = SecretScanner().scan_batch(
        pa.array(["-----BEGIN PRIVATE KEY----- so " * 50_000])
    )
    assert [end - start for _, start, end, *_ in spans] == [27] * 50_000


def test_base_spans_match_full_scan_on_edge_case_and_long_texts(spark):
    rng = random.Random(4)
    fragments = [
        "ToKeN",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        "abc",
        "0123456789ab",
        "AKIA",
        "😀",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        fuzz_texts[0],
        f"{random_text(1, 200_000)} passwd:abcdef",
        "f" * 300_000,
    ]
    detections = evaluate(spark, texts, SecretScanner().find("text"))
    assert [[span[:3] for span in spans] for spans in detections] == [
        base_spans(text) for text in texts
    ]
    assert {span.kind for spans in detections for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert evaluate(spark, [], SecretScanner().find("text")) == []


def test_redaction_merges_overlapping_secrets_and_preserves_clean_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀 token = "x{"ab" * 15}y" and {"c" * 24}',
        f"{'d' * 30}!",
    ]
    expected = [
        *EDGE_CASE_TEXTS,
        '😀 token = "[REDACTED]" and [REDACTED]',
        "[REDACTED]!",
    ]
    assert evaluate(spark, texts, SecretScanner().redact("text")) == expected


def test_job_matches_full_scan(spark, sample_dir):
    expected = []
    for doc in read_stored_rows(sample_dir, "documents"):
        spans = base_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in BASE_DEFINITIONS
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(secret_report(spark, sample_dir).collect()) == sorted(expected)
