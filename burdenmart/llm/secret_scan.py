"""Credential detection and redaction using a trigram index.

The index is partitioned by document. Each batch builds posting lists for the trigrams the rules
need, evaluates each rule's trigram query, and runs the rule's regex only on the candidate texts.
Posting lists are never shuffled, and adding a rule is cheap unless it has no required trigram, in
which case its regex scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from burdenmart.llm.batches import apply_arrow_udf
from burdenmart.llm.columns import as_column, text_or_empty
from burdenmart.llm.trigrams import TrigramIndex, build_trigram_query

PLACEHOLDER = "[REDACTED]"
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint,"
    " value_start: bigint, value_end: bigint>>"
)

_POSITION_FIELDS = dict.fromkeys(
    ["start", "end", "value_start", "value_end"], pa.int64()
)
_ARROW_SPANS = pa.list_(pa.struct({"kind": pa.string(), **_POSITION_FIELDS}))

Span = tuple[str, int, int, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Capture group `group` holds the secret value, which must have at least `min_length` characters
    to be reported. Character classes and case-insensitive matching use ASCII semantics.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    # Keeping the first character outside the quantifier lets the regex engine skip ahead.
    SecretRule("hex", r"[0-9a-f][0-9a-f]{23,}"),
)

# Match a private key through its END line, regardless of indentation, escaping or line wrapping.
# For a truncated key, match only its armour headers and long Base64 runs.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_BODY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_KEY_LINE = r"(?:Proc-Type|DEK-Info): [\w,-]++|[A-Za-z0-9+/=]{20,}+"
_TRUNCATED_KEY_BODY = rf"(?:(?:\s|\\[rn])*+(?:{_KEY_LINE}))*"

# Token formats as documented by their issuers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
    ),
    SecretRule("temporary_access", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "slack_webhook", r"hooks\.slack\.com/services/([A-Za-z0-9/]{20,})", group=1
    ),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("sendgrid_key", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi_token", r"\bpypi-AgE[\w-]{50,}"),
    SecretRule("huggingface_token", r"\bhf_[A-Za-z0-9]{34}"),
    SecretRule("json_web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "auth_header",
        r"(?i)authorization: *(?:bearer|basic) +([\w.~+/=-]{12,})",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@\[]{3,}+)@", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Column functions that scan full texts for secrets, using no other columns and no shuffle."""

    def __init__(self, rules: Sequence[SecretRule] = DEFAULT_RULES) -> None:
        self._rules = tuple(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._queries = [build_trigram_query(pattern) for pattern in self._patterns]
        self._trigrams = set().union(*(query.trigrams() for query in self._queries))

    def find(self, text: Column | str) -> Column:
        """Return the secret spans in each text as `SPANS_TYPE`.

        Offsets are in code points and end-exclusive. Each rule's matches are leftmost and
        non-overlapping, but matches from different rules may overlap. Spans are sorted by start
        offset, then by rule order. Null or empty text yields an empty array.
        """

        def find_secrets(texts: pa.Array) -> pa.Array:
            return pa.array(self.scan_batch(texts), _ARROW_SPANS)

        return apply_arrow_udf(find_secrets, SPANS_TYPE, text_or_empty(text))

    def redact(self, text: Column | str, placeholder: str = PLACEHOLDER) -> Column:
        """Replace secret values with `placeholder`, preserving nulls.

        Overlapping or adjacent values are merged into a single placeholder.
        """

        def redact_secrets(texts: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), self.scan_batch(texts.fill_null("")))
            redacted = [
                placeholder.join(_split_around_secrets(row, spans)) if spans else row
                for row, spans in rows
            ]
            return pa.array(redacted, texts.type)

        return apply_arrow_udf(redact_secrets, "string", as_column(text).cast("string"))

    def scan_batch(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans for each text in a batch, which must not contain nulls."""
        index = TrigramIndex(texts, self._trigrams)
        strings = texts.to_pylist()
        spans_by_text: list[list[Span]] = [[] for _ in strings]
        for rule, pattern, query in zip(self._rules, self._patterns, self._queries):
            for text_id in index.candidates(query).tolist():
                spans_by_text[text_id] += [
                    (rule.kind, *match.span(), *match.span(rule.group))
                    for match in pattern.finditer(strings[text_id])
                    if len(match[rule.group] or "") >= rule.min_length
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def _split_around_secrets(text: str, spans: Sequence[Span]) -> Iterator[str]:
    """Yield the substrings before, between and after the secret values."""
    previous_end = None
    for start, end in sorted(span[3:] for span in spans):
        if previous_end is None or start > previous_end:
            yield text[previous_end:start]
        previous_end = max(previous_end or 0, end)
    yield text[previous_end:]
