"""Pre-tokenization: splitting text into the pieces that byte-level BPE encodes independently.

The letter and digit character classes depend on the Unicode version. tiktoken uses Unicode 16 while
the `regex` module uses a newer version, so characters added since then are treated as symbols here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from burdenmart.llm.batches import lengths_to_offsets

# The pattern that the public 50k rank files were trained with.
PUBLISHED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The code points that became letters or digits in Unicode 17 and 18.
_NEWER_UNICODE_CODE_POINTS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = "".join(
    "-".join(chr(int(code_point, 16)) for code_point in span.split("-"))
    for span in _NEWER_UNICODE_CODE_POINTS.split()
)
# Check the enclosing range first so that most characters skip the individual range checks.
_NEWER_UNICODE_CLASS = f"[[{_NEWER_UNICODE_RANGES[0]}-{_NEWER_UNICODE_RANGES[-1]}]&&[{_NEWER_UNICODE_RANGES}]]"

SPLIT_PATTERN = regex.compile(
    regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--{_NEWER_UNICODE_CLASS}]", PUBLISHED_PATTERN),
    regex.VERSION1,
)
_FAST_PATH_PATTERN = regex.compile(PUBLISHED_PATTERN)


def pretokenize_batch(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flattened, dictionary-encoded array of pre-tokens and each text's offset into it.

    Texts without newer Unicode characters use the published pattern, which is faster and splits
    them identically.
    """
    has_newer_unicode = pc.match_substring_regex(
        texts, f"[{_NEWER_UNICODE_RANGES}]"
    ).to_pylist()
    pretokens_per_text = [
        pa.array(
            (SPLIT_PATTERN if needs_slow_path else _FAST_PATH_PATTERN).findall(text),
            pa.large_string(),
        )
        for text, needs_slow_path in zip(texts.to_pylist(), has_newer_unicode)
    ]
    flat_pretokens = pa.chunked_array(
        pretokens_per_text, pa.large_string()
    ).combine_chunks()
    return flat_pretokens.dictionary_encode(), lengths_to_offsets(
        [len(pretokens) for pretokens in pretokens_per_text]
    )
