from __future__ import annotations

import pytest
import tiktoken

from burdenmart.llm.bpe import RANK_FILE, BytePairTokenizer
from burdenmart.llm.pretokens import PUBLISHED_PATTERN
from burdenmart.llm.vocabulary import read_rank_file


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer.load()


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(read_rank_file(RANK_FILE))}
    return tiktoken.Encoding(
        "plain", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
