from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burdenmart.llm.batches import hash_values
from burdenmart.llm.bpe import RANK_FILE, BytePairTokenizer, merge_bytes
from burdenmart.llm.jobs import token_round_trip
from burdenmart.llm.vocabulary import PerfectHash, read_rank_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    evaluate,
    random_text,
    read_stored_rows,
    table,
)
from tests.plan_checks import explain_plan

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def test_perfect_hash_is_minimal_and_finds_only_known_tokens():
    tokens = read_rank_file(RANK_FILE)
    lookup = PerfectHash(tokens)
    assert sorted(lookup.slots(hash_values(lookup.tokens))) == list(range(len(tokens)))
    assert lookup.find(lookup.tokens).tolist() == list(range(len(tokens)))
    assert set(
        lookup.find(pa.array([b"", *(token + b"\xff\x00" for token in tokens)]))
    ) == {-1}


def test_merges_leftmost_pair_first_on_ties():
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, b"aa", b"aab"])}
    assert merge_bytes(b"aaab", ranks) == (256, ord("a"), ord("b"))


def test_rejects_vocabulary_missing_single_byte_token():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairTokenizer(SINGLE_BYTES[1:])


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab 's\n1."))
)
def test_encode_batch_matches_tiktoken(tokenizer, library_encoding, texts):
    actual = tokenizer.encode_batch(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library_encoding.encode_ordinary(text) for text in texts]


def test_pretokenization_matches_tiktoken_for_all_code_points(
    tokenizer, library_encoding
):
    # A symbol is grouped with the following apostrophe, splitting "'s"; a letter or digit is not.
    samples = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x110000))
    ]
    texts = [
        "".join(samples[start : start + 64]) for start in range(0, len(samples), 64)
    ]
    actual = tokenizer.encode_batch(pa.array(texts)).to_pylist()
    expected = map(library_encoding.encode_ordinary, texts)
    assert [
        text[0]
        for text, ids, expected_ids in zip(texts, actual, expected)
        if ids != expected_ids
    ] == []


def test_edge_case_long_and_repeated_texts_encode_and_round_trip(
    spark, tokenizer, library_encoding
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        random_text(1, 60_000),
        "ab" * 10_000,
        " " * 5_000 + "a",
    ]
    ids = tokenizer.encode("text")
    assert evaluate(spark, texts, ids) == [
        library_encoding.encode_ordinary(t or "") for t in texts
    ]
    assert evaluate(spark, texts, tokenizer.decode(ids)) == [
        (t or "").encode() for t in texts
    ]
    assert evaluate(spark, [], tokenizer.decode(ids)) == []


def test_selecting_ids_and_decoded_text_encodes_once(spark, tokenizer):
    encoded_df = make_documents(spark, ["a"]).select(
        tokenizer.encode("text").alias("ids")
    )
    assert (
        explain_plan(encoded_df.select("ids", tokenizer.decode("ids"))).count(
            "encode_batch("
        )
        == 1
    )


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    id_lists = [[64], None, [64, None], [], [-1], [50_256, 64], [65]]
    df = table(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded = [
        value for _, value in sorted(df.select("n", tokenizer.decode("ids")).collect())
    ]
    assert decoded == [b"a", None, None, b"", None, None, b"b"]


def test_token_round_trip_hashes_every_document_and_encodes_once(
    spark, sample_dir, library_encoding
):
    expected = []
    for doc in read_stored_rows(sample_dir, "documents"):
        ids = library_encoding.encode_ordinary(doc["text"])
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result = token_round_trip(spark, sample_dir)
    assert explain_plan(result).count("encode_and_decode(") == 1
    assert "Exchange" not in explain_plan(result)
    assert sorted(result.collect()) == sorted(expected)
