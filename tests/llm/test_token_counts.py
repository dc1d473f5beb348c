import random

from pyspark.sql import functions as F

from burdenmart.llm.pretokens import SPLIT_PATTERN
from burdenmart.llm.token_counts import (
    EDITS_TYPE,
    TREE_TYPE,
    TokenTree,
    apply_edits,
    edit_document,
    token_count,
    token_tree,
)
from burdenmart.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate, random_text, table


def make_edit(start, end, replacement):
    return {"start": start, "end": end, "replacement": replacement}


def run_edits(spark, tokenizer, rows, tree=None):
    """Materialize a token tree for each (text, edits) row, apply the edits and collect results."""
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    docs_df = table(spark, indexed_rows, f"n int, text string, edits {EDITS_TYPE}")
    tree = token_tree("text", tokenizer) if tree is None else tree
    docs_df = materialize(docs_df.withColumn("tree", tree))
    result = docs_df.select(
        "n", apply_edits("text", "edits", tokenizer, "tree").alias("new")
    )
    return sorted(
        result.select("n", "new.*", token_count("new.tree").alias("n_tokens")).collect()
    )


def test_token_counts_match_reference_for_edge_case_and_long_texts(
    spark, tokenizer, library_encoding
):
    texts = [*EDGE_CASE_TEXTS, "x", random_text(1, 50_000)]
    counts = token_count(token_tree("text", tokenizer))
    expected = [len(library_encoding.encode_ordinary(text or "")) for text in texts]
    assert evaluate(spark, texts, counts) == expected
    assert evaluate(spark, [], counts) == []


def test_token_counts_match_reference_after_random_edits(tokenizer, library_encoding):
    rng = random.Random(5)
    fragments = ["'", "r", "e", "l", "s", " ", " ", "\n", "1", ".", "é", "the", "😀"]
    for _ in range(400):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        pieces = SPLIT_PATTERN.findall(text)
        token_counts = [len(tokenizer.encode_piece(piece)) for piece in pieces]
        tree = TokenTree.of_leaves([len(piece) for piece in pieces], token_counts)
        for _ in range(25):
            start = rng.randint(0, len(text))
            replacement = "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 5])))
            edit = make_edit(start, start + rng.choice([0, 0, 1, 2, 9]), replacement)
            result = edit_document(text, tree, [edit], tokenizer)
            text = result["text"]
            tree = TokenTree(**result["tree"])
            assert tree.chars[1] == len(text)
            assert tree.tokens[1] == len(library_encoding.encode_ordinary(text))


def test_edit_reencodes_only_nearby_text(spark, tokenizer, library_encoding):
    text = random_text(2, 40_000)
    pasted = random_text(3, 3_000)
    small_edits = [make_edit(100_000, 100_003, "new")]
    large_edits = [make_edit(50, 50, pasted), make_edit(9_000, 9_001, "x")]
    small, large = run_edits(
        spark, tokenizer, [(text, small_edits), (text, large_edits)]
    )
    assert small.n_reencoded < 400
    assert large.n_reencoded < len(pasted) + 800
    for row in (small, large):
        assert row.n_tokens == len(library_encoding.encode_ordinary(row.text))


def test_handles_null_and_out_of_range_edits(spark, tokenizer, library_encoding):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, make_edit(None, 3, "x")], "one two"),
        ("one two", [make_edit(-5, 3, None)], " two"),
        ("one two", [make_edit(99, 120, "!")], "one two!"),
        ("one two", [make_edit(3, None, "a"), make_edit(3, 1, "b")], "oneba two"),
        ("one two", [make_edit(0, 7, ""), make_edit(0, 0, "again")], "again"),
        (None, [make_edit(2, 4, "from nothing")], "from nothing"),
        (None, [], ""),
    ]
    results = run_edits(spark, tokenizer, [case[:2] for case in cases])
    assert [row.text for row in results] == [case[2] for case in cases]
    assert all(
        row.n_tokens == len(library_encoding.encode_ordinary(row.text))
        for row in results
    )


def test_rebuilds_missing_or_mismatched_tree(spark, tokenizer):
    for tree in (F.lit(None).cast(TREE_TYPE), token_tree(F.lit("other"), tokenizer)):
        (row,) = run_edits(
            spark, tokenizer, [("one two three", [make_edit(0, 4, "")])], tree
        )
        assert (row.text, row.n_tokens) == ("two three", 2)


def test_counts_tokens_before_and_after_edits_without_stored_tree(spark, tokenizer):
    edits = F.array(F.struct(F.lit(0), F.lit(4), F.lit(""))).cast(EDITS_TYPE)
    results = evaluate(
        spark, ["one two three", None], apply_edits("text", edits, tokenizer)
    )
    assert [(row.n_tokens_before, row.tree.tokens[1]) for row in results] == [
        (3, 2),
        (0, 0),
    ]
