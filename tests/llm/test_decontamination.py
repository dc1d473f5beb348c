import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from burdenmart.llm.columns import split_words
from burdenmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    hash_ngrams,
    is_window_minimum,
)
from burdenmart.llm.jobs import benchmark_overlap
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_documents,
    evaluate,
    make_keyed_documents,
    random_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force(texts, items, window=10):
    """Yield each text's word count, matched word positions and item IDs by exhaustive search."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), sorted(hit_positions), sorted(matched_ids - {None})


def make_benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def assert_matches_brute_force(spark, texts, items, **options):
    docs = with_clashing_columns(make_documents(spark, texts))
    rows = sorted(
        find_contamination(docs, make_benchmark(spark, items), **options).collect()
    )
    actual = [
        (row.n_words, [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in rows
    ]
    assert actual == list(brute_force(texts, items, options.get("window", 10)))
    assert [row.n_hit for row in rows] == [
        len(hit_positions) for _, hit_positions, _ in actual
    ]


def test_split_words_splits_and_lowercases_ascii_only(spark):
    texts = [*EDGE_CASE_TEXTS, "x".join(map(chr, range(300)))]
    assert evaluate(spark, texts, split_words("text")) == [
        words_of(text) for text in texts
    ]


def test_winnowing_keeps_about_two_hashes_per_window(spark):
    docs = make_documents(spark, [random_text(1, 5_000)]).select(
        split_words("text").alias("words")
    )
    hashes = docs.select(hash_ngrams(F.col("words"), 5).alias("hashes"))
    exploded = hashes.select("hashes", F.posexplode_outer("hashes"))
    minima = (
        exploded.where(is_window_minimum(F.col("hashes"), F.col("pos"), 6))
        .select("pos")
        .collect()
    )
    positions = sorted(position for (position,) in minima)
    assert max(after - before for before, after in zip(positions, positions[1:])) <= 6
    assert len(positions) == pytest.approx(5_000 * 2 / 7, rel=0.1)


@pytest.mark.parametrize("lengths", [(10, 11, 30), (7, 9, 14), (3, 4, 5, 6, 12)])
def test_handles_hash_ties_and_overlaps_with_two_word_vocabulary(spark, lengths):
    rng = random.Random(lengths[0])
    texts = [" ".join(rng.choices("ab", k=count)) for count in range(120)]
    items = [
        (n, ", ".join(rng.choices("AB", k=count)))
        for n, count in enumerate(lengths * 2)
    ]
    assert_matches_brute_force(spark, texts, items)


def test_handles_edge_case_texts_and_benchmark_items(spark):
    passage = random_text(2, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(3, 100_000)} {passage.upper()}",
        "x " * 30_000,
        random_text(2, 9),
    ]
    items = [(1, passage), (1, passage), (2, passage), (3, "X!"), (None, "École")]
    items += [(4, None), (5, "?")]
    assert_matches_brute_force(spark, texts, items)


def test_handles_custom_window_and_ngram_sizes_without_broadcast(spark, as_if_large):
    texts = [
        f"{random_text(seed, 20)} {random_text(99, seed % 12)}" for seed in range(60)
    ]
    assert_matches_brute_force(
        spark,
        texts,
        [(7, random_text(99, 30)), (8, random_text(5, 2))],
        window=6,
        gram=3,
    )


def test_handles_shared_item_prefix_repeated_in_document(spark):
    instruction = random_text(1, 30)
    items = [(n, f"{instruction} {random_text(n, 12)}") for n in range(2, 500)]
    items += [
        (n, f"{random_text(1, 15)} {random_text(n, 12)}") for n in range(500, 600)
    ]
    texts = [
        f"{instruction} " * 200,
        random_text(1, 10),
        random_text(7, 12),
        items[5][1],
        random_text(600, 40),
    ]
    assert_matches_brute_force(spark, texts, items)


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, random_text(1, 12))])
    assert_matches_brute_force(spark, [random_text(1, 12), None], [])


def test_checks_rows_independently_and_preserves_columns(spark):
    leaked = random_text(1, 12)
    clean = random_text(2, 12)
    rows = [
        (1, leaked),
        (1, leaked),
        (1, clean),
        (2, clean),
        (2, clean),
        (None, leaked),
        (None, None),
    ]
    docs = with_clashing_columns(make_keyed_documents(spark, rows))
    benchmark = make_benchmark(spark, [(1, leaked)])
    hit_counts = [row.n_hit for row in find_contamination(docs, benchmark).collect()]
    assert sorted(hit_counts) == [0] * 4 + [12] * 3
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(str(row[:2]) for row in clean_docs.collect()) == [
        str(r) for r in rows if r[1] != leaked
    ]


def test_job_matches_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_stored_rows(sample_dir, "benchmark")
    ]
    expected = []
    for doc, (n_words, hit_positions, ids) in zip(
        docs, brute_force((doc["text"] for doc in docs), items)
    ):
        digest = sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                n_words,
                len(hit_positions),
                len(ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(benchmark_overlap(spark, sample_dir).collect()) == sorted(expected)
