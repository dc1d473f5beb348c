import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from burdenmart.llm import hyperminhash, near_duplicates
from burdenmart.llm.jobs import near_duplicate_groups
from burdenmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_documents,
    make_keyed_documents,
    random_text,
    read_stored_rows,
    with_clashing_columns,
    random_words,
)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    }


def brute_force(texts_by_id, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared):
                min_id, max_id = sorted(
                    [component_ids[left_id], component_ids[right_id]]
                )
                component_ids = {
                    doc: min_id if label == max_id else label
                    for doc, label in component_ids.items()
                }
    return [
        (doc, len(shingle_sets[doc]), component_ids[doc], doc == component_ids[doc])
        for doc in sorted(shingle_sets)
    ]


def assert_matches_brute_force(spark, texts, config):
    result = find_near_duplicates(
        with_clashing_columns(make_documents(spark, texts)), config
    )
    expected = brute_force(dict(enumerate(texts)), config.percent)
    assert sorted(result.drop("text_digest").collect()) == expected


def mutate_text(words, n_changes, seed):
    mutated = list(words)
    positions = random.Random(seed).sample(range(len(mutated)), n_changes)
    for position, word in zip(positions, random_words(seed, n_changes)):
        mutated[position] = word
    return " ".join(mutated)


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_estimates_and_band_match_rate_approximate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    estimates, match_rates = [], []
    for _ in range(60):
        union = rng.integers(0, 2**64, size, np.uint64)
        hash_sets = [union[: size * 8 // 10], union[size * 2 // 10 :]]
        left_sketch, right_sketch = hyperminhash.build_sketches(hash_sets)
        sizes = np.array([len(hash_sets[1])])
        estimates.append(
            hyperminhash.estimate_jaccard(
                left_sketch, len(hash_sets[0]), right_sketch[None], sizes
            )[0]
        )
        match_rates.append((left_sketch == right_sketch).mean())
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.02)


def test_expected_collisions_match_observed_for_disjoint_sets():
    rng = np.random.default_rng(0)
    registers = hyperminhash.build_sketches(
        list(rng.integers(0, 2**64, (400, 5_000), np.uint64))
    )
    observed = (registers[:200, None] == registers[None, 200:]).sum(axis=2).mean()
    (expected,) = hyperminhash.expected_collisions(5_000, np.array([5_000]))
    assert observed == pytest.approx(expected, rel=0.1)


def test_shingle_set_sizes_for_edge_case_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d",
        "a b c d e",
        "a " * 50,
        "",
    ]
    for batch in (texts, [""], []):
        shingle_sets = hyperminhash.build_shingle_sets(pa.array(batch, pa.string()), 5)
        assert [len(hashes) for hashes in shingle_sets] == [
            len(shingles(text)) for text in batch
        ]


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    chain_words = random_words(1, 400)
    long_doc_words = random_words(2, 60_000)
    chain_texts = [
        " ".join(chain_words[start : start + 104]) for start in range(280, -1, -8)
    ]
    boundary_texts = [
        random_text(3, 24),
        random_text(3, 21),
        random_text(4, 104),
        random_text(4, 88),
    ]
    short_texts = ["One two", "one\tTWO", "one two three", "É b", "é b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain_texts,
        *boundary_texts,
        *short_texts,
    ]
    texts += [" ".join(long_doc_words), mutate_text(long_doc_words, 50, 9)]
    assert_matches_brute_force(spark, texts, SimilarityConfig(85))


def test_finds_all_matches_in_sparse_cluster_across_blocks(spark, as_if_large):
    original = random_words(1, 120)
    variants = [mutate_text(original, 1 + seed % 4, 100 + seed) for seed in range(70)]
    mutated_variants = [
        mutate_text(text.split(), 1, 200 + seed) for seed, text in enumerate(variants)
    ]
    texts = variants + mutated_variants + [variants[0]] * 70
    assert_matches_brute_force(spark, texts, SimilarityConfig(85, block_shingles=5_000))


def test_resolves_dense_cluster_in_first_pass(spark, monkeypatch):
    visit_counts = []
    original_visits = near_duplicates._visits

    def visits_spy(*args):
        visits = original_visits(*args)
        visit_counts.append(visits.count())
        return visits

    monkeypatch.setattr(near_duplicates, "_visits", visits_spy)
    texts = [f"{random_text(1, 150)} {number}" for number in range(1_000)]
    result = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_shingles=22_000)
    )
    assert {row.component_id for row in result.collect()} == {0}
    assert visit_counts[0] < 30 * len(texts) and visit_counts[1:] == [0]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (random_text(seed, 30) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (6, first),
        (None, first),
        (6, second),
        (None, third),
    ]
    rows += [(7, None), (8, None)]
    docs = with_clashing_columns(make_keyed_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, first), (6, second), (7, None), (8, None), (None, third)]
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    texts_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(sample_dir, "documents")
    }
    assert sorted(near_duplicate_groups(spark, sample_dir).collect()) == brute_force(
        texts_by_id, 85
    )
