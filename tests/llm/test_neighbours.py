import math

import numpy as np
import pyarrow as pa
import pytest

from burdenmart.llm import neighbours
from burdenmart.llm.jobs import embedding_neighbours
from burdenmart.llm.neighbours import Quantizer, build_index, find_nearest_neighbours
from tests.llm.corpus import read_stored_rows, table, with_clashing_columns


def make_embeddings(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "vec_id bigint, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_close_to_brute_force(rows, vectors, query_ids):
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(similarities, -2)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    assert len(rows) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in rows} & expected) >= 0.99 * len(
        expected
    )
    for row in rows:
        assert row.score == pytest.approx(
            similarities[row.query_id, row.vec_id], abs=1e-12
        )


def test_estimates_are_unbiased_and_within_error_bounds():
    vectors = np.random.default_rng(0).normal(size=(2_000, 48)) + 0.7
    quantizer = Quantizer.around(
        l2_normalize(vectors).mean(axis=0), least_bits=256, seed=1
    )
    codes = quantizer.encode(pa.array(vectors.tolist()))
    estimates, margins = quantizer.bounds(vectors[:100], codes, confidence=3)
    errors = estimates - l2_normalize(vectors[:100]) @ l2_normalize(vectors).T
    assert len(codes[0]["bits"].as_py()) == 32
    assert abs(errors.mean()) < 0.002
    assert (np.abs(errors) > margins).mean() < 0.005


def test_error_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    scored_counts = []
    original_cosines = neighbours._cosines
    monkeypatch.setattr(
        neighbours,
        "_cosines",
        lambda *args: scored_counts.append(len(args[1])) or original_cosines(*args),
    )
    vectors = pa.array(np.random.default_rng(1).normal(size=(20_000, 64)).tolist())
    quantizer = Quantizer.around(np.zeros(64), least_bits=256, seed=0)
    candidates = pa.table(
        {"id": range(20_000), "vector": vectors, "code": quantizer.encode(vectors)}
    )
    assert (
        len(
            neighbours._search_tile(
                candidates[:50], candidates, quantizer, 5, True, 3.0
            )
        )
        == 250
    )
    assert sum(scored_counts) < 0.04 * 50 * 20_000


def test_recall_with_many_query_and_index_blocks(spark):
    vectors = np.random.default_rng(2).normal(size=(1_500, 20)) + 0.3
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 5 = 0"), block_bytes=20_000
    )
    assert_close_to_brute_force(result.collect(), vectors, range(0, 1_500, 5))


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 9))
    vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    actual = sorted(
        find_nearest_neighbours(
            build_index(embeddings), embeddings.where("vec_id = 6")
        ).collect()
    )
    assert [(row.rank, row.vec_id) for row in actual] == list(
        enumerate([0, 3, 9, 12, 15], 1)
    )


def test_ignores_invalid_rows_and_deduplicates_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [3e200, 4e200]),
        (11, [3e200, 4e200]),
        (12, [-1e-200, 0.0]),
    ]
    embeddings = make_embeddings(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    )
    actual = sorted(
        find_nearest_neighbours(
            build_index(embeddings), embeddings.where("vec_id <= 10")
        ).collect()
    )
    assert actual == [(10, 1, 11, pytest.approx(0.6)), (10, 2, 12, -1.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings = make_embeddings(spark, rows)
    assert find_nearest_neighbours(build_index(embeddings), embeddings).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    stored_rows = sorted(
        read_stored_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in stored_rows])
    actual = embedding_neighbours(spark, sample_dir).collect()
    assert_close_to_brute_force(actual, vectors, range(0, len(vectors), 50))
