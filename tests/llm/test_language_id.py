import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from burdenmart.llm import language_id
from burdenmart.llm.jobs import language_predictions
from burdenmart.llm.language_id import LanguageModel, train_language_model
from burdenmart.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate,
    read_stored_rows,
    table,
    with_clashing_columns,
)

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b" a",
    b" abb",
    b"aa",
]
SYLLABLES = {
    "xx": ["ka", "lo", "mi", "tu"],
    "yy": ["sch", "en", "ü", "ber"],
    "zz": ["да", "ни", "ло"],
}


def segmentations(data):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in PIECES:
            first = PIECES.index(data[:length])
            yield from ([first, *rest] for rest in segmentations(data[length:]))


def make_synthetic_text(language, n_words, rng):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def make_labelled_documents(spark, rows):
    return with_clashing_columns(table(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (language, make_synthetic_text(language, 30, rng))
        for language in [*SYLLABLES] * 10
    ]
    edge_case_rows = [(None, "kalomi"), ("none", None), ("none", ""), rows[0]]
    return train_language_model(make_labelled_documents(spark, rows + edge_case_rows))


def test_forward_algorithm_sums_over_all_segmentations():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab é", k=length % 11)) for length in range(80)]
    log_probs = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), size=10).T
    )
    fixed_model = LanguageModel(
        PieceTrie(PIECES), tuple("0123456789"), np.zeros(10), log_probs
    )
    expected = [
        np.logaddexp.reduce(
            [
                log_probs[piece_ids].sum(axis=0)
                for piece_ids in segmentations(text.encode())
            ]
        )
        for text in texts
    ]
    assert fixed_model.log_likelihoods(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_expected_counts_weight_segmentations_by_probability():
    strings = [b"ababa", b" abbaa", b"c"]
    weights = np.array([2, 1, 5])
    log_probs = np.log(np.random.default_rng(2).dirichlet(np.ones(len(PIECES))))
    expected = Counter()
    for data, weight in zip(strings, weights):
        segmentation_probs = [
            (piece_ids, math.exp(log_probs[piece_ids].sum()))
            for piece_ids in segmentations(data)
        ]
        for piece_ids, prob in segmentation_probs:
            for piece_id in piece_ids:
                expected[piece_id] += (
                    weight * prob / sum(p for _, p in segmentation_probs)
                )
    actual = Lattice(pa.array(strings), PieceTrie(PIECES)).expected_counts(
        log_probs, weights
    )
    assert actual == pytest.approx(
        [expected[piece_id] for piece_id in range(len(PIECES))]
    )


def test_predicts_language_of_unseen_short_and_long_texts(spark, model):
    rng = random.Random(3)
    assert model.languages == tuple(SYLLABLES)
    texts = [make_synthetic_text(language, 2, rng).upper() for language in SYLLABLES]
    mixed_language_text = make_synthetic_text("xx", 20_000, rng) + make_synthetic_text(
        "yy", 60_000, rng
    )
    predictions = evaluate(
        spark, [*texts, mixed_language_text, "kalo" * 10_000], model.predict("text")
    )
    assert [prediction.lang for prediction in predictions] == [*SYLLABLES, "yy", "xx"]
    assert all(0.9 < prediction.score <= 1 for prediction in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, evaluate(spark, EDGE_CASE_TEXTS, model.predict("text"))
    ):
        has_letter = any(char.isalpha() for char in text or "")
        assert (
            prediction.lang in model.languages
            if has_letter
            else prediction == ("und", 0)
        )
    assert evaluate(spark, [None], model.predict("text")) == [("und", 0)]
    assert evaluate(spark, [], model.predict("text")) == []


def test_breaks_ties_by_language_order(spark):
    tied_model = train_language_model(
        make_labelled_documents(spark, [("b", "aba"), ("a", "aba")]), PIECES, 1
    )
    assert evaluate(spark, ["ab"], tied_model.predict("text")) == [("a", 0.5)]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(make_labelled_documents(spark, []), PIECES)
    assert evaluate(spark, ["word"], empty_model.predict("text")) == [("und", 0)]


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_labelled_documents(spark, [(language, "a") for language in "abc"]),
            PIECES,
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(sample_dir, "documents")
    }
    rows = language_predictions(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
