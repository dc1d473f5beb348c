import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from burdenmart.llm import quality
from burdenmart.llm.jobs import (
    fit_quality_model,
    is_held_out,
    quality_scores,
    read_table,
)
from burdenmart.llm.quality import drop_low_quality, quality_score, train_quality_model
from burdenmart.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from burdenmart.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    evaluate,
    random_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.plan_checks import explain_plan


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, quality int")


def make_low_quality_text(seed):
    """Generate synthetic low-quality text."""
    return random_text(seed, 40).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_low_quality_text(n) if n % 4 == 0 else random_text(n, 40)
        for n in range(120)
    ]
    label_rows = [(n, int(n % 4 != 0)) for n in range(120)]
    label_rows += [(0, 0), (1, None), (None, 1), (999, 1), (2, 7)]
    return train_quality_model(
        with_clashing_columns(make_documents(spark, texts)), labels(spark, label_rows)
    )


def test_text_statistics_match_hand_computed_values(spark):
    texts = ["Él va 12.\nÉl va 12.\n\n##", None, " \n", "a"]
    stats, null_stats, blank_stats, _ = evaluate(spark, texts, text_statistics("text"))
    assert stats.asDict() == pytest.approx(
        {
            "n_words": 7,
            "mean_word_length": 16 / 7,
            "words_per_line": 7 / 3,
            "letter_share": 8 / 16,
            "capital_share": 2 / 8,
            "digit_share": 4 / 16,
            "punctuation_share": 2 / 16,
            "symbol_share": 2 / 16,
            "letterless_word_share": 3 / 7,
            "short_word_share": 1,
            "top_word_share": 1 / 7,
            "repeated_word_share": 3 / 7,
            "repeated_trigram_share": 1 / 5,
            "repeated_line_share": 1 / 3,
        }
    )
    assert null_stats == blank_stats == (0,) * len(STATISTICS)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design_matrix = np.column_stack(
        [np.ones(2_000, bool), rng.random((2_000, 30)) < 0.3]
    )
    targets = (
        rng.random(2_000) < 1 / (1 + np.exp(1 - design_matrix[:, 1:4] @ [2, -2, 1]))
    ).astype(float)
    weights = fit_lasso_logistic(design_matrix, targets, penalty=0.015)
    gradient = (
        design_matrix.T
        @ (1 / (1 + np.exp(-(design_matrix @ weights))) - targets)
        / 2_000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2, 3]
    assert gradient[:4] == pytest.approx([0, -0.015, 0.015, -0.015], abs=1e-4)
    assert np.abs(gradient[4:]).max() <= 0.015


def test_compiled_rules_recover_conjunction_without_python_udf(spark):
    points = np.random.default_rng(2).random((3_000, 3))
    targets = (points[:, 0] > 0.5) & (points[:, 1] <= 0.4)
    ensemble = fit_rule_ensemble(
        dict(zip("abc", points[:2_000].T)), targets[:2_000].astype(float)
    )
    rows = [
        (*point, bool(label))
        for point, label in zip(points[2_000:].tolist(), targets[2_000:])
    ]
    held_out = table(spark, rows, "a double, b double, c double, truth boolean")
    misclassified = held_out.where(
        (ensemble.probability(F.struct(*"abc")) >= 0.5) != F.col("truth")
    )
    assert "Python" not in explain_plan(misclassified)
    assert misclassified.count() <= 10
    assert len(ensemble.weights) <= 30 and " and " in str(ensemble)


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000), "z" * 500_000, "x"]
    scores = evaluate(spark, texts, quality_score("text", model))
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] == scores[texts.index("x")]


def test_drops_low_quality_documents_and_preserves_columns(spark, model):
    docs = with_clashing_columns(
        make_documents(spark, [random_text(500, 40), make_low_quality_text(501)])
    )
    assert drop_low_quality(docs, model).collect() == docs.where("doc_id = 0").collect()
    assert drop_low_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 1), (0, 0)], 0.5)]
)
def test_score_is_constant_with_too_few_labels(spark, known, score):
    fitted_model = train_quality_model(
        make_documents(spark, ["a", "b"]), labels(spark, known)
    )
    assert evaluate(spark, ["c"], quality_score("text", fitted_model)) == pytest.approx(
        [score]
    )


def test_training_sample_size_is_capped(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_rule_ensemble", lambda features, targets: len(targets)
    )
    docs = make_documents(spark, [random_text(n, 5) for n in range(100)])
    assert (
        train_quality_model(docs, labels(spark, [(n, n % 2) for n in range(900)]), 30)
        == 30
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert fit_quality_model(spark, str(tmp_path)) == fit_quality_model(
        spark, sample_dir
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(read_stored_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        label
        for label in read_stored_rows(sample_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.95
    )
