import pytest

import corpus_pipeline
from burdenmart.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, with_clashing_columns
from tests.plan_checks import explain_plan

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LEAKED_TEXT = random_text(900, 15)
CLEAN_TEXTS = {n: random_text(n, 60 + n) for n in range(60)}
# The low-quality texts and the password are synthetic test data.
LOW_QUALITY_TEXTS = {
    n: random_text(n, 50).upper().replace(" ", "!! ") for n in range(60, 120)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: f"{CLEAN_TEXTS[2]} one more",
    202: f"{random_text(202, 60)} {LEAKED_TEXT}",
    203: f"{random_text(203, 90)} password: notarealone",
}


def make_corpus(spark, rows):
    records = [
        (doc_id, text, "xx", None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return table(spark, records, SCHEMA)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
    ]
    tables = {
        "documents": make_corpus(
            spark, (CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items()
        ),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, corpus_dir, library_encoding
):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    decoded = {row.doc_id: library_encoding.decode(row.token_ids) for row in rows}
    assert decoded == CLEAN_TEXTS | {
        203: INJECTED_TEXTS[203].replace("notarealone", "[REDACTED]")
    }
    assert len(rows) == len(decoded)
    assert all(
        row.round_trips and row.n_chars == len(decoded[row.doc_id]) for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, corpus_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_TEXTS[0]),
        (50, random_text(1, 100_000)),
        *[(51, CLEAN_TEXTS[3])] * 2,
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    result = materialize(stage(spark, docs, corpus_dir))
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    ids = [row.doc_id for row in result.select("doc_id").collect()]
    assert ids.count(None) == 1 and ids.count(51) == (1 if name == "near_dedup" else 2)
    assert name == "quality_classifier" or set(ids) == {doc_id for doc_id, _ in rows}
    assert stage(spark, make_corpus(spark, []), corpus_dir).collect() == []


@pytest.mark.parametrize(
    ("stage", "function"),
    [
        (corpus_pipeline.filter_quality, "measure_texts("),
        (corpus_pipeline.redact_secrets, "redact_secrets("),
        (corpus_pipeline.encode, "encode_and_decode("),
    ],
)
def test_row_wise_stages_evaluate_udf_once_without_shuffle(
    spark, corpus_dir, stage, function
):
    plan = explain_plan(
        stage(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir)
    )
    assert plan.count(function) == 1 and "Exchange" not in plan
