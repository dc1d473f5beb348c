"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` is the data directory containing the quality labels and the benchmark. All stages but the
last preserve the columns of `docs`, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.llm.bpe import BytePairTokenizer
from burdenmart.llm.columns import text_or_empty
from burdenmart.llm.decontamination import drop_contaminated
from burdenmart.llm.jobs import fit_quality_model, read_table
from burdenmart.llm.near_duplicates import drop_near_duplicates
from burdenmart.llm.quality import drop_low_quality
from burdenmart.llm.secret_scan import SecretScanner
from burdenmart.session import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a model fit on the `sf_dir` labels. Null text scores as empty."""
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster linked by 80% five-word shingle similarity.

    Texts that are null or contain no words never match and are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. Other rows are unchanged."""
    redacted = SecretScanner().redact("text")
    updated_columns = {"text": redacted}
    if "n_chars" in docs.columns:
        is_changed = redacted != F.col("text")
        updated_columns["n_chars"] = F.when(is_changed, F.length(redacted)).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updated_columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips` (whether decoding restores it).

    Null text yields no tokens. Existing columns with these three names are overwritten.
    """
    round_trip = BytePairTokenizer.load().round_trip("text")
    token_columns = {
        "token_ids": round_trip["ids"],
        "n_tokens": F.size(round_trip["ids"]).cast("bigint"),
        "round_trips": round_trip["decoded"] == text_or_empty("text").cast("binary"),
    }
    return docs.withColumns(token_columns).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to the shared directory and read back, so losing an executor
    does not recompute earlier stages. Only the final output is retained after the call.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as materialize_result:
        for _, stage in upstream_stages:
            with scratch_scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
