"""Document quality classification using a small, interpretable rule ensemble on text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from burdenmart.llm.text_statistics import STATISTICS, text_statistics
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.session import scratch_scope

MAX_TRAINING_ROWS = 20_000
QUALITY_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_rows` labelled documents, sampled by id hash.

    Only labels and text statistics are collected to the driver, and scores depend only on the text.
    Labels other than 0 and 1, null ids and labels without a matching document are ignored.
    Duplicate rows count once, and a document with both labels counts once per label. If there are
    no valid labels, the model scores every text 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    valid_labels = (
        valid_labels.where("label IN (0, 1)")
        .distinct()
        .join(texts.select("id").distinct(), "id")
    )
    sort_keys = [F.xxhash64("id"), "id", "label"]
    with scratch_scope(docs.sparkSession):
        sampled_labels = Lookup.of(valid_labels.orderBy(*sort_keys).limit(max_rows))
        sample = (
            join_lookup(texts, sampled_labels, ["id"])
            .select("id", "label", text_statistics("text").alias("statistics"))
            .distinct()
            .orderBy(*sort_keys, "statistics")
            .limit(max_rows)
            .select("label", "statistics.*")
            .toArrow()
        )
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, sample["label"].to_numpy())


def quality_score(text: Column | str, model: RuleEnsemble) -> Column:
    """Return the probability that the full text is high quality. Null text is scored as empty."""
    return model.probability(text_statistics(text))


def drop_low_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = QUALITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows scoring at least `threshold`. Preserves all columns and requires no shuffle."""
    return docs.where(quality_score(text_col, model) >= threshold)
