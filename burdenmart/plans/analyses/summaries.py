"""Single-pass aggregations whose state stays bounded regardless of input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.codes import diagnosis_category, state_code
from burdenmart.functions.labels import disease_group
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import filter_to_study, staged_admissions
from burdenmart.session import materialize, releases_scratch
from burdenmart.sources.landing import ACCEPTED_CLAIMS_FILE_GROUP, Delivery
from burdenmart.study import SMOKING, Study

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

CATEGORY_PREFIX_PATTERN = r"\A[A-Z][0-9]{2}"


def approx_cost_quantiles(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Estimate p50, p90 and p99 of gross cost and length of stay, per year and disease group."""
    admissions = drop_null_keys(
        filter_to_study(staged_admissions(spark, data_dir), study), ["diag_princ"]
    )
    summaries = (
        F.struct(
            F.count(column).alias("n_values"),
            F.percentile_approx(
                F.col(column).cast("double"),
                list(QUANTILES.values()),
                QUANTILE_ACCURACY,
            ).alias("quantiles"),
        ).alias(measure)
        for measure, column in {"cost": "gross_cost", "stay": "stay_days"}.items()
    )
    quantiles = (
        F.get("summary.quantiles", i).alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        admissions.groupBy(
            "nu_ano", disease_group("diag_princ", study.rules).alias("desc_doenca")
        )
        .agg(*summaries)
        .unpivot(["nu_ano", "desc_doenca"], None, "measure", "summary")
        .select("nu_ano", "desc_doenca", "measure", "summary.n_values", *quantiles)
        .where(F.col("n_values") > 0)
    )


def approx_distinct_admissions(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Estimate distinct admission numbers by year and state of residence, with all subtotals.

    Subtotals merge the HyperLogLog sketches from the finest grain instead of rescanning the rows.
    Admission numbers are hashed first, because a sketch would ignore the empty string.
    """
    admissions = filter_to_study(staged_admissions(spark, data_dir), study)
    return (
        drop_null_keys(admissions, ["n_aih", "munic_res"])
        .groupBy("nu_ano", state_code("munic_res").alias("state_code"))
        .agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_agg(F.xxhash64("n_aih"), SKETCH_BITS).alias("numbers"),
        )
        .cube("nu_ano", "state_code")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.hll_sketch_estimate(F.hll_union_agg("numbers")).alias(
                "distinct_admissions"
            ),
        )
    )


@releases_scratch
def approx_frequent_diagnosis_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 1_000,
    group: str = ACCEPTED_CLAIMS_FILE_GROUP,
) -> DataFrame:
    """Return the (primary, secondary) category pairs found in at least 1 / `one_in` of admissions.

    There are only 2,600 well-formed categories, so counting every pair takes no more memory than a
    sketch would, and the counts are exact.
    """
    has_valid_categories = F.col("diag_princ").rlike(CATEGORY_PREFIX_PATTERN) & F.col(
        "diag_secun"
    ).rlike(CATEGORY_PREFIX_PATTERN)
    pair_counts = materialize(
        Delivery(spark, data_dir)
        .rows()
        .where((F.col("file_group") == group) & has_valid_categories)
        .groupBy(
            diagnosis_category("diag_princ").alias("primary_category"),
            diagnosis_category("diag_secun").alias("secondary_category"),
        )
        .agg(F.count("*").alias("estimated_rows"))
    )
    with_total = pair_counts.withColumn(
        "n_total", pair_counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.where(F.col("estimated_rows") * one_in >= F.col("n_total"))
