"""Exact statistics on the distribution of cost per admission."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio, sum_money
from burdenmart.functions.codes import diagnosis_category
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.operators.ranking import exact_quantiles, compute_value_ranks
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import filter_to_study, staged_admissions
from burdenmart.sources.tables import MONEY
from burdenmart.session import releases_scratch
from burdenmart.study import SMOKING, Study

# Amounts have cent precision, so a bucket of this width holds at most 10,000 distinct values.
COST_BUCKET_WIDTH = 100
QUARTILES = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
OUTLIER_IQR_MULTIPLIER = 3
MIN_ROWS_FOR_OUTLIERS = 20


def filter_billed_admissions(admissions: DataFrame, study: Study) -> DataFrame:
    """Keep the study's records with a positive cost and add their primary diagnosis `category`."""
    billed = filter_to_study(admissions, study).where(F.col("gross_cost") > 0)
    return billed.withColumn("category", diagnosis_category("diag_princ"))


@releases_scratch
def cost_concentration(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute the yearly Gini index of cost and the share of the top 1% and 10% of admissions."""
    billed = filter_billed_admissions(staged_admissions(spark, data_dir), study)
    cost, n_equal, n_below, n = map(
        F.col, ("gross_cost", "n_equal", "n_below", "n_group")
    )
    n_above = n - n_below - n_equal
    total = sum_money(cost * n_equal)

    def top_quantile_share(n_quantiles: int) -> Column:
        n_remaining = F.greatest(F.ceil(n / n_quantiles) - n_above, F.lit(0))
        return ratio(F.sum(cost * F.least(n_equal, n_remaining)), total)

    # For tied values, the Gini weights 2i - n - 1 average to n_below - n_above.
    rank_weighted_sum = F.sum((cost * n_equal).cast("double") * (n_below - n_above) / n)
    return (
        compute_value_ranks(billed, ["nu_ano"], "gross_cost", COST_BUCKET_WIDTH)
        .groupBy("nu_ano")
        .agg(
            F.sum(n_equal).alias("n_rows"),
            total.alias("gross_cost"),
            top_quantile_share(100).alias("top_1_share"),
            top_quantile_share(10).alias("top_10_share"),
            ratio(rank_weighted_sum, total).alias("gini"),
        )
    )


@releases_scratch
def cost_outliers(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Return the admissions that are high-cost outliers for their diagnosis category and year.

    The upper fence is Q3 + 3 * IQR. Groups smaller than MIN_ROWS_FOR_OUTLIERS are skipped.
    """
    billed = filter_billed_admissions(staged_admissions(spark, data_dir), study)
    billed = drop_null_keys(billed, ["diag_princ"])
    group_keys = ["nu_ano", "category"]
    q1, q3 = map(F.col, QUARTILES)
    upper_fence = q3 + OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    fences = Lookup.of(
        exact_quantiles(billed, group_keys, "gross_cost", QUARTILES, COST_BUCKET_WIDTH)
        .where(F.col("n_group") >= MIN_ROWS_FOR_OUTLIERS)
        .select(*group_keys, upper_fence.cast(MONEY).alias("upper_fence"))
    )
    return (
        join_lookup(billed, fences, group_keys)
        .where(F.col("gross_cost") > F.col("upper_fence"))
        .select(*group_keys, "n_aih", "cnes", "gross_cost", "upper_fence")
    )
