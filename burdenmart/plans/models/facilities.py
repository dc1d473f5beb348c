"""Compare mortality and cost across facilities, adjusted for case mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio
from burdenmart.functions.codes import diagnosis_category
from burdenmart.functions.labels import age_band, decode_sex
from burdenmart.operators.joins import join_null_safe
from burdenmart.operators.linear import multiply, solve_fixed_point, transpose
from burdenmart.operators.rows import drop_null_keys, project_as
from burdenmart.plans.analyses.costs import filter_billed_admissions
from burdenmart.plans.records import filter_to_study, staged_admissions
from burdenmart.session import materialize, releases_scratch
from burdenmart.study import SMOKING, Study

EFFECT_TOLERANCE = 1e-12


@releases_scratch
def facility_standardised_mortality(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute each facility's standardised mortality ratio (observed / expected deaths).

    Admissions are stratified by diagnosis category, sex and age band. A stratum's risk is its
    mortality rate across all facilities, so total observed and expected deaths are equal.
    """
    stratum_columns = ["category", "sex", "band"]
    stratum_counts = materialize(
        drop_null_keys(
            filter_to_study(staged_admissions(spark, data_dir), study),
            ["cnes", "diag_princ"],
        )
        .where(F.col("death_flag").isin(0, 1))
        .groupBy(
            F.col("cnes").alias("cd_cnes"),
            diagnosis_category("diag_princ").alias("category"),
            decode_sex("sexo").alias("sex"),
            age_band("nu_idade", study.min_age).alias("band"),
        )
        .agg(F.count("*").alias("n_rows"), F.sum("death_flag").alias("deaths"))
    )
    stratum_risks = stratum_counts.groupBy(*stratum_columns).agg(
        (F.sum("deaths") / F.sum("n_rows")).alias("risk")
    )
    return (
        join_null_safe(stratum_counts, stratum_risks, stratum_columns)
        .groupBy("cd_cnes")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("deaths").alias("deaths"),
            F.sum(F.col("n_rows") * F.col("risk")).alias("expected_deaths"),
        )
        .withColumn("mortality_ratio", ratio("deaths", "expected_deaths"))
    )


@releases_scratch
def facility_cost_effects(
    spark: SparkSession, data_dir: str, *, penalty: float = 10.0, study: Study = SMOKING
) -> DataFrame:
    """Estimate each facility's multiplicative effect on cost, adjusted for diagnosis category.

    Centred log cost is modelled as a facility effect plus a category effect. The ridge `penalty`
    shrinks effects with few observations towards 0. Only counts and sums per facility and category
    are needed. With each effect scaled by sqrt(rows + penalty), the normal equations are
    a = u - W b and b = v - W^T a, which reduce to a = (u - W v) + W W^T a.
    """
    billed = filter_billed_admissions(staged_admissions(spark, data_dir), study)
    cost_stats = materialize(
        drop_null_keys(billed, ["cnes", "diag_princ"])
        .groupBy("cnes", "category")
        .agg(F.count("*").alias("n_rows"), F.sum(F.log("gross_cost")).alias("log_cost"))
    )
    (mean_log_cost,) = cost_stats.agg(
        F.zeroifnull(F.sum("log_cost") / F.sum("n_rows"))
    ).first()

    def compute_marginals(factor: str) -> DataFrame:
        n_rows = F.sum("n_rows")
        scale = F.sqrt(n_rows + penalty)
        return cost_stats.groupBy(F.col(factor).alias("key")).agg(
            ((F.sum("log_cost") - n_rows * mean_log_cost) / scale).alias("value"),
            n_rows.alias(f"{factor}_rows"),
            scale.alias(f"{factor}_scale"),
        )

    facilities = compute_marginals("cnes")
    categories = compute_marginals("category")
    joined = cost_stats.join(facilities.withColumnRenamed("key", "cnes"), "cnes").join(
        categories.withColumnRenamed("key", "category"), "category"
    )
    weight = F.col("n_rows") / (F.col("cnes_scale") * F.col("category_scale"))
    weight_matrix = materialize(
        joined.select("category", "cnes", weight).toDF("source", "target", "weight")
    )
    negated_categories = project_as(
        categories, {"key": "key", "value": -F.col("value")}
    )
    effects = solve_fixed_point(
        constant=materialize(
            multiply(
                weight_matrix,
                negated_categories,
                plus=facilities.select("key", "value"),
            )
        ),
        step=lambda vector: multiply(
            weight_matrix, multiply(transpose(weight_matrix), vector)
        ),
        tolerance=EFFECT_TOLERANCE,
    )
    return project_as(
        facilities.drop("value").join(effects, "key"),
        {
            "cd_cnes": "key",
            "n_rows": "cnes_rows",
            "cost_factor": F.exp(F.col("value") / F.col("cnes_scale")),
        },
    )
