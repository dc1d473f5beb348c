"""Reports that compare states, municipalities and facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import RATE_BASE, ratio
from burdenmart.plans.reports import measures as m
from burdenmart.plans.warehouse.star import open_star
from burdenmart.session import materialize, releases_scratch
from burdenmart.study import SMOKING, Study


def top_facilities(
    spark: SparkSession, data_dir: str, *, count: int = 10, study: Study = SMOKING
) -> DataFrame:
    """Return the top facilities by attributable cost per state and year, with their cost share."""
    star = open_star(spark, data_dir, study)
    window = Window.partitionBy("uf_cnes", "nu_ano")
    return (
        m.drill_across(
            star, ["uf_cnes", "nu_ano", "cd_cnes"], [m.total_admissions, m.total_cost]
        )
        .where(F.isnotnull("cost"))
        .select(
            "uf_cnes",
            "nu_ano",
            F.row_number()
            .over(window.orderBy(F.desc("cost"), "cd_cnes"))
            .alias("cost_rank"),
            "cd_cnes",
            "admissions",
            "cost",
            ratio("cost", F.sum("cost").over(window)).alias("cost_share"),
        )
        .where(F.col("cost_rank") <= count)
    )


def interstate_flows(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report yearly admissions and cost by state of residence and state of treatment."""
    star = open_star(spark, data_dir, study)
    flows = m.drill_across(
        star, ["nu_ano", "no_uf", "uf_cnes"], [m.total_admissions, m.total_cost]
    )
    for share_col, state_col in (
        ("share_of_residents", "no_uf"),
        ("share_of_treated", "uf_cnes"),
    ):
        state_total = F.sum("admissions").over(Window.partitionBy("nu_ano", state_col))
        flows = flows.withColumn(share_col, ratio("admissions", state_total))
    return flows


@releases_scratch
def smoothed_municipal_rates(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Shrink admission rates towards the national rate, more strongly for smaller municipalities.

    Uses the empirical Bayes estimator of Marshall (1991). The prior variance is the variance of the
    crude rates minus the expected sampling variance, and determines the weight of each crude rate.
    """
    star = open_star(spark, data_dir, study)
    measures = [m.total_admissions, m.person_years]
    municipalities = m.drill_across(star, ["cd_municipio"], measures, keep_empty=True)
    municipalities = materialize(municipalities.where(F.col("person_years") > 0))
    crude_rate = ratio("admissions", "person_years")
    exposure = F.sum("person_years")
    mean = F.sum("admissions") / exposure
    variance = (
        F.sum(F.col("person_years") * crude_rate * crude_rate) / exposure - mean * mean
    )
    national_rate, prior_variance = municipalities.agg(
        F.zeroifnull(mean),
        F.greatest(variance - mean / F.avg("person_years"), F.lit(0.0)),
    ).first()
    weight = F.zeroifnull(
        ratio(
            F.lit(prior_variance),
            prior_variance + national_rate / F.col("person_years"),
        )
    )
    smoothed_rate = weight * crude_rate + (1 - weight) * national_rate
    return municipalities.withColumns(
        {
            "crude_rate": RATE_BASE * crude_rate,
            "smoothed_rate": RATE_BASE * smoothed_rate,
        }
    )
