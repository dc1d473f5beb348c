"""Time series reports on the star schema measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.ranking import with_previous_year
from burdenmart.plans.reports import measures as m
from burdenmart.plans.warehouse.star import SlicedStar, open_star
from burdenmart.sources.tables import TOTAL_MONEY
from burdenmart.study import SMOKING, Study

MIN_TREND_POINTS = 3
FLAT_SLOPE = 1e-9

_VALID_MONTHS = {"nu_mes": range(1, 13)}


def drill_across_quarters(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report admissions and population by municipality and quarter, keeping zero-admission rows."""
    by = ["cd_municipio", "nu_ano", "nu_trimestre"]
    measures = [*m.TOTALS, m.person_years, m.admission_rate]
    return m.drill_across(
        open_star(spark, data_dir, study), by, measures, keep_empty=True
    )


def yearly_change_by_disease(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report year-over-year change in admissions and attributable cost by state and disease group."""
    star = open_star(spark, data_dir, study)
    return m.yearly_change(
        star, [m.total_admissions, m.total_cost], ["no_uf", "desc_doenca"]
    )


def cost_change_breakdown(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Decompose each state's yearly change in attributable cost into volume, price and disease mix.

    Volume is the change in admissions at the previous year's mean cost. Price is the change in each
    disease group's cost per admission, weighted by current-year admissions. Mix is the residual.
    """
    total_columns = ["admissions", "cost"]
    by_disease = m.drill_across(
        open_star(spark, data_dir, study),
        ["no_uf", "desc_doenca", "nu_ano"],
        [m.total_admissions, m.total_cost],
    )
    cost = F.col("cost")
    previous_cost = F.col("previous_cost")
    cost_at_previous_prices = F.col("admissions") * ratio(
        previous_cost, "previous_admissions"
    )
    by_state = (
        with_previous_year(by_disease, ["no_uf", "desc_doenca"], total_columns)
        .groupBy("no_uf", "nu_ano")
        .agg(
            *m.sum_columns(total_columns),
            F.zeroifnull(F.sum(cost - cost_at_previous_prices)).alias("price_effect"),
        )
    )
    return (
        with_previous_year(by_state, ["no_uf"], total_columns)
        .where(cost.isNotNull() & cost_at_previous_prices.isNotNull())
        .select(
            "no_uf",
            "nu_ano",
            (cost - previous_cost).cast(TOTAL_MONEY).alias("cost_change"),
            (cost_at_previous_prices - previous_cost).alias("volume_effect"),
            "price_effect",
            (cost - cost_at_previous_prices - F.col("price_effect")).alias(
                "mix_effect"
            ),
        )
    )


def rolling_twelve_months(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute each state's admission rate over a trailing window of twelve calendar months.

    Every state with admissions gets a row for each complete window in the study period. Missing
    months contribute zero and don't extend the window.
    """
    star = SlicedStar(
        open_star(spark, data_dir, study), {**_VALID_MONTHS, "nu_ano": study.years}
    )
    fact_columns = [m.ADMISSIONS, m.PERSON_MONTHS]
    month_index = F.col("nu_ano") * 12 + F.col("nu_mes") - 1
    admissions = star.admissions("no_uf", *PERIOD_COLUMNS, m.ADMISSIONS)
    population = star.population("no_uf", *PERIOD_COLUMNS, m.PERSON_MONTHS)
    # The collected array is bounded: each state has at most one entry per month of the study.
    series = (
        admissions.unionByName(population, allowMissingColumns=True)
        .groupBy("no_uf", month_index.alias("month"))
        .agg(*m.sum_columns(fact_columns))
        .groupBy("no_uf")
        .agg(F.collect_list(F.struct("month", *fact_columns)).alias("months"))
        .where(F.exists("months", lambda month: month[m.ADMISSIONS].isNotNull()))
    )
    window_end = F.col("last_month")
    window = F.filter(
        "months", lambda month: month["month"].between(window_end - 11, window_end)
    )
    window_ends = F.sequence(
        F.lit(study.first_year * 12 + 11), F.lit(study.last_year * 12 + 11)
    )
    zero = F.lit(0).cast("bigint")
    return (
        series.withColumn("last_month", F.explode(window_ends))
        .withColumns(
            {
                name: F.aggregate(F.array_compact(window[name]), zero, F.try_add)
                for name in fact_columns
            }
        )
        .select(
            "no_uf",
            F.floor(window_end / 12).cast("int").alias("nu_ano"),
            (window_end % 12 + 1).alias("nu_mes"),
            *(
                measure.column
                for measure in (m.total_admissions, m.person_years, m.admission_rate)
            ),
        )
    )


def seasonal_index(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute each calendar month's admissions relative to its year's mean, per disease group.

    A group's missing month counts as zero only if other groups have admissions in it. Months with
    no admissions in any group are treated as unreported and excluded.
    """
    star = SlicedStar(open_star(spark, data_dir, study), _VALID_MONTHS)
    yearly = (
        m.total_admissions(star, ["desc_doenca", *PERIOD_COLUMNS])
        .groupBy("desc_doenca", "nu_ano")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("nu_mes", "admissions"))).alias(
                "by_month"
            ),
            F.sum("admissions").alias("year_total"),
        )
    )
    months_per_group = F.collect_list(F.map_keys("by_month")).over(
        Window.partitionBy("nu_ano")
    )
    monthly_count = F.zeroifnull(F.try_element_at("by_month", "nu_mes"))
    return (
        yearly.withColumn("observed", F.array_distinct(F.flatten(months_per_group)))
        .where(F.col("year_total") > 0)
        .withColumn("nu_mes", F.explode("observed"))
        .groupBy("desc_doenca", "nu_mes")
        .agg(
            F.count("*").alias("n_years"),
            F.avg(ratio(monthly_count * F.size("observed"), "year_total")).alias(
                "seasonal_index"
            ),
        )
    )


def municipal_trend_slopes(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute the least-squares slope of each municipality's yearly admission rate.

    Years without population are excluded; years with population but no admissions count as zero.
    """
    star = open_star(spark, data_dir, study)
    by = ["cd_municipio", "nu_ano"]
    slope = F.regr_slope("admission_rate", "nu_ano")
    return (
        m.drill_across(star, by, [m.person_years, m.admission_rate], keep_empty=True)
        .where(F.col("person_years") > 0)
        .groupBy("cd_municipio")
        .agg(
            F.count("*").alias("n_years"),
            F.avg("admission_rate").alias("mean_rate"),
            F.when(F.abs(slope) >= FLAT_SLOPE, slope).otherwise(0.0).alias("slope"),
        )
        .where(F.col("n_years") >= MIN_TREND_POINTS)
    )
