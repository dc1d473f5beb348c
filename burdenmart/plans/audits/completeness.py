"""Completeness audits of the staged months: late-arriving and missing records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio, sum_where
from burdenmart.functions.parsing import parse_date
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.rows import drop_null_keys, filter_years
from burdenmart.plans.records import (
    is_valid_month,
    staged_admissions,
    with_numeric_columns,
)
from burdenmart.session import materialize, releases_scratch
from burdenmart.study import SMOKING, Study


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by admission month and reporting delay, with the cumulative share reported."""
    month_window = Window.partitionBy("admission_month")
    cumulative_rows = F.sum("n_rows").over(month_window.orderBy("delay_months"))
    return count_reporting_delays(staged_admissions(spark, data_dir)).withColumn(
        "reported_share", ratio(cumulative_rows, F.sum("n_rows").over(month_window))
    )


@releases_scratch
def expected_final_admissions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str | None = None,
    study: Study = SMOKING,
) -> DataFrame:
    """Estimate each admission month's final count, adjusting for late-arriving records.

    Without this adjustment, every series appears to drop in its latest months. Completion factors
    come from the chain-ladder method over all of the study's admission months and all delays.
    `as_of` is a date in the last reporting month to use, by default the study's final month;
    `n_reported_later` counts the records reported after that cutoff.
    """
    cutoff_month = date.fromisoformat(as_of or f"{study.last_year}-12-01").replace(
        day=1
    )
    age = F.col("age_months")
    delay = F.col("delay_months")
    months_ago = F.months_between(F.lit(cutoff_month), "admission_month").cast("int")
    counts = materialize(
        count_reporting_delays(staged_admissions(spark, data_dir))
        .where(
            F.col("admission_month").between(date(study.first_year, 1, 1), cutoff_month)
        )
        .withColumn("age_months", months_ago)
    )
    completion_factors = _estimate_completion_factors(counts.where(delay <= age))
    return (
        counts.groupBy("admission_month", age)
        .agg(
            sum_where("n_rows", delay <= age).alias("n_reported"),
            sum_where("n_rows", delay > age).alias("n_reported_later"),
        )
        .withColumn(
            "usual_share", F.coalesce(F.get(F.lit(completion_factors), age), F.lit(1.0))
        )
        .withColumn("expected_total", ratio("n_reported", "usual_share"))
    )


def _estimate_completion_factors(observed: DataFrame) -> list[float]:
    """Estimate the cumulative share reported after 0, 1, ... months, up to the longest delay.

    Each delay's development factor uses only the admission months old enough to have reached it.
    If those months have no records at shorter delays, growth is undefined and the factor is 1.
    """
    rows_by_delay = dict(
        observed.groupBy("delay_months").agg(F.sum("n_rows")).collect()
    )
    rows_by_age = dict(observed.groupBy("age_months").agg(F.sum("n_rows")).collect())
    cumulative_factors, n_prior = [1.0], 0
    for delay in range(1, max(rows_by_delay, default=0) + 1):
        n_prior += rows_by_delay.get(delay - 1, 0) - rows_by_age.get(delay - 1, 0)
        cumulative_factors.append(
            cumulative_factors[-1]
            * (1 + rows_by_delay.get(delay, 0) / n_prior if n_prior else 1)
        )
    return [factor / cumulative_factors[-1] for factor in cumulative_factors]


@releases_scratch
def facility_reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    min_expected: float = 5.0,
    study: Study = SMOKING,
) -> DataFrame:
    """List gaps in each facility's monthly reporting that are too long to be due to chance.

    A gap is flagged if the facility's monthly mean predicts at least `min_expected` records in it.
    Months that no facility reported are missing from staging and do not count towards a gap. A gap
    that extends through the last staged month has a null `next_reported`.
    """
    period_counts = drop_null_keys(staged_admissions(spark, data_dir), ["cnes"])
    period_counts = with_numeric_columns(
        period_counts.groupBy("cnes", "ano_cmpt", "mes_cmpt").count(), *PERIOD_COLUMNS
    )
    month = F.make_date("nu_ano", "nu_mes", F.lit(1))
    monthly_counts = materialize(
        filter_years(period_counts, study.first_year, study.last_year)
        .where(is_valid_month())
        .groupBy(F.col("cnes").alias("cd_cnes"), month.alias("month"))
        .agg(F.sum("count").alias("n_rows"))
    )
    staged_months = sorted(
        month for (month,) in monthly_counts.select("month").distinct().collect()
    )
    month_index = F.array_position(
        F.lit(staged_months).cast("array<date>"), F.col("month")
    )
    facility_window = Window.partitionBy("cd_cnes")
    ordered_window = facility_window.orderBy("month")
    gap_months = (
        F.lead("position", 1, len(staged_months) + 1).over(ordered_window)
        - F.col("position")
        - 1
    )
    active_span = (
        F.max("position").over(facility_window)
        - F.min("position").over(facility_window)
        + 1
    )
    return (
        monthly_counts.withColumn("position", month_index)
        .select(
            "cd_cnes",
            F.col("month").alias("last_reported"),
            F.lead("month").over(ordered_window).alias("next_reported"),
            gap_months.alias("silent_months"),
            ratio(
                gap_months * F.sum("n_rows").over(facility_window), active_span
            ).alias("expected_rows"),
        )
        .where(F.col("expected_rows") >= min_expected)
    )


def count_reporting_delays(admissions: DataFrame) -> DataFrame:
    """Count rows per `admission_month` and `delay_months`, excluding negative delays."""
    month = F.col("admission_month")
    delay = (F.col("nu_ano") - F.year(month)) * 12 + F.col("nu_mes") - F.month(month)
    raw_counts = admissions.groupBy("dt_inter", "ano_cmpt", "mes_cmpt").count()
    return (
        with_numeric_columns(raw_counts, *PERIOD_COLUMNS)
        .withColumn("admission_month", F.trunc(parse_date("dt_inter"), "month"))
        .withColumn("delay_months", F.when(is_valid_month(), delay))
        .groupBy("admission_month", "delay_months")
        .agg(sum_where("count", F.col("delay_months") >= 0).alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )
