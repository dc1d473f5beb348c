"""Forecast monthly admissions per state and disease group for the study's last year.

Most series are too sparse to forecast independently, so the forecast is top-down: the national
monthly total times the series' share of it. Each share's trend and seasonality are shrunk towards
those of its disease group, more strongly for series with fewer admissions.
"""

from __future__ import annotations

from collections.abc import Mapping
from statistics import median

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.functions.codes import state_code
from burdenmart.functions.labels import disease_group
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import filter_to_study, staged_admissions
from burdenmart.session import materialize, releases_scratch, create_small_df
from burdenmart.sources.landing import Month
from burdenmart.sources.tables import ADMISSION_FIELDS, DOUBLE, INT, Table
from burdenmart.study import SMOKING, Study

MONTHS = range(1, 13)
# The national level is the median of this many recent years, making it robust to an outlier year.
LEVEL_YEARS = 3
# Weight of a month relative to the same month one year later.
YEARLY_DISCOUNT = 0.85
# Monthly admissions at which a series' own trend and seasonality get the same weight as the prior.
SHRINKAGE_PRIOR_ADMISSIONS = 60

_MONTH_WEIGHTS = Table(
    "month_weights",
    {
        "nu_ano": INT,
        "nu_mes": INT,
        "target_month": INT,
        "flat": DOUBLE,
        "shaped": DOUBLE,
    },
)


@releases_scratch
def forecast_admissions(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Forecast each series for the study's last year from earlier years, alongside the actuals.

    Exact duplicates are dropped. A month with no records at all is treated as missing, not zero.
    """
    series_columns = ["state_code", "desc_doenca"]
    staged = drop_null_keys(
        staged_admissions(spark, data_dir), ["munic_res", "diag_princ"]
    )
    counts = materialize(
        filter_to_study(staged.select(*ADMISSION_FIELDS).distinct(), study)
        .where(F.col("nu_mes").isin(*MONTHS))
        .groupBy(
            state_code("munic_res").alias("state_code"),
            disease_group("diag_princ", study.rules).alias("desc_doenca"),
            *PERIOD_COLUMNS,
        )
        .count()
    )
    history = counts.where(F.col("nu_ano") < study.last_year)
    monthly_totals = history.groupBy(*PERIOD_COLUMNS).agg(F.sum("count")).collect()
    weights = _month_weights(
        {(year, month): n for year, month, n in monthly_totals}, study.last_year
    )
    estimates = (
        history.join(
            create_small_df(spark, weights, _MONTH_WEIGHTS.schema), list(PERIOD_COLUMNS)
        )
        .groupBy(*series_columns, F.col("target_month").alias("nu_mes"))
        .agg(
            *(
                F.sum(F.col("count") * F.col(name)).alias(name)
                for name in ("flat", "shaped")
            )
        )
    )
    group_window = Window.partitionBy("desc_doenca", "nu_mes")
    group_factor = _shrunk_shape_factor(
        F.sum("shaped").over(group_window),
        F.sum("flat").over(group_window),
        prior=F.lit(1.0),
    )
    forecast = F.col("flat") * _shrunk_shape_factor(
        F.col("shaped"), F.col("flat"), prior=group_factor
    )
    actuals = counts.where(F.col("nu_ano") == study.last_year)
    return (
        estimates.withColumn("forecast", forecast)
        .join(actuals, [*series_columns, "nu_mes"], "left")
        .select(
            *series_columns, "nu_mes", F.zeroifnull("count").alias("actual"), "forecast"
        )
    )


def _shrunk_shape_factor(
    shaped_estimate: Column, flat_estimate: Column, prior: Column
) -> Column:
    """Return the shaped-to-flat ratio, shrunk towards `prior` more strongly for low counts."""
    shrunk_factor = (shaped_estimate + SHRINKAGE_PRIOR_ADMISSIONS * prior) / (
        flat_estimate + SHRINKAGE_PRIOR_ADMISSIONS
    )
    return F.greatest(shrunk_factor, F.lit(0.0))


def _month_weights(
    national_totals: Mapping[Month, int], target_year: int
) -> list[tuple]:
    """Compute each observed month's per-admission weight in two estimates of each target month.

    'flat' uses a series' recency-weighted mean share; 'shaped' fits the share with a linear trend
    and annual seasonality. Both are linear in the counts and use the same weights for all series,
    so a month in which a series has no row counts as zero without zero-filling.
    """
    if not national_totals:
        return []
    observed_months = sorted(national_totals)
    recency_weights = np.array(
        [YEARLY_DISCOUNT ** (target_year - year) for year, _ in observed_months]
    )
    flat_weights = recency_weights / recency_weights.sum()
    x_train = _trend_and_seasonal_features(observed_months)
    x_future = _trend_and_seasonal_features([(target_year, month) for month in MONTHS])
    x_train, x_future = (
        x_train - flat_weights @ x_train,
        x_future - flat_weights @ x_train,
    )
    # A ridge penalty of 1 limits extrapolation when the history is only a few months long.
    gram_matrix = x_train.T @ (x_train * recency_weights[:, None]) + np.eye(
        x_train.shape[1]
    )
    shaped_weights = flat_weights + x_future @ np.linalg.solve(
        gram_matrix, x_train.T * recency_weights
    )
    return [
        (
            *month,
            target_month,
            flat_weights[i] * total / national_totals[month],
            row[i] * total / national_totals[month],
        )
        for target_month, total, row in zip(
            MONTHS, _national_forecast(national_totals), shaped_weights
        )
        for i, month in enumerate(observed_months)
    ]


def _trend_and_seasonal_features(months: list[Month]) -> np.ndarray:
    years = np.array([year + month / 12 for year, month in months])
    return np.column_stack(
        [years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    )


def _national_forecast(national_totals: Mapping[Month, int]) -> list[float]:
    """Forecast national totals as the recent median level times each month's median seasonal index."""
    years = sorted({year for year, _ in national_totals})
    level_by_year = {
        y: median(n for (year, _), n in national_totals.items() if year == y)
        for y in years
    }
    recent_level = median(level_by_year[year] for year in years[-LEVEL_YEARS:])
    seasonal_ratios = (
        [n / level_by_year[y] for (y, m), n in national_totals.items() if m == month]
        for month in MONTHS
    )
    return [
        recent_level * median(month_ratios or [1.0]) for month_ratios in seasonal_ratios
    ]
