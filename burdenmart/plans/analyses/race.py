"""Disease burden by race, adjusted for missing race data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio, sum_money, sum_where
from burdenmart.functions.labels import UNKNOWN_RACE
from burdenmart.operators.rows import aggregate_to_grain
from burdenmart.plans.warehouse.star import open_star
from burdenmart.session import releases_scratch
from burdenmart.study import SMOKING, Study

STRATUM_COLUMNS = ("nu_ano", "no_uf", "desc_sexo", "desc_faixa_etaria")

_MEASURES = {"admissions": "qt_internacoes", "deaths": "qt_mortes", "cost": "vl_total"}


@releases_scratch
def redistribute_unknown_race(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute yearly burden by state and race, before and after redistributing unknown race.

    Within each stratum (year, state, sex and age band), admissions, deaths and cost with unknown
    race are allocated to the known races in proportion to their admissions. Strata with no
    known-race admissions are left unchanged. Totals per year and state are preserved.
    """
    group_keys = [*STRATUM_COLUMNS, "desc_raca"]
    admissions = open_star(spark, data_dir, study).admissions(
        *group_keys, *_MEASURES.values()
    )
    sums = {name: F.zeroifnull(F.sum(measure)) for name, measure in _MEASURES.items()}
    adjusted = {f"adjusted_{name}": _redistributed_total(name) for name in _MEASURES}
    return aggregate_to_grain(
        aggregate_to_grain(admissions, group_keys, sums).withColumns(adjusted),
        ["nu_ano", "no_uf", "desc_raca"],
        {
            "admissions": F.sum("admissions"),
            "deaths": F.sum("deaths"),
            "cost": sum_money("cost"),
            **{name: F.sum(name) for name in adjusted},
        },
    )


def _redistributed_total(measure: str) -> Column:
    """Return a race's total after redistribution. Expects one row per stratum and race."""
    stratum = Window.partitionBy(*STRATUM_COLUMNS)
    is_unknown = F.col("desc_raca") == UNKNOWN_RACE
    share = ratio("admissions", sum_where("admissions", ~is_unknown).over(stratum))
    observed = F.col(measure).cast("double")
    allocated = share * sum_where(observed, is_unknown).over(stratum)
    return (
        F.when(share.isNull(), observed)
        .when(is_unknown, 0.0)
        .otherwise(observed + allocated)
    )
