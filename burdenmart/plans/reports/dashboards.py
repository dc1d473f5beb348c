"""Datasets for the six dashboards and their slicers.

Each job reads the star schema stored in its data directory, falling back to the staging tables if
there is none. Only cost is weighted by the attributable fraction; admissions and deaths are
unweighted counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.operators.joins import join_null_safe
from burdenmart.operators.ranking import add_dense_rank
from burdenmart.operators.rows import union_batches
from burdenmart.plans.reports import measures as m
from burdenmart.plans.warehouse.star import Star, open_star
from burdenmart.sources.store import Store
from burdenmart.sources.tables import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    TEXT,
    TOTAL_MONEY,
    Table,
)
from burdenmart.study import SMOKING, Study

SLICER_CUBE = Table(
    "slicer_cube",
    {
        "nu_ano": INT,
        "no_uf": TEXT,
        "all_states": BOOLEAN,
        "desc_doenca": TEXT,
        "desc_sexo": TEXT,
        "admissions": BIGINT,
        "deaths": BIGINT,
        "cost": TOTAL_MONEY,
        "person_years": DOUBLE,
        "admission_rate": DOUBLE,
    },
)

LUNG_DISEASE_IN_WOMEN = {
    "years": range(2015, 2020),
    "states": ("ES", "MG", "SP"),
    "diseases": ("DPOC", "Câncer de Pulmão"),
    "sexes": ("Feminino",),
}

_PLACE_LEVELS = {"state": ["no_uf"], "municipality": ["no_municipio", "no_uf"]}
_BREAKDOWNS = {"desc_sexo": "sex", "desc_faixa_etaria": "age_band", "desc_raca": "race"}
_TOTAL_COLUMNS = (m.ADMISSIONS, m.DEATHS, m.COST)


def report_overview(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report admissions, deaths and attributable cost by disease group, plus a grand total row."""
    totals = m.aggregate_facts(
        open_star(spark, data_dir, study), ["desc_doenca"], _TOTAL_COLUMNS
    )
    return union_batches([totals, totals.agg(*m.sum_columns(_TOTAL_COLUMNS))]).select(
        F.isnull("desc_doenca").alias("is_total"),
        "desc_doenca",
        *(t.column for t in m.TOTALS),
    )


def report_state_rates(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report admission and death rates per 100,000 person-years by state of residence, ranked."""
    return report_geographic(open_star(spark, data_dir, study), "state")


def report_municipality_rates(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report municipal admission and death rates per 100,000 person-years, ranked nationwide."""
    return report_geographic(open_star(spark, data_dir, study), "municipality")


def report_geographic(star: Star, level: str) -> DataFrame:
    """Report rates by 'state' or 'municipality', dense-ranked by descending admission rate.

    Grouping is by name rather than code, which merges the federal district's codes into one row.
    """
    measures = [
        m.total_admissions,
        m.total_deaths,
        m.person_years,
        m.admission_rate,
        m.mortality_rate,
    ]
    rates = m.drill_across(star, _PLACE_LEVELS[level], measures)
    ranked = add_dense_rank(rates, "rate_rank", [F.desc_nulls_last("admission_rate")])
    return ranked.withColumn("rate_rank", F.col("rate_rank").cast("int"))


def report_demographic(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report admissions, deaths and attributable cost separately by sex, age band and race."""
    totals = m.aggregate_facts(
        open_star(spark, data_dir, study), list(_BREAKDOWNS), _TOTAL_COLUMNS
    )
    return (
        totals.withColumnsRenamed(_BREAKDOWNS)
        .unpivot(_TOTAL_COLUMNS, list(_BREAKDOWNS.values()), "breakdown", "label")
        .groupBy("breakdown", "label")
        .agg(*m.sum_columns(_TOTAL_COLUMNS))
        .select("breakdown", "label", *(measure.column for measure in m.TOTALS))
    )


def report_severity(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report the case fatality rate (%) and mean length of stay for each disease group."""
    measures = [
        m.total_admissions,
        m.total_deaths,
        m.total_days,
        m.lethality,
        m.mean_stay,
    ]
    return m.drill_across(open_star(spark, data_dir, study), ["desc_doenca"], measures)


def report_per_capita(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report attributable cost per capita by state of residence and year."""
    measures = [m.total_cost, m.person_years, m.cost_per_capita]
    return m.drill_across(
        open_star(spark, data_dir, study), ["no_uf", "nu_ano"], measures
    )


def report_trend(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Report national totals and admission rate per year, with their year-over-year changes."""
    trend = m.yearly_change(
        open_star(spark, data_dir, study), [*m.TOTALS, m.admission_rate]
    )
    return trend.withColumnRenamed("admission_rate_change", "rate_change")


def sliced_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    slicers: Mapping[str, Sequence] = LUNG_DISEASE_IN_WOMEN,
    study: Study = SMOKING,
) -> DataFrame:
    """Compute all dashboard measures by year and state, filtered by the given slicers.

    The slicers are `years`, `states`, `diseases` and `sexes`; omitted slicers apply no filter.
    """
    star = m.slice_star(open_star(spark, data_dir, study), **slicers)
    return m.drill_across(
        star, ["nu_ano", "no_uf"], [*m.TOTALS, m.person_years, *m.RATIOS]
    )


def measure_report(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("desc_doenca", "desc_sexo"),
    measures: Sequence[str] = tuple(m.MEASURES),
    slicers: Mapping[str, Sequence] | None = None,
    study: Study = SMOKING,
) -> DataFrame:
    """Build an ad hoc report of the given measures, grouped by any star schema attributes."""
    if unknown := set(measures) - m.MEASURES.keys():
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(m.MEASURES)}"
        )
    star = m.slice_star(open_star(spark, data_dir, study), **(slicers or {}))
    return m.drill_across(star, by, [m.MEASURES[name] for name in measures])


def slicer_cube(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Write a cube of dashboard totals, with each slicer set to a single value or rolled up.

    A rolled-up slicer is null. `all_states` distinguishes the state rollup from an unknown state.
    The facts are pre-aggregated to the finest slicer grain to limit the rows the cube expands.
    """
    star = open_star(spark, data_dir, study)
    join_keys = ["nu_ano", "no_uf"]

    def build_cube(
        df: DataFrame, slicers: list[str], columns: Sequence[str]
    ) -> DataFrame:
        pre_aggregated = df.groupBy(*slicers).agg(*m.sum_columns(columns))
        all_states = (F.grouping("no_uf") == 1).alias("all_states")
        return pre_aggregated.cube(*slicers).agg(all_states, *m.sum_columns(columns))

    slicers = [*join_keys, "desc_doenca", "desc_sexo"]
    totals = build_cube(
        star.admissions(*slicers, *_TOTAL_COLUMNS), slicers, _TOTAL_COLUMNS
    )
    population = build_cube(
        star.population(*join_keys, m.PERSON_MONTHS), join_keys, [m.PERSON_MONTHS]
    )
    measure_columns = (
        measure.column for measure in (*m.TOTALS, m.person_years, m.admission_rate)
    )
    joined = join_null_safe(totals, population, [*join_keys, "all_states"], "left")
    store = Store(spark, store_dir)
    store.replace(SLICER_CUBE, joined.select(*slicers, "all_states", *measure_columns))
    return store.read(SLICER_CUBE)
