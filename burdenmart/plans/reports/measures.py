"""Dashboard measures, defined once and evaluated for any grouping and any slice.

    admission_rate(star, ["no_uf"])
    drill_across(slice_star(star, sexes=["Feminino"]), ["nu_ano"], [total_cost, lethality])

Every measure is a function of sums, never a mean over fact rows. Population is only available per
municipality, so a rate for one sex, age or disease uses the total population as its denominator.
A missing estimate reduces a rate's denominator but not its numerator.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import RATE_BASE, percent_change, ratio
from burdenmart.operators.joins import join_null_safe
from burdenmart.operators.ranking import with_previous_year
from burdenmart.plans.warehouse.star import CONFORMED_ATTRIBUTES, SlicedStar, Star

ADMISSIONS = "qt_internacoes"
DEATHS = "qt_mortes"
DAYS = "qt_dias_permanencia"
COST = "vl_total"
# The population fact repeats a year's estimate in each month, so its sum counts person-months.
PERSON_MONTHS = "nu_populacao_estimada"


@dataclass(frozen=True)
class Measure:
    """A formula over summed fact columns. Call it to evaluate it per group on a star schema."""

    name: str
    sums: tuple[str, ...]
    formula: Callable[..., Column] = lambda total: total

    @property
    def column(self) -> Column:
        """The measure's column expression. Expects sums aliased to their fact column names."""
        return self.formula(*map(F.col, self.sums)).alias(self.name)

    def __call__(self, star: Star, by: Sequence[str] = ()) -> DataFrame:
        return drill_across(star, by, [self])


def _scaled_ratio(factor: int) -> Callable[[Column, Column], Column]:
    return lambda numerator, denominator: ratio(numerator, denominator, per=factor)


total_cost = Measure("cost", (COST,), lambda cost: cost.cast("decimal(20,2)"))
total_admissions = Measure("admissions", (ADMISSIONS,))
total_deaths = Measure("deaths", (DEATHS,))
total_days = Measure("stay_days", (DAYS,))
person_years = Measure("person_years", (PERSON_MONTHS,), lambda months: months / 12)
admission_rate = Measure(
    "admission_rate", (ADMISSIONS, PERSON_MONTHS), _scaled_ratio(RATE_BASE * 12)
)
mortality_rate = Measure(
    "mortality_rate", (DEATHS, PERSON_MONTHS), _scaled_ratio(RATE_BASE * 12)
)
cost_per_capita = Measure("cost_per_capita", (COST, PERSON_MONTHS), _scaled_ratio(12))
lethality = Measure("lethality", (DEATHS, ADMISSIONS), _scaled_ratio(100))
mean_stay = Measure("mean_stay", (DAYS, ADMISSIONS), _scaled_ratio(1))

TOTALS = (total_admissions, total_deaths, total_cost)
RATIOS = (admission_rate, mortality_rate, cost_per_capita, lethality, mean_stay)
MEASURES = {
    measure.name: measure for measure in (*TOTALS, total_days, person_years, *RATIOS)
}


def slice_star(
    star: Star,
    years: Sequence[int] | None = None,
    states: Sequence[str] | None = None,
    diseases: Sequence[str] | None = None,
    sexes: Sequence[str] | None = None,
) -> Star:
    """Apply the four dashboard slicers; a slicer left as None applies no filter.

    Year and state of residence filter both fact tables. Disease and sex filter admissions only.
    """
    slicers = {
        "nu_ano": years,
        "no_uf": states,
        "desc_doenca": diseases,
        "desc_sexo": sexes,
    }
    return SlicedStar(
        star, {name: values for name, values in slicers.items() if values is not None}
    )


def drill_across(
    star: Star, by: Sequence[str], measures: Sequence[Measure], keep_empty: bool = False
) -> DataFrame:
    """Evaluate measures per group of the admission fact; see `aggregate_facts` for `keep_empty`."""
    columns = list(dict.fromkeys(name for measure in measures for name in measure.sums))
    return aggregate_facts(star, by, columns, keep_empty).select(
        *by, *(m.column for m in measures)
    )


def aggregate_facts(
    star: Star, by: Sequence[str], columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Sum columns from both fact tables for each group of the admission fact.

    Each fact is aggregated separately and then joined on the conformed attributes to avoid join
    fan-out. With `keep_empty`, groups found only in the population fact are included with
    0 admissions.
    """
    admission_columns = [name for name in columns if name != PERSON_MONTHS] or [
        ADMISSIONS
    ]
    admissions = (
        star.admissions(*by, *admission_columns)
        .groupBy(*by)
        .agg(*sum_columns(admission_columns))
    )
    if PERSON_MONTHS not in columns:
        return admissions
    join_keys = [name for name in by if name in CONFORMED_ATTRIBUTES]
    population = star.population(*join_keys, PERSON_MONTHS).groupBy(*join_keys)
    population = population.agg(*sum_columns([PERSON_MONTHS]))
    if not join_keys:
        return admissions.withColumn(PERSON_MONTHS, population.scalar())
    joined = join_null_safe(
        admissions, population, join_keys, "full" if keep_empty else "left"
    )
    return (
        joined.withColumn(ADMISSIONS, F.zeroifnull(ADMISSIONS))
        if ADMISSIONS in admission_columns
        else joined
    )


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def yearly_change(
    star: Star, measures: Sequence[Measure], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate measures per group and year, with year-over-year percent change in `<name>_change`.

    The change is null if the previous year is missing or 0; there is no fallback to earlier years.
    """
    names = [measure.name for measure in measures]
    yearly = with_previous_year(
        drill_across(star, [*by, "nu_ano"], measures), by, names
    )
    changes = (
        percent_change(name, f"previous_{name}").alias(f"{name}_change")
        for name in names
    )
    return yearly.select(*by, "nu_ano", *names, *changes)
