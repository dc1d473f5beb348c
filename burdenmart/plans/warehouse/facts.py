"""Pure transformations that build the two fact tables from staging and the dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import count_records, sum_integer_strings
from burdenmart.functions.parsing import parse_amount, to_decimal
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.operators.lookups import (
    PERIOD_COLUMNS,
    PROFILE_COLUMNS,
    expand_to_months,
    match_by_code_prefix,
    star_join,
)
from burdenmart.operators.rows import (
    aggregate_to_grain,
    drop_null_keys,
    filter_min_age,
    filter_years,
)
from burdenmart.plans.records import parse_population_estimates, with_numeric_columns
from burdenmart.plans.warehouse.members import patient_profile
from burdenmart.sources.tables import (
    ADMISSION_FACT,
    CALENDAR,
    DIAGNOSIS,
    DIMENSIONS,
    FACILITY,
    LOCALITY,
    PATIENT,
    POPULATION_FACT,
    Dimension,
)
from burdenmart.study import Study

FACT_GRAIN = (*PERIOD_COLUMNS, *PROFILE_COLUMNS, "cd_municipio", "cd_cid", "cd_cnes")

_CODE_COLUMN_MAP = {
    "munic_res": "cd_municipio",
    "diag_princ": "cd_cid",
    "cnes": "cd_cnes",
}
_FACT_KEYS = {dimension.key: dimension.fact_key for dimension in DIMENSIONS}
_DIMENSION_JOIN_KEYS = {
    CALENDAR: PERIOD_COLUMNS,
    PATIENT: PROFILE_COLUMNS,
    LOCALITY: ("cd_municipio",),
    DIAGNOSIS: ("cd_cid",),
    FACILITY: ("cd_cnes",),
}


def eligible_admissions(admissions: DataFrame, study: Study) -> DataFrame:
    """Return the staged records eligible for the admission fact, with their dimension join keys."""
    df = with_numeric_columns(admissions, *PERIOD_COLUMNS).withColumns(
        patient_profile()
    )
    df = filter_min_age(
        filter_years(df, study.first_year, study.last_year), study.min_age
    )
    return drop_null_keys(df, ["nu_mes", *_CODE_COLUMN_MAP]).withColumnsRenamed(
        _CODE_COLUMN_MAP
    )


def aggregate_gross_totals(
    eligible_df: DataFrame, grain: Sequence[str] = FACT_GRAIN
) -> DataFrame:
    """Aggregate eligible admissions to `grain`, before surrogate key lookup and cost weighting."""
    measures = {
        "qt_internacoes": count_records("n_aih"),
        "qt_mortes": sum_integer_strings("morte"),
        "qt_dias_permanencia": sum_integer_strings("dias_perm"),
        "gross_cost": F.sum(parse_amount("val_tot")),
    }
    return aggregate_to_grain(eligible_df, grain, measures)


def with_attributable_cost(totals_df: DataFrame) -> DataFrame:
    """Add `vl_total`: gross cost times `nu_fap`, rounded once to cents, half away from zero."""
    unrounded_df = totals_df.withColumn(
        "exact_cost", F.col("gross_cost") * F.col("nu_fap")
    )
    return unrounded_df.withColumn("vl_total", to_decimal("exact_cost", 15, 2))


def build_admission_fact(
    eligible_df: DataFrame, dimensions: Mapping[Dimension, Lookup]
) -> DataFrame:
    """Build one row per combination of the five dimension keys, with counts and attributable cost.

    Eligible admissions are aggregated before the dimension joins to reduce skew from hot keys.
    Only cost is weighted by the attributable fraction.
    """
    keyed_df = star_join(
        aggregate_gross_totals(eligible_df), *map(dimensions.get, DIMENSIONS)
    )
    return ADMISSION_FACT.conform(
        with_attributable_cost(keyed_df).withColumnsRenamed(_FACT_KEYS)
    )


def find_unmatched_admissions(
    eligible_df: DataFrame, dimensions: Mapping[Dimension, Lookup]
) -> DataFrame:
    """Return the join key combinations that fail a dimension lookup, counted in `n_unmatched`."""
    df = aggregate_to_grain(eligible_df, FACT_GRAIN, {"n_unmatched": F.count("*")})
    for dimension, join_keys in _DIMENSION_JOIN_KEYS.items():
        lookup = dimensions[dimension]
        deduped_df = aggregate_to_grain(
            lookup.table, join_keys, {dimension.key: F.min(dimension.key)}
        )
        df = join_lookup(df, replace(lookup, table=deduped_df), join_keys, "left")
    return df.where(reduce(or_, map(F.isnull, _FACT_KEYS))).drop(*_FACT_KEYS)


def monthly_population(
    census: DataFrame, calendar: DataFrame, localities: Lookup
) -> DataFrame:
    """Expand each valid estimate to one row per matching locality and calendar month of its year."""
    estimates_df = parse_population_estimates(census).withColumnRenamed(
        "population", "nu_populacao_estimada"
    )
    return expand_to_months(match_by_code_prefix(estimates_df, localities), calendar)


def build_population_fact(
    census: DataFrame, dimensions: Mapping[Dimension, Lookup]
) -> DataFrame:
    """Build the population fact by month and locality from the yearly estimates.

    The measure is semi-additive: it can be summed across localities, but not over time.
    """
    df = monthly_population(census, dimensions[CALENDAR].table, dimensions[LOCALITY])
    return POPULATION_FACT.conform(df.withColumnsRenamed(_FACT_KEYS))
