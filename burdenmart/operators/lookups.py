"""Dimension lookups for admissions and population estimates.

All are inner joins unless noted otherwise: unmatched rows are dropped, and a row whose code
matches several dimension members is counted in full under each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from burdenmart.functions.codes import municipality_code
from burdenmart.operators.joins import Lookup, join_lookup

PERIOD_COLUMNS = ("nu_ano", "nu_mes")
PROFILE_COLUMNS = ("nu_idade", "desc_sexo", "desc_raca")


def enrich_by_code_prefix(codes: DataFrame, census: DataFrame, key: str) -> DataFrame:
    """Left-join every census label (`d1n`) for the municipality in `key`; null if unmatched.

    The census repeats each label for every year, so labels are deduplicated before the join.
    """
    labels = census.select(municipality_code("d1c").alias(key), "d1n").distinct()
    return codes.join(labels, key, "left")


def lookup_key(
    df: DataFrame, dimension: Lookup, on: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Add the surrogate key (the dimension's first column) and the `carry` attributes."""
    return join_lookup(
        df, dimension.select(dimension.table.columns[0], *on, *carry), on
    )


def lookup_period_key(df: DataFrame, calendar: Lookup) -> DataFrame:
    """Add the calendar key by joining on the numeric year and month."""
    return lookup_key(df, calendar, PERIOD_COLUMNS)


def lookup_profile_key(df: DataFrame, patients: Lookup) -> DataFrame:
    """Add the patient key by joining on age and the decoded sex and race."""
    return lookup_key(df, patients, PROFILE_COLUMNS)


def star_join(
    df: DataFrame,
    calendar: Lookup,
    patients: Lookup,
    localities: Lookup,
    diagnoses: Lookup,
    facilities: Lookup,
) -> DataFrame:
    """Add all five surrogate keys and the diagnosis's attributable fraction."""
    df = lookup_profile_key(lookup_period_key(df, calendar), patients)
    df = lookup_key(df, diagnoses, ["cd_cid"], carry=["nu_fap"])
    return lookup_key(
        lookup_key(df, localities, ["cd_municipio"]), facilities, ["cd_cnes"]
    )


def match_by_code_prefix(estimates: DataFrame, localities: Lookup) -> DataFrame:
    """Join estimates to localities on the municipality code (`d1c` without its check digit)."""
    keyed_estimates = estimates.withColumn("cd_municipio", municipality_code("d1c"))
    return join_lookup(keyed_estimates, localities, ["cd_municipio"])


def expand_to_months(yearly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replicate each yearly row for every `calendar` month of its `nu_ano`, without prorating."""
    return yearly.join(calendar, "nu_ano")
