"""Shared helpers for reading staging tables and parsing their string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.codes import municipality_code
from burdenmart.functions.labels import attributable_fraction, disease_group
from burdenmart.functions.parsing import parse_amount, parse_integer
from burdenmart.operators.rows import (
    drop_null_keys,
    filter_min_age,
    filter_years,
    project_as,
)
from burdenmart.sources.store import Store
from burdenmart.sources.tables import RAW_IBGE, RAW_SIH
from burdenmart.study import Study

# Output column -> (source string column, parser).
NUMERIC_FIELDS = {
    "nu_ano": ("ano_cmpt", parse_integer),
    "nu_mes": ("mes_cmpt", parse_integer),
    "nu_idade": ("idade", parse_integer),
    "stay_days": ("dias_perm", parse_integer),
    "death_flag": ("morte", parse_integer),
    "gross_cost": ("val_tot", parse_amount),
}


def staged_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged admission records from `data_dir`."""
    return Store(spark, data_dir).read(RAW_SIH)


def read_staged_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged population estimates from `data_dir`."""
    return Store(spark, data_dir).read(RAW_IBGE)


def with_numeric_columns(admissions: DataFrame, *names: str) -> DataFrame:
    """Add the named numeric columns (all by default). Unparseable values become null."""
    specs = {name: NUMERIC_FIELDS[name] for name in names or NUMERIC_FIELDS}
    return admissions.withColumns(
        {name: parse(source) for name, (source, parse) in specs.items()}
    )


def filter_to_study(admissions: DataFrame, study: Study) -> DataFrame:
    """Add the numeric columns and filter to the study's reporting years and minimum age."""
    in_years = filter_years(
        with_numeric_columns(admissions), study.first_year, study.last_year
    )
    return filter_min_age(in_years, study.min_age)


def with_disease(df: DataFrame, diagnosis_col: str, study: Study) -> DataFrame:
    """Add `desc_doenca` and `nu_fap`, derived from a diagnosis code or category column."""
    return df.withColumns(
        {
            "desc_doenca": disease_group(diagnosis_col, study.rules),
            "nu_fap": attributable_fraction(diagnosis_col, study.rules),
        }
    )


def is_valid_month() -> Column:
    """Check that `nu_ano` and `nu_mes` form a month within the valid range for date fields."""
    return F.col("nu_ano").between(1900, 2099) & F.col("nu_mes").between(1, 12)


def matches_file_month() -> Column:
    """Check that a row's `nu_ano` and `nu_mes` match its source file, using null-safe equality."""
    return F.equal_null("nu_ano", "file_year") & F.equal_null("nu_mes", "file_month")


def parse_population_estimates(raw_population: DataFrame) -> DataFrame:
    """Extract `d1c`, `nu_ano` and `population`, dropping rows with nulls but keeping duplicates."""
    estimates = project_as(
        raw_population,
        {
            "d1c": "d1c",
            "nu_ano": parse_integer("d2c"),
            "population": parse_integer("v").cast("bigint"),
        },
    )
    return drop_null_keys(estimates, ["d1c", "nu_ano", "population"])


def yearly_population(raw_population: DataFrame) -> DataFrame:
    """Return the maximum `population` estimate per `cd_municipio` and `nu_ano`."""
    return (
        parse_population_estimates(raw_population)
        .groupBy(municipality_code("d1c").alias("cd_municipio"), "nu_ano")
        .agg(F.max("population").alias("population"))
    )
