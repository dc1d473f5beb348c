"""Staging table checks for data that the warehouse drops, duplicates or misinterprets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import percent_change, sum_money
from burdenmart.functions.codes import is_diagnosis_code, municipality_code
from burdenmart.functions.labels import (
    UNKNOWN,
    UNKNOWN_RACE,
    decode_race,
    decode_sex,
    disease_group,
    first_match,
)
from burdenmart.functions.parsing import age_in_years
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.ranking import with_previous_year
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import (
    parse_population_estimates,
    staged_admissions,
    read_staged_population,
    with_numeric_columns,
)
from burdenmart.session import materialize, releases_scratch
from burdenmart.sources.tables import ADMISSION_FIELDS
from burdenmart.study import OTHER_DISEASES, SMOKING, Study


def fact_row_funnel(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Count staged rows by year and outcome: 'kept' for the fact, or the first rule they fail."""
    eligibility_rules = {
        "year": F.col("nu_ano").between(study.first_year, study.last_year),
        "age": F.col("nu_idade") >= study.min_age,
        "month": F.isnotnull("nu_mes"),
        "residence": F.isnotnull("munic_res"),
        "diagnosis": F.isnotnull("diag_princ"),
        "facility": F.isnotnull("cnes"),
    }
    outcome = first_match(
        (
            (_is_false_or_null(condition), name)
            for name, condition in eligibility_rules.items()
        ),
        "kept",
    )
    return (
        with_numeric_columns(staged_admissions(spark, data_dir))
        .groupBy("nu_ano", outcome.alias("fate"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("n_aih")).alias("n_unnumbered"),
            sum_money("gross_cost").alias("gross_cost"),
        )
    )


def repeated_admission_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate admission numbers in staging and summarise how their rows differ.

    One version in several loads is a reload; several versions or periods are additional claims.
    Duplicates are detected on the key column alone, so only their few rows are compared in full.
    """
    admissions = drop_null_keys(staged_admissions(spark, data_dir), ["n_aih"])
    duplicate_keys = Lookup.of(
        admissions.groupBy("n_aih").count().where(F.col("count") > 1).drop("count")
    )
    return (
        with_numeric_columns(
            join_lookup(admissions, duplicate_keys, ["n_aih"], "left_semi")
        )
        .groupBy("n_aih")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*ADMISSION_FIELDS)).alias("n_versions"),
            F.count_distinct("data_carga").alias("n_loads"),
            F.count_distinct(*PERIOD_COLUMNS).alias("n_periods"),
            sum_money("gross_cost").alias("gross_cost"),
        )
    )


def age_field_audit(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compare reported age with the age derived from birth and admission dates, by year and unit.

    The warehouse reads the field as years even where its unit is days, months or years above 100.
    This counts the admissions that the minimum age filter wrongly includes or excludes as a result.
    """
    reported_age = F.col("nu_idade")
    derived_age = F.col("true_age")
    meets_min_age = reported_age >= study.min_age
    return (
        with_numeric_columns(staged_admissions(spark, data_dir))
        .withColumn("true_age", age_in_years("nasc", "dt_inter"))
        .groupBy("nu_ano", "cod_idade")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(derived_age).alias("n_dated"),
            F.count_if(
                derived_age.isNotNull() & _is_false_or_null(reported_age == derived_age)
            ).alias("n_differing"),
            F.count_if(meets_min_age & (derived_age < study.min_age)).alias(
                "wrongly_included"
            ),
            F.count_if(
                _is_false_or_null(meets_min_age) & (derived_age >= study.min_age)
            ).alias("wrongly_excluded"),
        )
    )


@releases_scratch
def unrecognised_codes(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """List the sex, race and malformed diagnosis codes that map to a fallback label.

    `tidy_label` is the label that trimming, uppercasing or zero-padding would recover, if any.
    """
    code = F.col("code")
    normalized = F.upper(F.trim("code"))
    padded = F.when(
        F.length(normalized) == 1, F.concat(F.lit("0"), normalized)
    ).otherwise(normalized)
    decode_disease = partial(disease_group, rules=study.rules)
    decoders = {
        "sexo": (decode_sex, normalized, UNKNOWN),
        "raca_cor": (decode_race, padded, UNKNOWN_RACE),
        "diag_princ": (decode_disease, normalized, OTHER_DISEASES),
    }
    unmapped_cases, recovered_label_cases = [], []
    for field, (decode, cleaned_code, fallback) in decoders.items():
        is_field = F.col("field_name") == field
        unmapped_cases.append((is_field, decode(code) == fallback))
        recovered_label_cases.append(
            (is_field, F.nullif(decode(cleaned_code), F.lit(fallback)))
        )
    is_valid_diagnosis = (F.col("field_name") == "diag_princ") & is_diagnosis_code(code)
    counts = materialize(
        staged_admissions(spark, data_dir)
        .unpivot([], list(decoders), "field_name", "code")
        .groupBy("field_name", "code")
        .agg(F.count("*").alias("n_rows"))
    )
    unmapped_codes = counts.where(first_match(unmapped_cases) & ~is_valid_diagnosis)
    return unmapped_codes.withColumn("tidy_label", first_match(recovered_label_cases))


def suspect_population_estimates(
    spark: SparkSession, data_dir: str, *, max_change: float = 10.0
) -> DataFrame:
    """List estimates that distort rates: conflicting duplicates or large year-over-year changes.

    `change` is the percent change from the previous year; `max_change` is its plausible limit.
    """
    yearly_estimates = (
        parse_population_estimates(read_staged_population(spark, data_dir))
        .groupBy(municipality_code("d1c").alias("cd_municipio"), "nu_ano")
        .agg(F.min("population").alias("lowest"), F.max("population").alias("highest"))
    )
    return (
        with_previous_year(yearly_estimates, ["cd_municipio"], ["highest"])
        .withColumn("change", percent_change("highest", "previous_highest"))
        .where((F.col("lowest") < F.col("highest")) | (F.abs("change") > max_change))
    )


def _is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)
