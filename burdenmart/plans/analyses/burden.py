"""Burden metrics not in the fact table: attributable counts, fraction scenarios and ICU days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio
from burdenmart.functions.codes import diagnosis_category
from burdenmart.functions.labels import decode_sex, disease_group
from burdenmart.functions.parsing import parse_integer
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.operators.rows import aggregate_to_grain, drop_null_keys
from burdenmart.plans.ingest.admissions import delivered_admissions
from burdenmart.plans.records import filter_to_study, staged_admissions, with_disease
from burdenmart.session import materialize, releases_scratch
from burdenmart.sources.landing import Delivery, Selection
from burdenmart.sources.store import Store
from burdenmart.sources.tables import FRACTION_RULES, TOTAL_MONEY, WEIGHTED_MONEY
from burdenmart.study import OTHER_DISEASES, SMOKING, Study

_MAX_ASCII_CODE = 127


def attributable_burden(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute gross and attributable admissions, deaths, days and cost by year and disease group.

    Each staged record is counted once, regardless of its admission number, locality or facility.
    """
    df = drop_null_keys(
        filter_to_study(staged_admissions(spark, data_dir), study), ["diag_princ"]
    )
    return aggregate_to_grain(
        with_disease(_aggregate_gross_by_category(df, "diag_princ"), "category", study),
        ["nu_ano", "desc_doenca"],
        {
            **_sum_measures("n_rows", "deaths", "stay_days", "gross_cost"),
            "attributable_admissions": _attributable_sum("n_rows"),
            "attributable_deaths": _attributable_sum("deaths"),
            "attributable_days": _attributable_sum("stay_days"),
            "attributable_cost": _attributable_sum("gross_cost"),
        },
    )


def secondary_only_burden(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Aggregate the admissions that match the study only on their secondary diagnosis.

    The fact table classifies by primary diagnosis, so it attributes no cost to them. `missed_cost`
    is the cost that would be attributed using the secondary diagnosis's fraction.
    """
    df = filter_to_study(staged_admissions(spark, data_dir), study)
    df = df.where(disease_group("diag_princ", study.rules) == OTHER_DISEASES)
    grouped = with_disease(
        _aggregate_gross_by_category(df, "diag_secun"), "category", study
    )
    return aggregate_to_grain(
        grouped.where(F.col("desc_doenca") != OTHER_DISEASES),
        ["nu_ano", "desc_doenca"],
        {
            **_sum_measures("n_rows", "deaths", "gross_cost"),
            "missed_cost": _attributable_sum("gross_cost"),
        },
    ).withColumnRenamed("desc_doenca", "secondary_group")


def years_of_life_lost(
    spark: SparkSession, data_dir: str, *, before_age: int = 80, study: Study = SMOKING
) -> DataFrame:
    """Compute gross and attributable hospital deaths and years of life lost before `before_age`.

    Unlike a death count, years of life lost give more weight to deaths at younger ages.
    """
    df = drop_null_keys(
        filter_to_study(staged_admissions(spark, data_dir), study), ["diag_princ"]
    )
    premature_deaths = df.where(
        (F.col("death_flag") == 1) & (F.col("nu_idade") < before_age)
    )
    premature_deaths = with_disease(premature_deaths, "diag_princ", study).withColumns(
        {"desc_sexo": decode_sex("sexo"), "years_lost": before_age - F.col("nu_idade")}
    )
    return aggregate_to_grain(
        premature_deaths,
        ["nu_ano", "desc_doenca", "desc_sexo"],
        {
            "deaths": F.count("*"),
            "years_lost": F.sum("years_lost"),
            "attributable_deaths": _attributable_sum("death_flag"),
            "attributable_years_lost": _attributable_sum("years_lost"),
        },
    )


@releases_scratch
def scenario_costs(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute yearly attributable admissions, deaths and cost per `fraction_rules` scenario."""
    rules = Store(spark, data_dir).read(FRACTION_RULES)
    return apply_scenarios(staged_admissions(spark, data_dir), rules, study)


def apply_scenarios(admissions: DataFrame, rules: DataFrame, study: Study) -> DataFrame:
    """Weight each record by its lowest-ID matching rule in each scenario, or by 0 if none matches.

    Records are pre-aggregated by year and the attributes that rules filter on, so matching cost is
    independent of the record count. Each group is joined only to the rules whose range covers the
    first letter of its category.
    """
    patient_keys = ["sexo", "nu_idade"]
    grouped = materialize(
        _aggregate_gross_by_category(
            filter_to_study(admissions, study), "diag_princ", patient_keys
        )
    )
    buckets = F.sequence(
        _category_bucket("first_category"), _category_bucket("last_category")
    )
    rules_by_bucket = Lookup.of_stored(rules.withColumn("initial", F.explode(buckets)))
    age = F.col("nu_idade")
    matches_rule = (
        F.col("category").between(F.col("first_category"), F.col("last_category"))
        & (F.isnull("rule_sex") | (F.col("rule_sex") == F.col("sexo")))
        & age.between(F.coalesce("min_age", age), F.coalesce("max_age", age))
    )
    measures = {
        "n_matched": F.sum("n_rows"),
        "attributable_admissions": _attributable_sum("n_rows"),
        "attributable_deaths": _attributable_sum("deaths"),
        "attributable_cost": _attributable_sum("gross_cost"),
    }
    bucketed = grouped.withColumn("initial", _category_bucket("category"))
    matched = (
        join_lookup(bucketed, rules_by_bucket.rename({"sexo": "rule_sex"}), ["initial"])
        .where(matches_rule)
        .groupBy("scenario", *grouped.columns)
        .agg(F.min_by("fraction", "rule_id").alias("nu_fap"))
    )
    totals = aggregate_to_grain(matched, ["scenario", "nu_ano"], measures)
    return (
        rules.select("scenario", F.explode(F.lit(list(study.years))).alias("nu_ano"))
        .distinct()
        .join(
            aggregate_to_grain(grouped, ["nu_ano"], _sum_measures("n_rows")), "nu_ano"
        )
        .join(totals, ["scenario", "nu_ano"], "left")
        .fillna(0, list(measures))
    )


def intensive_care_days(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = Selection(),
    study: Study = SMOKING,
) -> DataFrame:
    """Aggregate intensive care days by year, state and disease group.

    Staging drops this field, so it is read from the raw delivery.
    """
    raw_admissions = delivered_admissions(Delivery(spark, data_dir), selection, study)
    return (
        drop_null_keys(filter_to_study(raw_admissions, study), ["diag_princ"])
        .withColumn("intensive_days", parse_integer("uti_mes_to"))
        .groupBy(
            "nu_ano",
            "file_uf",
            disease_group("diag_princ", study.rules).alias("desc_doenca"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("intensive_days") > 0).alias("n_intensive"),
            F.sum("intensive_days").alias("qt_dias_uti"),
            F.sum("stay_days").alias("stay_days"),
        )
        .withColumn("intensive_share", ratio("qt_dias_uti", "stay_days"))
    )


def _aggregate_gross_by_category(
    df: DataFrame, diagnosis: str, by: Sequence[str] = ()
) -> DataFrame:
    return df.groupBy(
        "nu_ano", diagnosis_category(diagnosis).alias("category"), *by
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("death_flag").alias("deaths"),
        F.sum("stay_days").alias("stay_days"),
        F.sum("gross_cost").alias("gross_cost"),
    )


def _sum_measures(*names: str) -> Mapping[str, Column]:
    return {
        name: F.sum(name).cast(TOTAL_MONEY if name == "gross_cost" else "bigint")
        for name in names
    }


def _attributable_sum(column: str) -> Column:
    """Return the exact sum of a column weighted by `nu_fap`, which adds two decimal places."""
    decimal_type = WEIGHTED_MONEY if column == "gross_cost" else TOTAL_MONEY
    return F.sum(F.col(column) * F.col("nu_fap")).cast(decimal_type)


def _category_bucket(category: str) -> Column:
    """Map a category to a small, order-preserving bucket number based on its first character."""
    return F.least(F.ascii(category), F.lit(_MAX_ASCII_CODE))
