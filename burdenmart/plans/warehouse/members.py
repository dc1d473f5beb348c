"""Pure transformations that derive the members of the five dimensions from staging.

Dimensions are not filtered by year, so members without fact rows are expected. Each function
accepts either admissions or their `observed_codes`, and decodes only the distinct codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenmart.functions.codes import extract_label_part, override_by_prefix
from burdenmart.functions.labels import (
    age_band,
    decode_race,
    decode_sex,
    month_name,
    month_quarter,
)
from burdenmart.functions.parsing import AMOUNT_PATTERN, parse_integer
from burdenmart.operators.lookups import PERIOD_COLUMNS, enrich_by_code_prefix
from burdenmart.operators.rows import (
    distinct_members,
    drop_null_keys,
    filter_min_age,
    count_values_in_one_pass,
)
from burdenmart.plans.records import with_disease
from burdenmart.sources.tables import (
    ADMISSION_FACT,
    CALENDAR,
    DIAGNOSIS,
    FACILITY,
    LOCALITY,
    PATIENT,
    Table,
)
from burdenmart.study import Study

# The federal district is one municipality, but admissions code its districts separately.
FEDERAL_DISTRICT_PREFIX = "530"
FEDERAL_DISTRICT_NAME = "Brasília"
FEDERAL_DISTRICT_STATE = "DF"

# Staging source columns for each table, excluding those it gets through its dimensions.
SOURCE_FIELDS = {
    CALENDAR: ("ano_cmpt", "mes_cmpt"),
    PATIENT: ("idade", "sexo", "raca_cor"),
    LOCALITY: ("munic_res",),
    DIAGNOSIS: ("diag_princ",),
    FACILITY: ("cnes", "munic_mov"),
    ADMISSION_FACT: ("morte", "dias_perm", "val_tot"),
}


def observed_codes(
    admissions: DataFrame, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Compute value counts for each table's source columns in a single pass over staging.

    Valid costs have high cardinality and don't affect data quality checks, so they are collapsed
    into one value.
    """
    cost = F.when(F.col("val_tot").rlike(AMOUNT_PATTERN), "0").otherwise(
        F.col("val_tot")
    )
    column_groups = [SOURCE_FIELDS[table] for table in tables]
    return dict(
        zip(
            tables,
            count_values_in_one_pass(
                admissions.withColumn("val_tot", cost), column_groups
            ),
        )
    )


def calendar_members(admissions: DataFrame) -> DataFrame:
    """Return the distinct reporting months. Gaps are not filled and out-of-range months are kept."""
    codes = admissions.select(*SOURCE_FIELDS[CALENDAR]).distinct()
    period_exprs = {
        "nu_ano": parse_integer("ano_cmpt"),
        "nu_mes": parse_integer("mes_cmpt"),
    }
    return drop_null_keys(
        distinct_members(codes, period_exprs), PERIOD_COLUMNS
    ).withColumns(
        {"no_mes": month_name("nu_mes"), "nu_trimestre": month_quarter("nu_mes")}
    )


def patient_members(admissions: DataFrame, study: Study) -> DataFrame:
    """Return the distinct age, sex and race profiles. All unknown codes map to one label."""
    codes = admissions.select(*SOURCE_FIELDS[PATIENT]).distinct()
    profiles_df = filter_min_age(
        distinct_members(codes, patient_profile()), study.min_age
    )
    return profiles_df.withColumn(
        "desc_faixa_etaria", age_band("nu_idade", study.min_age)
    )


def patient_profile() -> dict[str, Column]:
    """Return expressions for the patient natural key. Age is always interpreted as years."""
    return {
        "nu_idade": parse_integer("idade"),
        "desc_sexo": decode_sex("sexo"),
        "desc_raca": decode_race("raca_cor"),
    }


def diagnosis_members(admissions: DataFrame, study: Study) -> DataFrame:
    """Return the distinct primary diagnoses with their disease group and attributable fraction."""
    codes = drop_null_keys(
        distinct_members(admissions, {"cd_cid": "diag_princ"}), ["cd_cid"]
    )
    return with_disease(codes, "cd_cid", study)


def locality_members(admissions: DataFrame, census: DataFrame) -> DataFrame:
    """Return one row per municipality of residence and census label."""
    codes = drop_null_keys(
        admissions.select(*SOURCE_FIELDS[LOCALITY]), ["munic_res"]
    ).distinct()
    name = override_by_prefix(
        "munic_res",
        FEDERAL_DISTRICT_PREFIX,
        FEDERAL_DISTRICT_NAME,
        extract_label_part("d1n", 1),
    )
    return distinct_members(
        enrich_by_code_prefix(codes, census, "munic_res"),
        {
            "cd_municipio": "munic_res",
            "no_municipio": name,
            "no_uf": _municipality_state("munic_res"),
        },
    )


def facility_members(admissions: DataFrame, census: DataFrame) -> DataFrame:
    """Return one row per facility and state of treatment (null for an unknown municipality)."""
    codes = drop_null_keys(
        admissions.select(*SOURCE_FIELDS[FACILITY]), ["cnes"]
    ).distinct()
    return distinct_members(
        enrich_by_code_prefix(codes, census, "munic_mov"),
        {"cd_cnes": "cnes", "no_uf": _municipality_state("munic_mov")},
    )


def deduplicate_by_code(members_df: DataFrame) -> DataFrame:
    """Keep the first row per code (the first column), ordered by the other columns, nulls last."""
    code_col, *label_cols = members_df.columns
    window = Window.partitionBy(code_col).orderBy(*map(F.asc_nulls_last, label_cols))
    ranked_df = members_df.withColumn("position", F.row_number().over(window))
    return ranked_df.where(F.col("position") == 1).drop("position")


def _municipality_state(municipality_col: str) -> Column:
    return override_by_prefix(
        municipality_col,
        FEDERAL_DISTRICT_PREFIX,
        FEDERAL_DISTRICT_STATE,
        extract_label_part("d1n", 2),
    )
