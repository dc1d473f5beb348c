"""Test the star schema using eleven synthetic admissions and hand-calculated expected results."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from burdenmart import DiseaseRule, Store, Study
from burdenmart.plans.audits.readability import NonNumericValueError
from burdenmart.plans.audits.star_checks import StarSchemaIntegrityError, star_integrity
from burdenmart.plans.reports.dashboards import measure_report, report_overview
from burdenmart.plans.warehouse import build
from burdenmart.plans.warehouse.star import StoredStar
from burdenmart.sources.catalog import register_tables
from burdenmart.sources.store import UnusableTableError
from burdenmart.sources.tables import (
    ADMISSION_FACT,
    CALENDAR,
    DIMENSIONS,
    FACILITY,
    FACTS,
    PATIENT,
)
from tests.builders import make_admission, make_estimate, write_tables
from tests.comparing import sorted_rows
from tests.stopping import stopped_before

ADMISSION_COLUMNS = (
    "n_aih ano_cmpt mes_cmpt munic_res munic_mov sexo idade raca_cor dias_perm morte diag_princ "
    "val_tot cnes"
).split()
ADMISSION_RECORDS = """\
A01,2011,01,320001,320001,1,60,01,5,0,C340,1000.00,H1
A01,2011,01,320001,320001,1,60,01,  7,1,C340,  500.50,H1
A03,2011,02,350001,350001,3,35,03,2,0,I219,0.50,H2
A04,2011,02,350001,350001,3,34,03,2,0,I219,100.00,H2
A05,2012,01,530020,530010,0,80,99,,,J449,,H3
A06,2012,01,530010,530010,1,45,02,3,1,K359,900.00,H3
A08,2010,12,320001,320001,1,70,01,4,0,I64,100.00,H1
NULL,2011,01,999999,320001,3,79,05,1,0,F172,10.00,H1
A10,2012,01,320001,320001,1,55,04,10,1,C329,100.00,H4
A11,2012,01,320001,350001,1,20,04,1,0,C329,100.00,H4
A12,2011,01,320001,320001,1,60,01,1,0,C340,100.00,NULL"""
POPULATION_ESTIMATES = [
    make_estimate("3200019", "Alvora - ES", "2011", "330000"),
    make_estimate("3200019", "Alvora - ES", "2012", "333000"),
    make_estimate("3500014", "Vila-Nova - SP", "2011", "60000"),
    make_estimate("3500014", "Vila-Nova - SP", "2012", "..."),
    make_estimate("5300108", "Brasília - DF", "2011", "2600000"),
    make_estimate("5300108", "Brasília - DF", "2012", None),
    make_estimate("4100010", "Sem Pacientes - PR", "2011", "1700000"),
]
CONTROL_TOTALS = [
    ("d_calendario", 4, None, None, None, None, None),
    ("d_diagnostico", 7, None, None, None, None, None),
    ("d_estabelecimento", 5, None, None, None, None, None),
    ("d_localidade", 5, None, None, None, None, None),
    ("d_paciente", 7, None, None, None, None, None),
    ("f_internacao", 7, 7, 4, 38, Decimal("1340.52"), None),
    ("f_populacao", 7, None, None, None, None, 6_313_000),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    parsed_lines = (
        zip(ADMISSION_COLUMNS, line.split(","))
        for line in ADMISSION_RECORDS.splitlines()
    )
    rows = [
        make_admission(**{f: None if v == "NULL" else v for f, v in fields})
        for fields in parsed_lines
    ]
    return write_tables(
        tmp_path_factory.mktemp("staging"), raw_sih=rows, raw_ibge=POPULATION_ESTIMATES
    )


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("star")))
    assert (
        sorted_rows(build.build_warehouse(spark, data_dir, store.root))
        == CONTROL_TOTALS
    )
    return store


def test_admission_fact_matches_expected_rows(built):
    assert sorted_rows(
        StoredStar(built).admissions("cd_cid", "uf_cnes", *build.FACT_MEASURES)
    ) == [
        # When a facility appears in two states, its admission is counted in both.
        ("C329", "ES", 1, 1, 10, Decimal("80.00")),
        ("C329", "SP", 1, 1, 10, Decimal("80.00")),
        # A duplicate n_aih counts twice; a null n_aih adds cost but is not counted as an admission.
        ("C340", "ES", 2, 1, 12, Decimal("1170.39")),
        ("F172", "ES", 0, 0, 1, Decimal("10.00")),
        # 0.125 rounds up, blank measures stay null, and non-study diseases have zero attributable cost.
        ("I219", "SP", 1, 0, 2, Decimal("0.13")),
        ("J449", "DF", 1, None, None, None),
        ("K359", "DF", 1, 1, 3, Decimal("0.00")),
    ]


def test_calendar_keys_are_chronological(built):
    months = sorted_rows(built.read(CALENDAR), "sk_calendario", "nu_ano", "nu_mes")
    assert months == [(1, 2010, 12), (2, 2011, 1), (3, 2011, 2), (4, 2012, 1)]


def test_unique_keys_prevents_join_fan_out(spark, data_dir):
    totals = sorted_rows(build.build_warehouse(spark, data_dir, unique_keys=True))
    assert ("f_internacao", 6, 6, 3, 28, Decimal("1260.52"), None) in totals


def test_custom_study_overrides_disease_groups_fractions_years_and_ages(
    spark, data_dir
):
    circulatory_study = Study(
        (DiseaseRule("I20", "I69", "Circulation", Decimal("0.50")),), 2010, 2011, 30
    )
    overview_df = report_overview(spark, data_dir, study=circulatory_study).where(
        "NOT is_total"
    )
    assert sorted_rows(overview_df, "desc_doenca", "admissions", "cost") == [
        ("Circulation", 3, Decimal("100.25")),
        ("Outros", 2, Decimal("0.00")),
    ]


def test_interrupted_rebuild_blocks_reads_until_rerun(spark, data_dir, store):
    build.build_warehouse(spark, data_dir, store.root)
    with stopped_before("replace", ADMISSION_FACT):
        build.build_warehouse(spark, data_dir, store.root)
    with pytest.raises(UnusableTableError, match="dimensions were rebuilt"):
        report_overview(spark, store.root)
    assert (
        sorted_rows(build.build_warehouse(spark, data_dir, store.root))
        == CONTROL_TOTALS
    )


def test_non_numeric_values_are_logged_and_optionally_fail_build(
    spark, data_dir_with, store, caplog
):
    data_dir = data_dir_with(
        raw_sih=[
            make_admission(),
            make_admission(idade="N/D"),
            make_admission(idade="", morte="?"),
        ],
        raw_ibge=[make_estimate(v="..."), make_estimate(v="-")],
    )
    with pytest.raises(NonNumericValueError):
        build.build_warehouse(spark, data_dir, store.root, fail_on_junk=True)
    assert not store.exists(PATIENT)
    caplog.clear()
    build.build_warehouse(spark, data_dir, store.root)
    assert sorted(caplog.messages) == [
        "idade: 1 blank and 1 non-numeric values read as null",
        "morte: 0 blank and 1 non-numeric values read as null",
        "v: 0 blank and 1 non-numeric values read as null",
    ]


def test_cost_overflow_fails_fact_build(spark, data_dir_with):
    max_cost_admission = make_admission(diag_princ="F172", val_tot="999999999.99")
    with pytest.raises(Exception, match="does not fit decimal"):
        build.fact_admissions(
            spark,
            data_dir_with(
                raw_sih=[max_cost_admission] * 10_001, raw_ibge=POPULATION_ESTIMATES
            ),
        )


def test_orphans_and_duplicate_keys_fail_integrity_check(spark, data_dir, store):
    assert star_integrity(spark, data_dir, store.root).count() == 7
    corrupted_df = store.read(FACILITY).withColumn(
        FACILITY.key, F.greatest(FACILITY.key, F.lit(2))
    )
    store.update(FACILITY, corrupted_df)
    with pytest.raises(
        StarSchemaIntegrityError, match="n_orphans=2, n_repeated_keys=1"
    ):
        star_integrity(spark, data_dir, store.root)


def test_register_tables_does_not_replace_unowned_catalog_entry(spark, built):
    register_tables(built, "shared", [PATIENT])
    spark.sql("CREATE VIEW shared.d_calendario AS SELECT 1 AS precious")
    with pytest.raises(ValueError, match="already exists"):
        register_tables(built, "shared", [CALENDAR])
    assert spark.table("shared.d_calendario").columns == ["precious"]


@pytest.mark.parametrize("order", [1, -1])
def test_single_table_jobs_match_full_warehouse_build(spark, data_dir, store, order):
    dimension_jobs = [build.dim_calendar, build.dim_patient, build.dim_diagnosis]
    for job in [*dimension_jobs, build.dim_locality, build.dim_facility]:
        job(spark, data_dir, store.root)
    members_before = [sorted_rows(store.read(dimension)) for dimension in DIMENSIONS]
    for job in [build.fact_admissions, build.fact_population][::order]:
        job(spark, data_dir, store.root)
    assert [
        sorted_rows(store.read(dimension)) for dimension in DIMENSIONS
    ] == members_before
    tables = {table: store.read(table) for table in (*FACTS, *DIMENSIONS)}
    assert sorted_rows(build.control_totals(tables)) == CONTROL_TOTALS
    assert star_integrity(spark, data_dir, store.root).count() == 7


def test_fact_build_preserves_surrogate_keys_and_appends_missing_members(
    spark, data_dir_with, store
):
    initial_dir = data_dir_with(
        raw_sih=[make_admission(cnes="B")], raw_ibge=POPULATION_ESTIMATES
    )
    build.dim_facility(spark, initial_dir, store.root, unique_keys=True)
    rows = [make_admission(cnes="A"), make_admission(cnes="B", munic_mov="350001")]
    fact_df = build.fact_admissions(
        spark, data_dir_with(raw_sih=rows, raw_ibge=POPULATION_ESTIMATES), store.root
    )
    assert sorted_rows(store.read(FACILITY)) == [(1, "B", "ES"), (2, "A", "ES")]
    assert sorted_rows(fact_df, "cd_cnes", "qt_internacoes") == [("A", 1), ("B", 1)]


def test_dropping_schema_preserves_stored_tables(spark, built):
    register_tables(built, "short_lived", [CALENDAR])
    spark.sql("DROP SCHEMA short_lived CASCADE")
    assert built.read(CALENDAR).count() == 4
