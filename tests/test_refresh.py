from __future__ import annotations

from pathlib import Path

import pytest
from burdenmart.plans.ingest.reissues import reload_months
from burdenmart.plans.reports.dashboards import measure_report
from burdenmart.plans.warehouse.build import build_warehouse
from burdenmart.plans.warehouse.refresh import (
    extend_facility_dimension,
    refresh_fact_months,
)
from burdenmart.plans.warehouse.star import StoredStar
from burdenmart.sources.tables import ADMISSION_FACT, DIMENSIONS, FACILITY, LOCALITY
from burdenmart.specs import spec_sql
from tests.builders import (
    RELOADED_AT,
    make_admission,
    make_estimate,
    make_landed_admission,
    make_file_entry,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    data_files,
    rewritten_partitions,
    sorted_rows,
)
from tests.stopping import stopped_before

POPULATION_ESTIMATES = [make_estimate(), make_estimate("3500014", "Vila-Nova - SP")]
INITIAL_ADMISSIONS = [
    make_admission(mes_cmpt="01", cnes="B"),
    make_admission(mes_cmpt="02", cnes="C"),
    make_admission(mes_cmpt="03", cnes="C", diag_princ="I219", val_tot="0.01"),
]
INCREMENTAL_ADMISSIONS = [
    # Facility B appears in a second state, so the join also duplicates its January admission.
    make_admission(mes_cmpt="04", cnes="B", munic_mov="350001", data_carga=RELOADED_AT),
    # Two costs of 0.0025 round to 0.01 only if they are summed before rounding.
    make_admission(
        mes_cmpt="03",
        cnes="C",
        diag_princ="I219",
        val_tot="0.01",
        data_carga=RELOADED_AT,
    ),
    make_admission(
        mes_cmpt="04", cnes="A", munic_res="350001", idade="40", data_carga=RELOADED_AT
    ),
]


@pytest.fixture
def data_dir(spark, data_dir_with, store):
    """Build the warehouse from the initial load and return a staging directory with both loads."""
    build_warehouse(
        spark,
        data_dir_with(raw_sih=INITIAL_ADMISSIONS, raw_ibge=POPULATION_ESTIMATES),
        store.root,
    )
    return data_dir_with(
        raw_sih=INITIAL_ADMISSIONS + INCREMENTAL_ADMISSIONS,
        raw_ibge=POPULATION_ESTIMATES,
    )


def test_refresh_matches_rebuild_and_preserves_keys_and_unaffected_partitions(
    spark, data_dir, store
):
    members_before = {
        dimension: set(store.read(dimension).collect()) for dimension in DIMENSIONS
    }
    files_before = data_files(store.path(ADMISSION_FACT))
    totals_df = refresh_fact_months(spark, data_dir, store.root)
    assert_matches_sql(totals_df, data_dir, spec_sql("refresh_fact_months"))
    assert all(
        members <= set(store.read(dimension).collect())
        for dimension, members in members_before.items()
    )
    assert rewritten_partitions(files_before, store.path(ADMISSION_FACT)) == {
        f"Id_calendario={k}" for k in (1, 3, 4)
    }
    columns = ["nu_ano", "nu_mes", *LOCALITY.attributes, "nu_populacao_estimada"]
    population_df = StoredStar(store).population(*columns)
    assert_matches_sql(population_df, data_dir, spec_sql("fact_population"))


@pytest.mark.parametrize(
    "step", [("replace_partitions", ADMISSION_FACT), ("append", FACILITY)]
)
def test_interrupted_refresh_completes_on_rerun(spark, data_dir, store, step):
    with stopped_before(*step):
        refresh_fact_months(spark, data_dir, store.root)
    totals_df = refresh_fact_months(spark, data_dir, store.root)
    assert_matches_sql(totals_df, data_dir, spec_sql("refresh_fact_months"))


def test_refresh_backfills_older_months_for_preloaded_dimension_member(
    spark, data_dir, store
):
    delivery = {
        "sih_landing": [make_landed_admission(cnes="B", munic_mov="350001")],
        "sih_files": [make_file_entry()],
    }
    extend_facility_dimension(
        spark, write_tables(Path(data_dir), **delivery), store.root
    )
    totals_df = refresh_fact_months(spark, data_dir, store.root)
    assert_matches_sql(totals_df, data_dir, spec_sql("refresh_fact_months"))


@pytest.mark.parametrize("loaded_since", ["2000-01-01", "2100-01-01"])
def test_refresh_result_is_independent_of_loaded_since(
    spark, data_dir_with, loaded_since
):
    data_dir = data_dir_with(
        raw_sih=INITIAL_ADMISSIONS + INCREMENTAL_ADMISSIONS,
        raw_ibge=POPULATION_ESTIMATES,
    )
    totals_df = refresh_fact_months(spark, data_dir, loaded_since=loaded_since)
    assert_matches_sql(totals_df, data_dir, spec_sql("refresh_fact_months"))


def test_unique_keys_keeps_one_member_per_facility_code(spark, data_dir_with, store):
    data_dir = data_dir_with(
        raw_sih=INITIAL_ADMISSIONS + INCREMENTAL_ADMISSIONS,
        raw_ibge=POPULATION_ESTIMATES,
    )
    totals_df = refresh_fact_months(spark, data_dir, store.root, unique_keys=True)
    assert sum(row.admissions for row in totals_df.collect()) == len(
        INITIAL_ADMISSIONS + INCREMENTAL_ADMISSIONS
    )
    assert sorted_rows(store.read(FACILITY), "cd_cnes") == [("A",), ("B",), ("C",)]


def test_extend_facility_dimension_assigns_next_keys_and_is_idempotent(
    spark, data_dir_with, store
):
    facilities = [("B", "320001"), ("B", "350001"), ("A", "320001"), ("C", "777777")]
    data_dir = data_dir_with(
        raw_sih=[make_admission(cnes="B"), make_admission(cnes="C", munic_mov=None)],
        raw_ibge=POPULATION_ESTIMATES,
        sih_landing=[
            make_landed_admission(cnes=cnes, munic_mov=municipality)
            for cnes, municipality in facilities
        ],
        sih_files=[make_file_entry()],
    )
    expected_members = [(1, "B", "ES"), (2, "C", None), (3, "A", "ES"), (4, "B", "SP")]
    for is_new_flags in ([False, False, True, True], [False] * 4):
        actual = sorted_rows(extend_facility_dimension(spark, data_dir, store.root))
        assert actual == [
            (*member, is_new) for member, is_new in zip(expected_members, is_new_flags)
        ]


def test_refresh_deletes_fact_months_missing_from_staging(spark, data_dir_with, store):
    january = make_admission()
    february = make_admission(mes_cmpt="02")
    build_warehouse(
        spark,
        data_dir_with(raw_sih=[january, february], raw_ibge=POPULATION_ESTIMATES),
        store.root,
    )
    refresh_fact_months(
        spark,
        data_dir_with(raw_sih=[january], raw_ibge=POPULATION_ESTIMATES),
        store.root,
    )
    assert sorted_rows(
        store.read(ADMISSION_FACT), "Id_calendario", "qt_internacoes"
    ) == [(1, 1)]
