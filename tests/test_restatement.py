from __future__ import annotations

import pytest

from burdenmart.plans.warehouse.restatement import restate_after_corrections
from burdenmart.sources.tables import ADMISSION_FACT, FACILITY
from tests.builders import (
    RELOADED_AT,
    make_admission,
    make_estimate,
    make_landed_admission,
    make_file_entry,
)
from tests.comparing import data_files, rewritten_partitions, sorted_rows
from tests.stopping import stopped_before

RESULT_COLUMNS = (
    "nu_mes",
    "no_uf",
    "old_admissions",
    "admissions",
    "old_population",
    "population",
)
EXPECTED_RESTATED_ROWS = [
    (1, "ES", None, 1, 12000, 12000),
    (1, "SP", 2, None, 900, None),
    (2, "ES", 2, 1, 12000, 12000),
    (3, "ES", 2, 1, 12000, 12000),
    (4, None, 1, 1, None, None),
]


@pytest.fixture
def data_dir(data_dir_with):
    return data_dir_with(
        raw_sih=[
            # Withdrawing this record also removes facility B's second dimension member,
            # which caused its February admission to be double-counted.
            make_admission(cnes="B", munic_res="350001", munic_mov="350001"),
            make_admission(mes_cmpt="02", cnes="B"),
            make_admission(mes_cmpt="03", cnes="C"),
            make_admission(mes_cmpt="03", cnes="C", data_carga=RELOADED_AT),
            make_admission(mes_cmpt="04", cnes="C", munic_res="999999"),
        ],
        raw_ibge=[make_estimate(), make_estimate("3500014", "Vila-Nova - SP", v="900")],
        sih_landing=[make_landed_admission(cnes="A")],
        sih_files=[make_file_entry()],
    )


def test_interrupted_restatement_preserves_old_totals_keys_and_unaffected_partitions(
    spark, data_dir, store
):
    with stopped_before("replace_partitions", ADMISSION_FACT):
        restate_after_corrections(spark, data_dir, store.root)
    files_before = data_files(store.path(ADMISSION_FACT))
    assert (
        sorted_rows(
            restate_after_corrections(spark, data_dir, store.root), *RESULT_COLUMNS
        )
        == EXPECTED_RESTATED_ROWS
    )
    assert sorted_rows(store.read(FACILITY)) == [
        (1, "B", "ES"),
        (3, "C", "ES"),
        (4, "A", "ES"),
    ]
    assert rewritten_partitions(files_before, store.path(ADMISSION_FACT)) == {
        f"Id_calendario={k}" for k in (1, 2, 3)
    }

    fact_rows = sorted_rows(store.read(ADMISSION_FACT))
    rerun_df = restate_after_corrections(spark, data_dir, store.root)
    assert sorted_rows(rerun_df, "old_admissions", "admissions") == [(1, 1)] * 4
    assert sorted_rows(store.read(ADMISSION_FACT)) == fact_rows
