from __future__ import annotations

import pytest

from burdenmart import Selection
from burdenmart.plans.ingest import reissues
from tests.builders import (
    LOADED_AT,
    RELOADED_AT,
    make_admission,
    make_landed_admission,
    make_file_entry,
    number,
)
from tests.comparing import data_files, rewritten_partitions, sorted_rows, unreadable


def test_reload_rejects_state_filter(spark, dirty_dir):
    with pytest.raises(ValueError, match="replaced whole"):
        reissues.reload_months(spark, dirty_dir, selection=Selection(states=["ES"]))


def test_upsert_is_idempotent(spark, data_dir_with, store):
    data_dir = data_dir_with(
        raw_sih=[
            make_admission(n_aih=number(1), ano_cmpt="2020"),
            make_admission(n_aih=number(2, 15), val_tot="9", data_carga=LOADED_AT),
            make_admission(n_aih=number(2, 15), val_tot="2", data_carga=RELOADED_AT),
            make_admission(n_aih="0" * 13),
        ],
        sih_landing=[
            make_landed_admission(n_aih=n_aih, val_tot="1")
            for n_aih in (number(1), number(3), None)
        ],
        sih_files=[make_file_entry()],
    )
    expected = [
        (number(1), "updated", 2011, 1, 1),
        (number(3), "inserted", 2011, 1, 1),
        (number(2, 15), "kept", 2011, 1, 2),
    ]
    path = store.path(reissues.CURRENT_ADMISSIONS)
    assert (
        sorted_rows(reissues.upsert_admissions(spark, data_dir, store.root)) == expected
    )
    rows_before = sorted_rows(store.read(reissues.CURRENT_ADMISSIONS))
    files_before = data_files(path)
    reissues.upsert_admissions(spark, data_dir, store.root)
    assert sorted_rows(store.read(reissues.CURRENT_ADMISSIONS)) == rows_before
    assert not rewritten_partitions(files_before, path)
    assert sorted_rows(store.read(reissues.UNNUMBERED_STAGED), "n_aih") == [("0" * 13,)]
    assert sorted_rows(store.read(reissues.UNNUMBERED_DELIVERED), "n_aih") == [(None,)]


def test_delivery_changes_compares_fields_as_sets_of_values(spark, data_dir_with):
    staged_values = [("1", "10"), ("2", "20")]
    recombined_values = [("1", "20"), ("2", "10"), ("2", "10")]
    data_dir = data_dir_with(
        raw_sih=[
            *(
                make_admission(dias_perm=days, val_tot=cost)
                for days, cost in staged_values
            ),
            make_admission(n_aih=number(2), sexo=None, cnes=""),
        ],
        sih_landing=[
            *(
                make_landed_admission(dias_perm=days, val_tot=cost)
                for days, cost in recombined_values
            ),
            make_landed_admission(n_aih=number(2), sexo="", cnes=None),
        ],
        sih_files=[make_file_entry()],
    )
    changes = sorted_rows(reissues.delivery_changes(spark, data_dir))
    assert changes == [(2011, 1, number(2), "changed", "cnes,sexo")]


def test_upsert_does_not_read_or_write_unaffected_partitions(
    spark, data_dir_with, store
):
    staged_rows = [make_admission(n_aih=number(serial)) for serial in (1, 2, 7_000_001)]
    initial_dir = data_dir_with(raw_sih=staged_rows, sih_landing=[], sih_files=[])
    reissues.upsert_admissions(spark, initial_dir, store.root)
    path = store.path(reissues.CURRENT_ADMISSIONS)
    files_before = data_files(path)
    update_dir = data_dir_with(
        sih_landing=[make_landed_admission(val_tot="7")], sih_files=[make_file_entry()]
    )
    with unreadable(f"{path}/issue_year=11/serial_million=7"):
        merged_df = reissues.upsert_admissions(spark, update_dir, store.root)
    assert rewritten_partitions(files_before, path) == {
        "issue_year=11/serial_million=0"
    }
    assert sorted_rows(merged_df, "outcome", "gross_cost") == [("kept", 100)] * 2 + [
        ("updated", 7)
    ]
