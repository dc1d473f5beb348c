from __future__ import annotations

from decimal import Decimal

from burdenmart.plans.reports.dashboards import report_overview
from burdenmart.plans.warehouse.build import StarBuilder
from burdenmart.plans.warehouse.fixed_members import facts_from_stored_dimensions
from burdenmart.plans.warehouse.refresh import refresh_fact_months
from burdenmart.sources.tables import ADMISSION_FACT, DIMENSIONS, POPULATION_FACT
from tests.builders import (
    make_admission,
    make_response_body,
    make_estimate,
    make_landed_admission,
    make_file_entry,
    make_payloads,
)
from tests.comparing import data_files, sorted_rows


def test_rows_missing_dimension_members_are_counted_but_excluded_until_refresh(
    spark, data_dir_with, store
):
    # The known facility has dimension members in two states, so the join duplicates its rows.
    data_dir = data_dir_with(
        raw_sih=[make_admission(), make_admission(munic_mov="350001")],
        raw_ibge=[make_estimate(), make_estimate("3500014", "Vila-Nova - SP")],
        sih_landing=[
            make_landed_admission(),
            make_landed_admission(cnes="new"),
            make_landed_admission(cnes="new"),
            make_landed_admission(month=2),
        ],
        sih_files=[make_file_entry(), make_file_entry(month=2)],
        ibge_payloads=make_payloads([make_response_body(make_estimate(v="500"))]),
    )
    assert sorted_rows(facts_from_stored_dimensions(spark, data_dir, store.root)) == [
        (2011, 1, 2, 2, 1, 2, 0, Decimal("156.00"), 500),
        (2011, 2, 1, 0, 0, None, None, None, None),
    ]

    files_before = {
        table: data_files(store.path(table)) for table in (*DIMENSIONS, POPULATION_FACT)
    }
    StarBuilder(store.root, store).replace_fact_alone(ADMISSION_FACT)
    assert files_before == {
        table: data_files(store.path(table)) for table in files_before
    }
    assert sorted_rows(
        report_overview(spark, store.root).where("is_total"), "admissions"
    ) == [(2,)]

    refreshed_df = refresh_fact_months(spark, store.root, store.root).where(
        "uf_cnes = 'ES'"
    )
    assert sorted_rows(refreshed_df, "nu_mes", "admissions") == [(1, 3), (2, 1)]
