from __future__ import annotations

import pytest

from burdenmart import Selection
from burdenmart.sources.landing import scan_admissions
from tests.builders import make_landed_admission, write_landed_file
from tests.comparing import sorted_rows
from tests.plan_checks import explain_plan

FIRST_HALF_2011 = Selection(years=[2011], months=range(1, 7))


def test_scan_unions_files_with_different_schemas_and_prunes_partitions(
    spark, tmp_path
):
    write_landed_file(tmp_path, [make_landed_admission(1, cnes="0000042")] * 2)
    write_landed_file(
        tmp_path, [make_landed_admission(2, uf="SP")], without=["diag_secun"]
    )
    # Corrupt the files outside the selection to verify that they are never read.
    write_landed_file(tmp_path, [make_landed_admission(1, uf="AC")]).write_bytes(
        b"not a table"
    )
    write_landed_file(
        tmp_path, [make_landed_admission(1, file_group="RJ")]
    ).write_bytes(b"not a table")
    df = scan_admissions(
        spark, str(tmp_path), selection=Selection(states=["ES", "SP", "MG"])
    )
    assert sorted_rows(
        df, "file_uf", "file_month", "mes_cmpt", "cnes", "diag_secun"
    ) == [
        ("ES", 1, "01", "0000042", "0000"),
        ("ES", 1, "01", "0000042", "0000"),
        ("SP", 2, "02", "0000001", None),
    ]
    assert "PartitionFilters: [isnotnull(file_group" in explain_plan(df)
