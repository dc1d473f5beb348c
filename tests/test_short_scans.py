from __future__ import annotations

import pytest

from burdenmart import session
from burdenmart.plans.ingest.reissues import reload_months
from burdenmart.sources.tables import RAW_SIH
from tests.builders import (
    make_admission,
    make_landed_admission,
    make_file_entry,
    write_file,
    write_tables,
)
from tests.comparing import sorted_rows

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def test_reload_sorts_large_staging_table_in_small_input_partitions(
    spark, tmp_path, store, setting
):
    # Spark counts each file as 16 MB and would normally assign all of them to one task.
    setting("spark.sql.files.openCostInBytes", "16m")
    setting("spark.sql.files.minPartitionNum", "1")
    for file_index in range(6):
        write_file(
            tmp_path / f"raw_sih.parquet/{file_index}.parquet",
            "raw_sih",
            [make_admission()],
        )
    data_dir = write_tables(
        tmp_path, sih_landing=[make_landed_admission(2)], sih_files=[make_file_entry(2)]
    )
    summary_df = reload_months(spark, data_dir, store.root)
    assert sorted_rows(summary_df, "nu_mes", "n_rows") == [(1, 6), (2, 1)]
    assert len(store.files(RAW_SIH)[2011, 1]) == 6


@pytest.mark.parametrize(("own", "n_bytes"), [("1g", 16 * 2**20), ("2MB", 2 * 2**20)])
def test_overlapping_short_scans_restore_max_partition_bytes(
    spark, setting, own, n_bytes
):
    setting(MAX_PARTITION_BYTES_SETTING, own)
    first_context = session.short_scans(spark)
    first_context.__enter__()
    with session.short_scans(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == str(n_bytes)
    assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == own
