from __future__ import annotations

import os
import random

import pytest
from burdenmart.specs import spec_sql
from burdenmart.streaming import records, totals
from tests.builders import (
    make_estimate,
    make_landed_admission,
    number,
    write_file,
    write_landed_file,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    data_files,
    rewritten_partitions,
    sorted_rows,
    run_sql,
    unreadable,
)
from tests.dirty_data import make_dirty_tables
from tests.stopping import simulate_interrupted_overwrite, stopped_before

STREAMS = {
    records.stream_stage_admissions: ("sih_landing", "streamed_admission_fields"),
    records.stream_distinct_admissions: ("raw_sih", "stream_distinct_admissions"),
    totals.stream_dashboard_totals: ("raw_sih", "stream_dashboard_totals"),
    totals.stream_weekly_admissions: ("raw_sih", "stream_weekly_admissions"),
    totals.stream_municipal_rates: ("raw_sih", "stream_municipal_rates"),
}


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes a third of a dirty table to a new file in `tmp_path`.

    Each file gets an earlier modification time than the previous one.
    """
    tables = make_dirty_tables()
    write_tables(tmp_path, raw_ibge=tables["raw_ibge"])

    def add_file(table, part_index):
        rows = random.Random(5).sample(tables[table], len(tables[table]))
        file = tmp_path / f"{table}.parquet" / f"part-{part_index}.parquet"
        write_file(file, table, rows[part_index::3])
        mtime = file.stat().st_mtime - part_index * 30 * 24 * 3600
        os.utime(file, (mtime, mtime))

    return add_file


def delete_last_commit(store):
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for checkpoint_dir in os.scandir(f"{store.root}/_streams"):
        commits_dir = f"{checkpoint_dir.path}/commits"
        last_batch_id = max(
            int(name) for name in os.listdir(commits_dir) if name.isdigit()
        )
        for name in os.listdir(commits_dir):
            if name.strip(".").partition(".")[0] == str(last_batch_id):
                os.remove(f"{commits_dir}/{name}")


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_matches_spec_across_batches_restarts_and_replays(
    spark, tmp_path, store, arrive, stream
):
    (table, spec_name), data_dir = STREAMS[stream], str(tmp_path)
    arrive(table, 0)
    arrive(table, 1)
    stream(spark, data_dir, store.root, files_per_batch=1)
    delete_last_commit(store)
    arrive(table, 2)
    stream(spark, data_dir, store.root)
    result_df = stream(spark, data_dir, store.root).drop("data_carga")
    sql = spec_sql(spec_name)
    if stream is records.stream_distinct_admissions:
        # Which record arrives first for a key depends on the micro-batch boundaries.
        assert_rows_subset_of_input(result_df, data_dir)
        result_df = result_df.select("n_aih", "nu_ano", "nu_mes")
        sql = f"SELECT n_aih, nu_ano, nu_mes FROM ({sql})"
    assert_matches_sql(result_df, data_dir, sql)


def assert_rows_subset_of_input(result_df, data_dir):
    input_rows = (
        run_sql(data_dir, spec_sql("parsed_admissions"))
        .select(result_df.columns)
        .to_pylist()
    )
    assert set(sorted_rows(result_df)) <= {tuple(row.values()) for row in input_rows}


def test_stream_recovers_from_interrupted_update_without_data_loss(
    spark, tmp_path, store, arrive
):
    table = totals.DASHBOARD_TOTALS
    data_dir = str(tmp_path)
    for part_index in range(3):
        arrive("raw_sih", part_index)
    with stopped_before("_swap_in", table):
        totals.stream_dashboard_totals(spark, data_dir, store.root, files_per_batch=1)
    simulate_interrupted_overwrite(store, table, "nu_ano=2012")
    result_df = totals.stream_dashboard_totals(spark, data_dir, store.root)
    assert_matches_sql(result_df, data_dir, spec_sql("stream_dashboard_totals"))


def test_late_record_rewrites_only_its_year_partition(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path, raw_ibge=[make_estimate(v="1000"), make_estimate(v="2000")]
    )
    source_dir = tmp_path / "raw_sih.parquet"
    table_path = store.path(totals.MUNICIPAL_RATES)
    write_file(
        source_dir / "first.parquet",
        "raw_sih",
        [make_landed_admission(year=2011), make_landed_admission(year=2021)],
    )
    totals.stream_municipal_rates(spark, data_dir, store.root)
    files_before = data_files(table_path)
    write_file(
        source_dir / "late.parquet", "raw_sih", [make_landed_admission(year=2011)]
    )
    rates_df = totals.stream_municipal_rates(spark, data_dir, store.root).drop(
        "cd_municipio"
    )
    assert sorted_rows(rates_df) == [(2011, 2, 2000, 100.0), (2021, 1, None, None)]
    assert rewritten_partitions(files_before, table_path) == {"nu_ano=2011"}


def test_untimely_admissions_table_contains_all_late_and_early_records(
    spark, dirty_dir, store
):
    weekly_df = totals.stream_weekly_admissions(spark, dirty_dir, store.root)
    n_early, n_late = weekly_df.groupBy().sum("n_early", "n_late").first()
    timing_counts_df = store.read(totals.UNTIMELY_ADMISSIONS).groupBy("timing").count()
    assert sorted_rows(timing_counts_df) == [("early", n_early), ("late", n_late)]


def test_monthly_files_are_staged_as_they_land(spark, tmp_path, store):
    write_landed_file(
        tmp_path,
        [make_landed_admission(1), make_landed_admission(1, diag_princ="K359")],
    )
    records.stream_stage_admissions(spark, str(tmp_path), store.root)
    write_landed_file(
        tmp_path, [make_landed_admission(2, uf="SP")], without=["raca_cor"]
    )
    staged_df = records.stream_stage_admissions(spark, str(tmp_path), store.root)
    rows = sorted_rows(staged_df, "file_uf", "file_month", "raca_cor")
    assert rows == [("ES", 1, "01"), ("SP", 2, None)]


def test_distinct_admissions_reads_and_compacts_only_affected_partition(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(records, "BATCHES_BEFORE_COMPACTION", 2)
    source_dir = tmp_path / "raw_sih.parquet"
    table_path = store.path(records.DISTINCT_ADMISSIONS)
    write_file(
        source_dir / "first.parquet",
        "raw_sih",
        [make_landed_admission(1), make_landed_admission(2)],
    )
    records.stream_distinct_admissions(spark, str(tmp_path), store.root)
    files_before = data_files(table_path)
    write_file(
        source_dir / "late.parquet",
        "raw_sih",
        [make_landed_admission(1), make_landed_admission(1, n_aih=number(2))],
    )
    with unreadable(f"{table_path}/filed_month=201102"):
        stored_df = records.stream_distinct_admissions(spark, str(tmp_path), store.root)
    assert sorted_rows(stored_df, "nu_mes", "n_aih") == [
        (1, number(1)),
        (1, number(2)),
        (2, number(1)),
    ]
    assert rewritten_partitions(files_before, table_path) == {"filed_month=201101"}
    assert len(data_files(table_path)["filed_month=201101"]) == 1
