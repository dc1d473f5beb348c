from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from burdenmart import session
from burdenmart.plans.ingest.compaction import compact_staging, compact_small_files
from burdenmart.session import create_small_df
from burdenmart.sources.tables import FILE_MONTH_COLUMNS, RAW_SIH
from tests.builders import make_landed_admission
from tests.comparing import data_files, rewritten_partitions, sorted_rows
from tests.stopping import stopped_before

UNDATED_ADMISSION = make_landed_admission(mes_cmpt="?", file_year=None, file_month=None)
APPEND_BATCHES = (
    [[make_landed_admission()] * 50] * 4
    + [[make_landed_admission(month=2)]]
    + [[UNDATED_ADMISSION]] * 2
)
RESULT_COLUMNS = ("nu_mes", "n_rows", "files_before", "files_after")


@pytest.fixture
def staged(spark, store):
    """Populate the staging table with one file per batch and return its sorted rows."""
    for batch in APPEND_BATCHES:
        rows = ([row[name] for name in RAW_SIH.columns] for row in batch)
        store.append(RAW_SIH, create_small_df(spark, rows, RAW_SIH.schema).coalesce(1))
    return sorted_rows(store.read(RAW_SIH))


@pytest.fixture
def most_tasks(spark, request):
    """Yield a function returning the maximum task count of the test's stages so far."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.nodeid))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", request.node.nodeid)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


def compact(store):
    return sorted_rows(
        compact_staging(store.spark, store.root, store.root, rows_per_file=100),
        *RESULT_COLUMNS,
    )


def test_compacts_only_fragmented_partitions_and_splits_duplicates_across_files(
    store, staged
):
    files = data_files(store.path(RAW_SIH))
    assert compact(store) == [(1, 200, 4, 2), (2, 1, 1, 1), (None, 2, 2, 1)]
    assert sorted_rows(store.read(RAW_SIH)) == staged
    assert files.keys() - rewritten_partitions(files, store.path(RAW_SIH)) == {
        "file_year=2011/file_month=2"
    }

    files = data_files(store.path(RAW_SIH))
    assert compact(store) == [(1, 200, 2, 2), (2, 1, 1, 1), (None, 2, 1, 1)]
    assert data_files(store.path(RAW_SIH)) == files


def test_rerun_completes_interrupted_compaction(store, staged):
    with stopped_before("_swap_in", RAW_SIH):
        compact(store)
    assert [files_after for *_, files_after in compact(store)] == [2, 1, 1]
    assert sorted_rows(store.read(RAW_SIH)) == staged


def test_compaction_uses_small_input_splits(store, staged, setting, most_tasks):
    # With a 16 MB open cost per file, Spark would by default pack all six input files into one task.
    setting("spark.sql.files.openCostInBytes", "16m")
    setting("spark.sql.files.minPartitionNum", "1")
    file_col = F.col("_metadata.file_path").alias("file")
    compact_small_files(
        store,
        RAW_SIH,
        store.read(RAW_SIH).groupBy(*FILE_MONTH_COLUMNS, file_col).count(),
        100,
    )
    assert most_tasks() == 6
    assert sorted_rows(store.read(RAW_SIH)) == staged


def test_distinct_count_parallelism_scales_with_input_size(
    spark, store, monkeypatch, most_tasks
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    batch = [
        make_landed_admission(n_aih=number)
        for number in [*map(str, range(180)), *["7", None] * 10]
    ]
    rows = ([row[name] for name in RAW_SIH.columns] for row in batch)
    store.append(RAW_SIH, create_small_df(spark, rows, RAW_SIH.schema).coalesce(1))
    shuffle_conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    original_values = [spark.conf.get(key) for key in shuffle_conf_keys]

    summary_df = compact_staging(spark, store.root, store.root)
    assert sorted_rows(summary_df, "n_rows", "n_numbers") == [(200, 180)]
    assert most_tasks() >= 200 / 5
    assert [spark.conf.get(key) for key in shuffle_conf_keys] == original_values
