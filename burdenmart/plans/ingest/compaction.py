"""Compaction of the small files that repeated appends leave in a partitioned table."""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import sum_money
from burdenmart.operators.joins import Lookup, join_lookup, join_null_safe
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.rows import aggregate_to_grain
from burdenmart.plans.ingest.staging import open_staging
from burdenmart.plans.records import with_numeric_columns
from burdenmart.session import (
    materialize,
    releases_scratch,
    short_scans,
    create_small_df,
    get_task_count,
    temporary_settings,
)
from burdenmart.sources.store import Store, partition_filter
from burdenmart.sources.tables import FILE_MONTH_COLUMNS, INT, RAW_SIH, Table

# About 45 MB of staged admissions.
ROWS_PER_FILE = 2_000_000

_FILE_PATH_COLUMN = "_metadata.file_path"


@releases_scratch
def compact_staging(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact small staging files and return totals and file counts per reporting month.

    Rows are unchanged and stay in their month partition. A partition is rewritten only if it has
    more files than its row count requires, so a second run writes nothing.
    """
    store = Store(spark, store_dir)
    staged = open_staging(store, data_dir).withColumn("file", F.col(_FILE_PATH_COLUMN))
    file_stats = materialize(
        staged.groupBy(*FILE_MONTH_COLUMNS, "file", "ano_cmpt", "mes_cmpt").count()
    )
    compact_small_files(store, RAW_SIH, file_stats, rows_per_file)
    stats_before = aggregate_to_grain(
        with_numeric_columns(file_stats, *PERIOD_COLUMNS),
        PERIOD_COLUMNS,
        {"files_before": F.count_distinct("file")},
    )
    totals = {
        "n_rows": F.count("*"),
        "n_loads": F.count_distinct("data_carga"),
        "n_numbers": F.count_distinct("n_aih"),
        "gross_cost": sum_money("gross_cost"),
    }
    compacted = with_numeric_columns(
        store.read(RAW_SIH).withColumn("file", F.col(_FILE_PATH_COLUMN))
    )
    stats_after = aggregate_to_grain(
        compacted, PERIOD_COLUMNS, {**totals, "files_after": F.count_distinct("file")}
    )
    n_rows = file_stats.agg(F.sum("count")).first()[0] or 0
    summary = join_null_safe(
        _compute_with_bounded_tasks(stats_after, n_rows), stats_before, PERIOD_COLUMNS
    )
    return summary.select(*PERIOD_COLUMNS, *totals, "files_before", "files_after")


def compact_small_files(
    store: Store, table: Table, file_stats: DataFrame, rows_per_file: int
) -> None:
    """Rewrite the partitions that have more than ceil(row count / `rows_per_file`) files.

    `file_stats` has the partition columns, `file` and a row `count`. Each output file is written by
    its own task. Rows are assigned to tasks by a hash of their file path and row index, which
    spreads even duplicate rows and stays deterministic when a task is retried.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file can't be meant for {rows_per_file} rows")
    partition_stats = file_stats.groupBy(*table.partition_by).agg(
        F.count_distinct("file"), F.sum("count")
    )
    target_file_counts = {
        tuple(partition): n_target_files
        for *partition, n_files, n_rows in partition_stats.collect()
        if n_files > (n_target_files := ceil(n_rows / rows_per_file))
    }
    if not target_file_counts:
        return
    *task_offsets, n_tasks = accumulate(target_file_counts.values(), initial=0)
    schema = Table(
        "tasks", dict.fromkeys([*table.partition_by, "_n_tasks", "_first"], INT)
    ).schema
    task_ranges = [
        (*partition, n, offset)
        for (partition, n), offset in zip(target_file_counts.items(), task_offsets)
    ]
    task_lookup = Lookup.of_stored(create_small_df(store.spark, task_ranges, schema))
    df = store.read(table).withColumn(
        "_draw", F.xxhash64(_FILE_PATH_COLUMN, "_metadata.row_index")
    )
    df = df.where(partition_filter(table, target_file_counts))
    with_task_ranges = join_lookup(df, task_lookup, table.partition_by, null_safe=True)
    task_id = (F.col("_first") + F.pmod("_draw", "_n_tasks")).cast("int")
    # Limit scan size: Spark packs the largest files into one task, which buffers them to shuffle.
    with short_scans(store.spark):
        store.update(
            table,
            with_task_ranges.repartitionById(n_tasks, task_id),
            list(target_file_counts),
        )


def _compute_with_bounded_tasks(counts: DataFrame, n_rows: int) -> DataFrame:
    """Materialize distinct counts over `n_rows` stored rows, keeping task size bounded.

    Unlike `repartition`, the shuffle settings allow map-side deduplication, so a frequent value
    does not cause skew by sending all its rows to one task.
    """
    spark = counts.sparkSession
    settings = {
        "spark.sql.shuffle.partitions": str(get_task_count(spark, n_rows)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with short_scans(spark), temporary_settings(spark, settings):
        return materialize(counts)
