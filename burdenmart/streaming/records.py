"""Streaming jobs that stage and deduplicate individual admission records."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.codes import is_admission_number
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.ranking import best_per_key
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.ingest.admissions import staging_rows
from burdenmart.plans.records import is_valid_month, with_numeric_columns
from burdenmart.sources.landing import ACCEPTED_CLAIMS_FILE_GROUP, Delivery
from burdenmart.sources.store import (
    Store,
    rebalance_by_partition,
    partition_filter,
    get_distinct_partitions,
)
from burdenmart.sources.tables import (
    ADMISSION_FIELDS,
    FILE_MONTH_COLUMNS,
    INT,
    MONEY,
    RAW_SIH,
    SIH_LANDING,
    TEXT,
    Table,
)
from burdenmart.streaming.runtime import (
    FILES_PER_BATCH,
    append_sink,
    read_admissions_stream,
    read_file_stream,
    foreach_batch_sink,
    run_until_caught_up,
)
from burdenmart.study import SMOKING, Study

# A month partition is compacted once this many micro-batches have appended files to it.
BATCHES_BEFORE_COMPACTION = 16

# `filed_month` is yyyyMM, e.g. 201101. Invalid months map to null to avoid spurious partitions.
DISTINCT_ADMISSIONS = Table(
    "distinct_admissions",
    {
        "n_aih": TEXT,
        "nu_ano": INT,
        "nu_mes": INT,
        "cnes": TEXT,
        "diag_princ": TEXT,
        "gross_cost": MONEY,
        "filed_month": INT,
    },
    partition_by=("filed_month",),
)


def stream_stage_admissions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    group: str = ACCEPTED_CLAIMS_FILE_GROUP,
    study: Study = SMOKING,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stage study-related admissions from new files exactly once and return the staging table."""
    store = Store(spark, store_dir)
    path = Delivery(spark, data_dir).rows_path
    landing_df = read_file_stream(spark, path, SIH_LANDING, files_per_batch)
    staged_df = staging_rows(landing_df.where(F.col("file_group") == group), study)
    run_until_caught_up(spark, append_sink(staged_df, store, RAW_SIH))
    return store.read(RAW_SIH).select(
        "file_uf", *FILE_MONTH_COLUMNS, *ADMISSION_FIELDS, "data_carga"
    )


def stream_distinct_admissions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate by admission number and reporting month, however late duplicates arrive.

    The set of seen keys is unbounded, so it is not kept in streaming state. Instead, each
    micro-batch is checked against the target table, reading only the affected month partitions.
    """
    store = Store(spark, store_dir)
    staged_df = read_admissions_stream(spark, data_dir, files_per_batch)
    month = F.when(is_valid_month(), F.col("nu_ano") * 100 + F.col("nu_mes"))
    records_df = (
        drop_null_keys(
            with_numeric_columns(staged_df.where(is_admission_number("n_aih"))),
            PERIOD_COLUMNS,
        )
        .withColumn("filed_month", month)
        .select(*DISTINCT_ADMISSIONS.columns)
    )
    sink = foreach_batch_sink(
        records_df,
        store,
        DISTINCT_ADMISSIONS,
        lambda df, _: append_new_records(store, df),
    )
    run_until_caught_up(spark, sink)
    return store.read_or_empty(DISTINCT_ADMISSIONS).drop(
        *DISTINCT_ADMISSIONS.partition_by
    )


def append_new_records(store: Store, batch_df: DataFrame) -> None:
    """Append one record per key not yet in the table, so replaying a batch is idempotent.

    Stored keys are first semi-joined to the batch's keys to avoid shuffling the stored table.
    """
    table = DISTINCT_ADMISSIONS
    join_keys = ["n_aih", *PERIOD_COLUMNS]
    batch_lookup = Lookup.of(best_per_key(batch_df, join_keys, ["gross_cost"]))
    new_df = batch_lookup.table
    months = get_distinct_partitions(batch_lookup.table, table)
    if store.open_for_update(table):
        stored_df = (
            store.read(table).where(partition_filter(table, months)).select(*join_keys)
        )
        existing_keys = Lookup.of(
            join_lookup(
                stored_df, batch_lookup.select(*join_keys), join_keys, "left_semi"
            )
        )
        new_df = join_lookup(new_df, existing_keys, join_keys, "left_anti")
    store.append(table, rebalance_by_partition(new_df, table))

    batch_counts = Counter(dict(store.recall(table, "batches", [])))
    batch_counts.update(month for (month,) in months)
    to_compact = [
        (month,) for month, n in batch_counts.items() if n >= BATCHES_BEFORE_COMPACTION
    ]
    if to_compact:
        df = store.read(table).where(partition_filter(table, to_compact))
        store.update(table, rebalance_by_partition(df, table), to_compact)
    store.remember(
        table,
        "batches",
        [item for item in batch_counts.items() if item[:1] not in to_compact],
    )
