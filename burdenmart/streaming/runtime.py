"""Shared sources, sinks and restart handling for the streaming jobs.

Each job processes the files that have arrived since its last run and then returns. Its checkpoint
is stored alongside its table, and every sink is idempotent when a batch is replayed, so stopping
at any point neither loses nor duplicates input. No job sets a watermark: records can arrive
months late and must all be counted.

A file stream treats a rewritten file as new input. The aggregate sinks therefore take the
`rewrite_count` of their source and restart from a new checkpoint when it changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from burdenmart.files import Location
from burdenmart.operators.joins import join_null_safe
from burdenmart.session import materialize, scratch_scope, temporary_settings
from burdenmart.sources.store import (
    UnmanagedTableError,
    Store,
    rebalance_by_partition,
    is_one_of,
    get_distinct_partitions,
)
from burdenmart.sources.tables import RAW_SIH, Table

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under `path` using the table's schema."""
    if Location(spark, path).is_file():
        # A file stream requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Copied files keep their old timestamps, so the default maxFileAge of 7 days could skip them.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_admissions_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Read the staged admissions in `data_dir` as a stream."""
    return read_file_stream(
        spark, Store(spark, data_dir).path(RAW_SIH), RAW_SIH, files_per_batch
    )


def append_sink(df: DataFrame, store: Store, table: Table) -> DataStreamWriter:
    """Build a sink that appends to a table. Readers see only files from committed batches."""
    path = store.path(table)
    if (
        store.exists(table)
        and not Location(store.spark, f"{path}/_spark_metadata").exists()
    ):
        raise UnmanagedTableError(
            f"{path} was not written by a stream, which would hide its rows"
        )
    writer = (
        _create_stream_writer(table.conform(df), store, table)
        .format("parquet")
        .option("path", path)
    )
    return writer.partitionBy(*table.partition_by)


def upsert_sink(
    totals_df: DataFrame,
    store: Store,
    table: Table,
    keys: Sequence[str],
    rewrite_count: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a sink that upserts the updated groups of a streaming aggregate into a table.

    `transform` maps the updated groups to table rows. They hold full totals rather than
    increments, which makes the write idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = transform(materialize(batch_df))
        if batch_id == 0:
            store.replace(table, rebalance_by_partition(updates_df, table))
        else:
            upsert(store, table, keys, updates_df)

    return foreach_batch_sink(
        totals_df, store, table, write_batch, rewrite_count
    ).outputMode("update")


def batch_partition_sink(
    df: DataFrame, store: Store, table: Table, rewrite_count: int
) -> DataStreamWriter:
    """Build a sink that writes each micro-batch to its own `batch_id` partition."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite = store.replace_partitions if batch_id else store.replace
        overwrite(table, batch_df.withColumn("batch_id", F.lit(batch_id)))

    return foreach_batch_sink(df, store, table, write_batch, rewrite_count)


def foreach_batch_sink(
    df: DataFrame,
    store: Store,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    rewrite_count: int = 0,
) -> DataStreamWriter:
    """Build a sink that passes each batch and its ID to `write_batch`, which must be idempotent."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            write_batch(batch_df, batch_id)

    return _create_stream_writer(df, store, table, rewrite_count).foreachBatch(
        write_and_clean_up
    )


def upsert(
    store: Store, table: Table, keys: Sequence[str], updates_df: DataFrame
) -> None:
    """Upsert rows by key, rewriting only the affected partitions."""
    updates_df = table.conform(updates_df)
    store.open_for_update(table)
    affected_partitions = get_distinct_partitions(updates_df, table)
    existing_df = store.read(table).where(
        is_one_of(table.partition_by, affected_partitions)
    )
    unchanged_df = join_null_safe(existing_df, updates_df, keys, "left_anti")
    store.update(table, unchanged_df.unionByName(updates_df), affected_partitions)


def run_until_caught_up(
    spark: SparkSession, *sinks: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Run the streams over all currently available input. If one fails, stop the others.

    A stream opens one state store per shuffle partition. When the state is small, set
    `state_partitions` to avoid inheriting the thousands used for batch jobs on a large cluster.
    """
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    queries = []
    try:
        with temporary_settings(spark, settings):
            queries.extend(sink.trigger(availableNow=True).start() for sink in sinks)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _create_stream_writer(
    df: DataFrame, store: Store, table: Table, rewrite_count: int = 0
) -> DataStreamWriter:
    checkpoint_name = f"{table.name}-{rewrite_count}" if rewrite_count else table.name
    return df.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{checkpoint_name}"
    )
