"""A directory of Parquet tables, read and written with their declared schemas."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from contextlib import nullcontext
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.files import Location
from burdenmart.session import scratch_path, short_scans, create_small_df
from burdenmart.sources.tables import Table

Partition = tuple[int | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnusableTableError(RuntimeError):
    """Raised when a table is partially written or stale relative to its upstream tables."""


class UnmanagedTableError(RuntimeError):
    """Raised on an attempt to modify a table that was not written through a store."""


class Store:
    """Tables stored at `<root>/<table>.parquet`, each a single file or a directory of files.

    Inputs and outputs share this layout, so one job's store can be the next job's data directory.
    Each table written here has a status file under `<root>/_status`; tables without one are
    read-only. Parquet directories can't be swapped atomically, so the status file flags a table
    during an overwrite, making reads fail instead of returning partial data. It also tracks the
    table's rewrite count and any metadata about the current rows that jobs save with `remember`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the store at `root`, or a temporary one that lasts until the application ends."""
        self.spark = spark
        self.root = str(root or scratch_path(spark)).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def has(self, table: Table) -> bool:
        """Return whether the table exists and is readable."""
        return self.exists(table) and "problem" not in self._status(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns. Columns missing from its files are null."""
        self.require_usable(table)
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return df if df.columns == list(table.columns) else df.select(*table.columns)

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read(table) if self.exists(table) else self._no_rows(table)

    def files(self, table: Table) -> dict[Partition, list[str]]:
        """Return the sorted file names per partition. Unpartitioned files are keyed by `()`."""
        pattern = "".join(
            rf"/{name}=(-?\d+|{_NULL_PARTITION})" for name in table.partition_by
        )
        files_by_partition: dict[Partition, list[str]] = {}
        for path in sorted(self.read(table).inputFiles() if self.exists(table) else ()):
            directory, _, name = path.rpartition("/")
            values = (
                match.groups() if (match := re.search(f"{pattern}$", directory)) else ()
            )
            partition = tuple(
                None if value == _NULL_PARTITION else int(value) for value in values
            )
            files_by_partition.setdefault(partition, []).append(name)
        return files_by_partition

    def rewrites(self, table: Table) -> int:
        """Return how many times existing rows were overwritten or deleted. Appends don't count."""
        return self._status(table).get("rewrites", 0)

    def remember(self, table: Table, key: str, value: Any) -> None:
        """Keep a JSON value with the table until it is next replaced whole."""
        self._amend(
            table, remembered=self._status(table).get("remembered", {}) | {key: value}
        )

    def recall(self, table: Table, key: str, default: Any = None) -> Any:
        return self._status(table).get("remembered", {}).get(key, default)

    def require_usable(self, table: Table) -> None:
        if reason := self._status(table).get("problem"):
            raise UnusableTableError(f"{self.path(table)}: {reason}")

    def invalidate(self, table: Table, reason: str) -> None:
        """Make reads of the table fail with `reason` until it is replaced."""
        self._amend(table, problem=reason, pending=None)

    def replace(
        self, table: Table, df: DataFrame, metadata: dict | None = None
    ) -> None:
        """Overwrite the whole table. `df` must not read from it; use `update` for that."""
        df = table.conform(df)
        self.invalidate(
            table, "it is being replaced, or that job stopped; run the job again"
        )
        if self.exists(table):
            self._count_rewrite(table)
        self._write(table, df, "overwrite")
        self._amend(table, problem=None, remembered=metadata)

    def append(self, table: Table, df: DataFrame) -> None:
        self._claim(table)
        self._write(table, table.conform(df), "append")

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Dynamically overwrite the partitions present in `df`, leaving the others unchanged.

        If `partitions` is given, any of them with no rows in `df` are truncated.
        """
        self._claim(table)
        old_files = self.files(table)
        if old_files.keys() & set(old_files if partitions is None else partitions):
            self._count_rewrite(table)
        self._write(table, table.conform(df), "overwrite", only_partitions=True)
        if stale_partitions := old_files.keys() & set(partitions or ()):
            new_files = self.files(table)
            self._empty(
                table, [p for p in stale_partitions if new_files[p] == old_files[p]]
            )

    def update(
        self, table: Table, df: DataFrame, partitions: Sequence[Partition] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`.

        `df` may be derived from the table itself: it is first written to a staging table, from
        which `open_for_update` can resume an interrupted swap. The staging table is deleted after
        the swap; only interrupted runs leave one under `<root>/_updates`.
        """
        if partitions is not None and not partitions:
            return
        self._claim(table)
        staging_dir = f"_updates/{table.name}-{uuid.uuid4().hex}"
        try:
            table.conform(df).write.parquet(f"{self.root}/{staging_dir}")
            self._count_rewrite(table)
            reason = "it is being updated, or that job stopped; run the job again"
            self._amend(table, problem=reason, pending=[staging_dir, partitions])
            self._swap_in(table, staging_dir, partitions)
        finally:
            if "pending" not in self._status(table):
                Location(self.spark, f"{self.root}/{staging_dir}").remove()

    def open_for_update(self, table: Table) -> bool:
        """Complete any interrupted `update` and return whether the table exists and is readable."""
        if pending := self._status(table).get("pending"):
            self._swap_in(table, *pending)
        return self.has(table)

    def _swap_in(
        self, table: Table, staging_dir: str, partitions: Sequence[Partition] | None
    ) -> None:
        df = self.spark.read.schema(table.schema).parquet(f"{self.root}/{staging_dir}")
        self._write(table, df, "overwrite", only_partitions=partitions is not None)
        if partitions is not None:
            self._empty(
                table,
                set(map(tuple, partitions)) - set(get_distinct_partitions(df, table)),
            )
        self._amend(table, problem=None, pending=None)

    def _empty(self, table: Table, partitions: Iterable[Partition]) -> None:
        for partition in partitions:
            empty_df = self._no_rows(table).drop(*table.partition_by)
            empty_df.write.parquet(self._partition_path(table, partition), "overwrite")

    def _write(
        self, table: Table, df: DataFrame, mode: str, only_partitions: bool = False
    ) -> None:
        overwrite_mode = "dynamic" if only_partitions else "static"
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        # Keep task inputs small: each task sorts its entire input by partition before writing.
        with short_scans(df.sparkSession) if table.partition_by else nullcontext():
            writer.partitionBy(*table.partition_by).parquet(self.path(table), mode)

    def _partition_path(self, table: Table, partition: Partition) -> str:
        names = (_NULL_PARTITION if value is None else value for value in partition)
        segments = (
            f"{column}={name}" for column, name in zip(table.partition_by, names)
        )
        return "/".join([self.path(table), *segments])

    def _no_rows(self, table: Table) -> DataFrame:
        return create_small_df(self.spark, [], table.schema)

    def _claim(self, table: Table) -> None:
        self.require_usable(table)
        self._amend(table)

    def _count_rewrite(self, table: Table) -> None:
        self._amend(table, rewrites=self.rewrites(table) + 1)

    def _note(self, table: Table) -> Location:
        return Location(self.spark, f"{self.root}/_status/{table.name}.json")

    def _status(self, table: Table) -> dict:
        status_file = self._note(table)
        return (
            json.loads(status_file.read_text() or "{}") if status_file.exists() else {}
        )

    def _amend(self, table: Table, **changes: Any) -> None:
        """Update entries in the table's status file. A value of None removes the entry."""
        status_file = self._note(table)
        if not status_file.exists() and self.exists(table):
            raise UnmanagedTableError(
                f"{self.path(table)} belongs to a stream or to another tool"
            )
        entries = (self._status(table) | changes).items()
        status_file.write_text(
            json.dumps({key: value for key, value in entries if value is not None})
        )


def rebalance_by_partition(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance by partition columns to avoid small files. Spark splits oversized partitions."""
    return df.hint("rebalance", *table.partition_by)


def get_distinct_partitions(df: DataFrame, table: Table) -> list[Partition]:
    """Return the distinct values of the table's partition columns in `df`."""
    return [tuple(row) for row in df.select(*table.partition_by).distinct().collect()]


def is_one_of(columns: Sequence[str], combinations: Iterable[Partition]) -> Column:
    """Build a null-safe multi-column IN predicate that supports partition and file pruning."""
    *prefix_columns, last_column = columns
    values_by_prefix: dict[Partition, list[int | None]] = {}
    for *prefix, last_value in combinations:
        values_by_prefix.setdefault(tuple(prefix), []).append(last_value)
    predicates = []
    for prefix, values in values_by_prefix.items():
        in_list = F.isnotnull(last_column) & F.col(last_column).isin(
            [v for v in values if v is not None]
        )
        last_match = in_list | F.isnull(last_column) if None in values else in_list
        prefix_matches = (
            F.col(column).eqNullSafe(v) for column, v in zip(prefix_columns, prefix)
        )
        predicates.append(reduce(and_, prefix_matches, last_match))
    return reduce(or_, predicates, F.lit(False))


def partition_filter(table: Table, partitions: Collection[Partition]) -> Column:
    """Build a predicate for a subset of the partitions returned by `Store.files`."""
    return (
        F.lit(True) if () in partitions else is_one_of(table.partition_by, partitions)
    )
