"""Spark session setup, scratch storage for intermediate results, and concurrent Spark actions."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burdenmart.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# Limits for tasks that buffer their rows, which are many times larger in memory than on disk.
ROWS_PER_TASK = 400_000
SMALL_SCAN_PARTITION_BYTES = 16 * 1024 * 1024

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()
_scan_sizes: dict[SparkSession, list[str]] = {}
_scan_lock = threading.Lock()
_scope_tables: ContextVar[list[str] | None] = ContextVar("scope_tables", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They also run on any caller-provided one."""
    builder = SparkSession.builder.appName("burdenmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, for cases where Spark has no per-query option."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Cap input partitions at SMALL_SCAN_PARTITION_BYTES, or one row group if that is larger.

    Thread-safe: the last thread to exit restores the session's original setting.
    """
    with _scan_lock:
        size = spark.conf.get(MAX_PARTITION_BYTES_SETTING)
        number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
        n_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
        spark.conf.set(
            MAX_PARTITION_BYTES_SETTING, str(min(n_bytes, SMALL_SCAN_PARTITION_BYTES))
        )
        _scan_sizes.setdefault(spark, []).append(size)
    try:
        yield
    finally:
        with _scan_lock:
            spark.conf.set(MAX_PARTITION_BYTES_SETTING, _scan_sizes[spark].pop())
            if not _scan_sizes[spark]:
                del _scan_sizes[spark]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run inside the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's shared scratch directory, deleted on shutdown."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            root = f"{get_shared_dir(spark)}/burdenmart-{uuid.uuid4().hex}"
            Location(spark, root).make_temporary_folder()
            _scratch_roots[app_id] = root
    return f"{_scratch_roots[app_id]}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives downstream plans accurate size
    statistics. The table is deleted when the enclosing `scratch_scope` exits or, if there is none,
    when the application ends.
    """
    return _write_scratch(df, _scope_tables.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete every table that `materialize` wrote within the scope.

    Yields a function that materializes a result for use after the scope.
    """
    outer_scope, paths = _scope_tables.get(), []
    token = _scope_tables.set(paths)
    try:
        yield lambda df: _write_scratch(df, outer_scope)
    finally:
        _scope_tables.reset(token)
        for path in paths:
            Location(spark, path).remove()


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `job(spark, ...)` to materialize its result and delete its intermediate tables.

    Intended for jobs whose result is unordered and much smaller than their intermediate tables.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(spark) as materialize_result:
            return materialize_result(job(spark, *args, **kwargs))

    return wrapper


def _write_scratch(df: DataFrame, scope: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark)
    if scope is not None:
        scope.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ROWS_PER_TASK rows."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(ceil(n_rows / ROWS_PER_TASK / cores), 1)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's job group, tags and scratch scope. Errors are raised only
    after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
