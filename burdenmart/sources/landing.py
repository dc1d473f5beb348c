"""Readers for a delivery of monthly admission files: one per group, state, year and month."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burdenmart.files import Location
from burdenmart.session import create_small_df
from burdenmart.sources.store import Store
from burdenmart.sources.tables import (
    ADMISSION_FIELDS,
    FILE_COLUMNS,
    SIH_FILES,
    SIH_LANDING,
)

ACCEPTED_CLAIMS_FILE_GROUP = "RD"
LANDING_FOLDER = "landing"

Month = tuple[int, int]


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the files of a delivery. If `states` is None, all states are read."""

    group: str = ACCEPTED_CLAIMS_FILE_GROUP
    states: Sequence[str] | None = None
    years: Sequence[int] = (2011, 2012, 2013)
    months: Sequence[int] = tuple(range(1, 13))

    @property
    def periods(self) -> list[Month]:
        return sorted({(year, month) for year in self.years for month in self.months})

    def condition(self) -> Column:
        predicate = (
            (F.col("file_group") == self.group)
            & F.col("file_year").isin(list(self.years))
            & F.col("file_month").isin(list(self.months))
        )
        return (
            predicate
            if self.states is None
            else predicate & F.col("file_uf").isin(list(self.states))
        )


@dataclass(frozen=True)
class Delivery:
    """Reader for the records and the file manifest of a delivery.

    The data directory contains either the raw files, partitioned as
    `landing/file_group=RD/file_uf=ES/file_year=2011/file_month=1/*.parquet`, or the
    `sih_landing` and `sih_files` tables that an upstream step built from them.
    """

    spark: SparkSession
    data_dir: str

    def rows(self) -> DataFrame:
        if self.is_folder_of_files:
            return _read_landing_folder(self.spark, self.rows_path)
        return Store(self.spark, self.data_dir).read(SIH_LANDING)

    def files(self, selection: Selection | None = None) -> DataFrame:
        predicate = selection.condition() if selection else F.lit(True)
        if self.is_folder_of_files:
            return _read_file_footers(
                _list_landing_files(self.spark, self.rows_path).where(predicate)
            )
        return Store(self.spark, self.data_dir).read(SIH_FILES).where(predicate)

    @property
    def is_folder_of_files(self) -> bool:
        return Location(self.spark, f"{self.data_dir}/{LANDING_FOLDER}").exists()

    @property
    def rows_path(self) -> str:
        if self.is_folder_of_files:
            return f"{self.data_dir}/{LANDING_FOLDER}"
        return Store(self.spark, self.data_dir).path(SIH_LANDING)


def scan_admissions(
    spark: SparkSession, data_dir: str, *, selection: Selection = Selection()
) -> DataFrame:
    """Read the partition columns and admission fields of the selected monthly files.

    Fields are matched by name, case-insensitively, and missing fields are null. Files outside the
    selection are not opened, and selected files that don't exist are skipped.
    """
    df = Delivery(spark, data_dir).rows()
    return df.where(selection.condition()).select(*FILE_COLUMNS, *ADMISSION_FIELDS)


def _read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SIH_LANDING.schema).parquet(root)


def _list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the `uri`, name and partition values of each file.

    Uses Spark's file listing because a scan skips zero-byte files.
    """
    uris = [(uri,) for uri in _read_landing_folder(spark, root).inputFiles()]
    partition_columns = {
        name: F.regexp_extract("uri", f".*/{name}=([^/]*)/", 1).try_cast(dtype)
        for name, dtype in FILE_COLUMNS.items()
    }
    files_df = create_small_df(spark, uris, StructType().add("uri", "string"))
    return files_df.withColumns(
        {"file_name": F.substring_index("uri", "/", -1), **partition_columns}
    )


def _read_file_footers(files_df: DataFrame) -> DataFrame:
    """Read each Parquet footer on the executors to get field names and detect corrupt files."""
    columns = list(SIH_FILES.columns)

    def read_footer(uri: str) -> dict:
        # A file that can't be opened is inaccessible rather than corrupt, so it fails the job.
        fs, path = FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe="%/:@")
        )
        with fs.open_input_file(path) as file:
            try:
                names = [name.upper() for name in pq.read_schema(file).names]
            except (pa.ArrowInvalid, OSError):
                names = None
            return {
                "field_names": names,
                "damaged": names is None,
                "n_bytes": file.size(),
            }

    def add_footer_metadata(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = [
                file | read_footer(file["uri"]) for file in batch.to_dict("records")
            ]
            yield pd.DataFrame(records, columns=columns)

    return files_df.mapInPandas(add_footer_metadata, SIH_FILES.schema)
