"""Helpers for comparing job output with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from burdenmart.specs import spec_sql

TABLES = (
    "raw_sih",
    "raw_ibge",
    "sih_landing",
    "sih_files",
    "ibge_payloads",
    "fraction_rules",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a 1e-9 tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (a, b) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert a == b or _are_close(
                a, b
            ), f"{name} != {b}: {actual.slice(index, 1).to_pylist()}"


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _are_close(a: object, b: object) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return both_floats and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def data_files(path: str) -> dict[str, set[str]]:
    """Return a table's file names by partition directory. The names change on a rewrite."""
    files_by_partition = {}
    for file in Path(path).rglob("*.parquet"):
        files_by_partition.setdefault(str(file.parent.relative_to(path)), set()).add(
            file.name
        )
    return files_by_partition


def rewritten_partitions(snapshot: dict[str, set[str]], path: str) -> set[str]:
    """Return the partition directories whose files differ from an earlier `data_files` snapshot."""
    return {
        partition
        for partition, files in data_files(path).items()
        if files != snapshot.get(partition)
    }


@contextmanager
def unreadable(*folders: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in `folders` so that any job reading them fails."""
    backups = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder).glob("*.parquet")
    }
    assert backups
    try:
        for file, content in backups.items():
            file.write_bytes(b"?" * len(content))
        yield
    finally:
        for file, content in backups.items():
            file.write_bytes(content)


def query_spec_as_pandas(
    data_dir: str, spec_name: str, where: str = "true"
) -> pd.DataFrame:
    """Run a named SQL spec and return the rows matching `where` for assertions in pandas."""
    return run_sql(
        data_dir, f"SELECT * FROM ({spec_sql(spec_name)}) WHERE {where}"
    ).to_pandas()
