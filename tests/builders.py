"""Test data builders. All admissions, places and numbers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burdenmart.session import create_small_df
from burdenmart.sources import tables

Row = Mapping[str, object]

LOADED_AT = datetime(2015, 6, 1, 12, 0)
RELOADED_AT = datetime(2019, 6, 1, 12, 0)

_EXTERNAL_RAW_SIH = tables.Table(
    "raw_sih", {**tables.ADMISSION_COLUMNS, "data_carga": tables.TIMESTAMP_NTZ}
)
INPUT_TABLES = {
    table.name: table
    for table in (
        _EXTERNAL_RAW_SIH,
        tables.RAW_IBGE,
        tables.SIH_LANDING,
        tables.SIH_FILES,
        tables.IBGE_PAYLOADS,
        tables.FRACTION_RULES,
    )
}


def number(serial: int, issue_year: int = 11) -> str:
    return f"32{issue_year:02}{serial:09}"


def make_admission(**overrides: object) -> dict:
    """Build a valid staged lung cancer admission for January 2011."""
    return {
        "n_aih": number(1),
        "uf_zi": "320000",
        "ano_cmpt": "2011",
        "mes_cmpt": "01",
        "munic_res": "320001",
        "munic_mov": "320001",
        "sexo": "1",
        "nasc": "19500615",
        "idade": "60",
        "cod_idade": "4",
        "raca_cor": "01",
        "dias_perm": "5",
        "morte": "0",
        "diag_princ": "C340",
        "diag_secun": "0000",
        "val_tot": "100.00",
        "cnes": "0000001",
        "dt_inter": "20110105",
        "data_carga": LOADED_AT,
    } | overrides


def make_landed_admission(
    month: int = 1, year: int = 2011, uf: str = "ES", **overrides: object
) -> dict:
    """Build a landed admission whose reporting month matches its source file."""
    file_columns = {
        "file_group": "RD",
        "file_uf": uf,
        "file_year": year,
        "file_month": month,
    }
    return (
        make_admission(ano_cmpt=str(year), mes_cmpt=f"{month:02}")
        | file_columns
        | overrides
    )


def make_file_entry(
    month: int = 1, year: int = 2011, uf: str = "ES", **overrides: object
) -> dict:
    """Build a delivery manifest entry for a valid file."""
    return {
        "file_name": f"RD_{uf}_{year}_{month:02}",
        "file_group": "RD",
        "file_uf": uf,
        "file_year": year,
        "file_month": month,
        "field_names": [name.upper() for name in tables.ADMISSION_FIELDS],
        "damaged": False,
    } | overrides


def make_estimate(
    d1c: str | None = "3200019",
    d1n: str | None = "Alvora - ES",
    d2c: str | None = "2011",
    v: str | None = "12000",
) -> dict:
    return {"d1c": d1c, "d1n": d1n, "d2c": d2c, "v": v, "data_carga": LOADED_AT}


def make_response_body(*estimates: Row) -> str:
    """Build a population API response body: a header record followed by the estimates."""
    fields = tables.POPULATION_FIELDS
    records = (
        {name.upper(): row[name] for name in fields if name in row} for row in estimates
    )
    return json.dumps([{"D1C": "code", "V": "value"}, *records])


def make_payloads(*fetches: Sequence[str | None]) -> list[dict]:
    """Build HTTP 200 payloads. Each argument holds the bodies of one fetch, numbered from 1."""
    return [
        {
            "payload_id": 1000 * fetch_id + index,
            "fetch_id": fetch_id,
            "http_status": 200,
            "body": body,
        }
        for fetch_id, bodies in enumerate(fetches, start=1)
        for index, body in enumerate(bodies)
    ]


def write_file(path: Path, table: str, rows: Sequence[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(INPUT_TABLES[table].schema)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **rows_by_table: Sequence[Row]) -> str:
    for table, rows in rows_by_table.items():
        write_file(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def write_landed_file(
    data_dir: Path, rows: Sequence[Row], without: Sequence[str] = ()
) -> Path:
    """Write a monthly landing file with uppercase columns and partition values only in its path."""
    partition_dirs = (f"{name}={rows[0][name]}" for name in tables.FILE_COLUMNS)
    path = data_dir.joinpath("landing", *partition_dirs, "bills.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    fields = [name for name in reversed(tables.ADMISSION_FIELDS) if name not in without]
    columns = {
        name.upper(): pa.array([row[name] for row in rows], pa.string())
        for name in fields
    }
    pq.write_table(pa.table(columns), path)
    return path


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[str], Column],
    values: Iterable,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return [result for (result,) in df.select(function("value")).collect()]
