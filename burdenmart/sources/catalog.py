"""Spark catalog registration that exposes stored tables to SQL queries and BI tools."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from burdenmart.files import Location
from burdenmart.session import scratch_path, temporary_settings
from burdenmart.sources.store import Store
from burdenmart.sources.tables import Table

_OWNER_COMMENT = "registered by burdenmart"
_ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def register_tables(store: Store, schema: str, tables: Iterable[Table]) -> None:
    """Register each table as the external table `<schema>.<name>` over its stored files.

    A table previously registered by this function is repointed to the new files. Any other table
    with that name is left unchanged and the call fails. No data is copied or deleted. Spark deletes
    a schema's directory when the schema is dropped, so the schema gets its own empty location.
    """
    spark = store.spark
    root = Location(spark, scratch_path(spark)).absolute()
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {{root}}", root=root)
    for table in tables:
        store.require_usable(table)
        name = f"`{schema}`.`{table.name}`"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).description != _OWNER_COMMENT:
                raise ValueError(
                    f"{name} already exists and was not registered by this library"
                )
            spark.sql(f"DROP TABLE {name}")
        path = Location(spark, store.path(table)).absolute()
        spark.catalog.createTable(name, path, "parquet", table.schema, _OWNER_COMMENT)


def run_ansi_query(spark: SparkSession, sql: str) -> DataFrame:
    """Parse a query as ANSI SQL, where double-quoted "N_AIH" is an identifier, not a string.

    Spark executes commands eagerly. Only a query parses inside parentheses, so wrapping the text
    rejects DDL, DML and other commands before they can run.
    """
    query = sql.strip().removesuffix(";")
    try:
        with temporary_settings(spark, _ANSI_SQL_SETTINGS):
            return spark.sql(f"({query}\n)")
    except ParseException as error:
        raise ValueError("the SQL text must be one well-formed query") from error
