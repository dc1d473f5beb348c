"""Distributed reads and writes against a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.session import is_local_mode, create_small_df
from burdenmart.sources.tables import TEXT, Table

SETTINGS_PREFIX = "spark.burdenmart.jdbc."
BATCH_ROWS = 50_000

_IN_PROCESS_URL = "jdbc:derby:memory:burdenmart;create=true"


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL, options such as user and password, and a target schema.

    `connections` limits how many tasks connect to the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "dw"
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Build a Database from the `spark.burdenmart.jdbc.<option>` settings.

        Without a URL, local mode falls back to the in-memory Derby database bundled with Spark. It
        opens no port and is not visible to other processes, so it is only suitable for trial runs.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options and not is_local_mode(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(
            url=options.pop("url", _IN_PROCESS_URL),
            schema=options.pop("schema", cls.schema),
            connections=int(options.pop("connections", cls.connections)),
            options=options,
        )

    @contextmanager
    def emptied_if_trial(self, spark: SparkSession) -> Iterator[Database]:
        """Yield this database or, if it is the in-memory default, a new one dropped on exit."""
        if self.url != _IN_PROCESS_URL:
            yield self
            return
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        try:
            yield replace(self, url=f"{url};create=true")
        finally:
            # Derby signals a successful drop by raising an exception.
            with suppress(Py4JJavaError):
                replace(self, url=f"{url};drop=true")._connect(spark)

    def name_of(self, table: Table) -> str:
        return f"{self.schema}.{table.name}"

    def write_typed(
        self, table: Table, df: DataFrame, batch_size: int = BATCH_ROWS
    ) -> None:
        """Overwrite a table using its declared types. Strings use the database's own text type."""
        self._write(table, df, "overwrite", batch_size)

    def create_if_absent(self, spark: SparkSession, table: Table) -> None:
        self._write(
            table, create_small_df(spark, [], table.schema), "ignore", BATCH_ROWS
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes a statement and returns the affected row count.

        The statements are committed atomically on exit, or rolled back on error.
        """
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeLargeUpdate
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def inbox(self, table: Table, df: DataFrame) -> Iterator[Table]:
        """Load `df` into a temporary staging table like `table`, indexed on its partition columns.

        Tasks commit independently, so rows that must appear atomically are moved from the staging
        table in a `transaction`. They never pass through the driver.
        """
        spark = df.sparkSession
        staging_table = replace(table, name=f"{table.name}_{uuid.uuid4().hex[:12]}")
        self.create_if_absent(spark, staging_table)
        try:
            self._write(staging_table, df, "append", BATCH_ROWS)
            if table.partition_by:
                index_spec = f"{self.name_of(staging_table)} ({quote_columns(table.partition_by)})"
                with self.transaction(spark) as execute:
                    execute(f"CREATE INDEX {staging_table.name}_parts ON {index_spec}")
            yield staging_table
        finally:
            with self.transaction(spark) as execute:
                execute(f"DROP TABLE {self.name_of(staging_table)}")

    def parts(self, spark: SparkSession, table: Table) -> list[str]:
        """Return a SQL predicate for each distinct partition in the table."""
        query = f"(SELECT DISTINCT {quote_columns(table.partition_by)} FROM {self.name_of(table)}) parts"
        partitions = spark.read.jdbc(
            self.url, query, properties=dict(self.options)
        ).collect()
        return [partition_condition(table, partition) for partition in partitions]

    def read(self, spark: SparkSession, table: Table, max_key: int) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first column over about 1..max_key.

        Rows outside that range are still read, by the first and last tasks.
        """
        reader = spark.read.format("jdbc").options(**self._options(table))
        first_column = next(iter(table.columns))
        reader = reader.options(
            partitionColumn=first_column, lowerBound=0, upperBound=max_key + 1
        )
        return table.conform(reader.load())

    def read_parts(
        self, spark: SparkSession, table: Table, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table with one JDBC partition per predicate, filling missing columns with null."""
        name = self.name_of(table)
        options = dict(self.options)
        df = spark.read.jdbc(
            self.url, name, predicates=list(predicates) or None, properties=options
        )
        existing_columns = {column.lower() for column in df.columns}
        missing_columns = {
            column: F.lit(None).cast(dtype)
            for column, dtype in table.columns.items()
            if column.lower() not in existing_columns
        }
        return table.conform(df.coalesce(self.connections).withColumns(missing_columns))

    def _write(self, table: Table, df: DataFrame, mode: str, batch_size: int) -> None:
        column_types = ", ".join(
            f"{name} {dtype.simpleString()}"
            for name, dtype in table.columns.items()
            if dtype != TEXT
        )
        writer = table.conform(df).write.format("jdbc").options(**self._options(table))
        writer.options(batchsize=batch_size, createTableColumnTypes=column_types).save(
            mode=mode
        )

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return getattr(spark._jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )

    def _options(self, table: Table) -> dict[str, str]:
        return {
            **self.options,
            "url": self.url,
            "dbtable": self.name_of(table),
            "numPartitions": str(self.connections),
        }


def quote_columns(columns: Sequence[str]) -> str:
    """Format column names as a comma-separated list of quoted ANSI SQL identifiers."""
    return ", ".join(f'"{column}"' for column in columns)


def partition_condition(table: Table, partition: Sequence[int | None]) -> str:
    """Build the ANSI SQL predicate that selects one partition."""
    return " AND ".join(
        f'"{column}" IS NULL' if value is None else f'"{column}" = {value:d}'
        for column, value in zip(table.partition_by, partition, strict=True)
    )
