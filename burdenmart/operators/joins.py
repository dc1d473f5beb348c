"""Join helpers that handle data skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from burdenmart.session import materialize

BROADCAST_LIMIT_CONFIG_KEY = "spark.burdenmart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
HOT_KEY_FRACTION = 0.01

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 12
_LOOKUP_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with few rows per key, and its estimated in-memory size."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of_stored(cls, table: DataFrame) -> Lookup:
        """Build a lookup from a table that is cheap to re-read, scanning it to estimate size."""
        return cls(table, table.agg(_estimate_size_bytes(table)).first()[0])

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        """Materialize a table as a lookup, estimating its size during the write."""
        metrics = Observation()
        stored = materialize(
            table.observe(metrics, _estimate_size_bytes(table).alias("size"))
        )
        return cls(stored, metrics.get["size"])

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def fits_in_memory(self) -> bool:
        conf = self.table.sparkSession.conf
        limit = int(conf.get(BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_LIMIT)))
        return self.size_bytes <= limit

    def select(self, *columns: str) -> Lookup:
        """Select columns, keeping the size estimate as an upper bound."""
        return replace(self, table=self.table.select(*columns))

    def where(self, condition: Column) -> Lookup:
        """Filter rows, keeping the size estimate as an upper bound."""
        return replace(self, table=self.table.where(condition))

    def rename(self, names: Mapping[str, str]) -> Lookup:
        """Rename columns simultaneously using an {old name: new name} mapping."""
        renamed = (names.get(column, column) for column in self.table.columns)
        return replace(self, table=self.table.toDF(*renamed))


def _estimate_size_bytes(table: DataFrame) -> Column:
    fields = table.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError("the size of a table with nested columns can't be measured")
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(fields))
    for field in fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table, avoiding skew from hot keys.

    A lookup within the broadcast limit is broadcast, so `rows` is not shuffled.
    A larger lookup uses a shuffle join with the hot keys of `rows` salted.
    """
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"a lookup join is one of {_LOOKUP_JOINS}, not {how!r}")
    if lookup.fits_in_memory:
        table, keys = F.broadcast(lookup.table), list(on)
    else:
        (rows, table), keys = _salt_hot_keys(rows, lookup.table, on), [*on, "_salt"]
    joined = (
        join_null_safe(rows, table, keys, how)
        if null_safe
        else rows.join(table, keys, how)
    )
    return joined.drop("_salt")


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `rows` and replicate their matches in `table` for every salt value.

    At most 1 / HOT_KEY_FRACTION keys are hot. The salt comes from the input partition ID, which
    spreads even identical rows and is stable across task retries.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in on))
    hot_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    return rows.withColumn("_salt", row_salt), table.withColumn(
        "_salt", F.explode(all_salts)
    )
