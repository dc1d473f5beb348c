from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from burdenmart.sources.store import UnmanagedTableError, UnusableTableError, is_one_of
from burdenmart.sources.tables import INT, MONEY, TEXT, Table
from tests.builders import make_df
from tests.comparing import data_files, sorted_rows
from tests.stopping import simulate_interrupted_overwrite, stopped_before

PARTITIONED_TABLE = Table(
    "by_month", {"month": INT, "code": TEXT}, partition_by=("month",)
)
UNPARTITIONED_TABLE = Table("flat", PARTITIONED_TABLE.columns)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "month int, code string", values)


def test_append_duplicates_rows_and_replace_partitions_overwrites_them(store, rows):
    store.append(PARTITIONED_TABLE, rows((1, "01"), (2, "02")))
    store.append(PARTITIONED_TABLE, rows((1, "01")))
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == [
        (1, "01"),
        (1, "01"),
        (2, "02"),
    ]
    store.replace_partitions(PARTITIONED_TABLE, rows((1, "01")))
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == [(1, "01"), (2, "02")]


def test_replace_drops_all_old_partitions_even_in_dynamic_overwrite_mode(
    store, rows, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store.replace(PARTITIONED_TABLE, rows((1, "old")))
    store.replace(PARTITIONED_TABLE, rows((2, "new")))
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == [(2, "new")]


def test_decimal_overflow_fails_write_and_subsequent_reads(spark, store):
    costs_table = Table("costs", {"cost": MONEY})
    store.replace(
        costs_table, make_df(spark, "cost decimal(24,4)", [(Decimal("0.125"),)])
    )
    assert sorted_rows(store.read(costs_table)) == [(Decimal("0.13"),)]
    overflow_df = spark.range(1).select((F.col("id") + 10**13).alias("cost"))
    with pytest.raises(Exception, match="does not fit"):
        store.replace(costs_table, overflow_df)
    with pytest.raises(UnusableTableError):
        store.read(costs_table)


def test_update_can_read_target_table_and_empty_a_partition(store, rows):
    store.replace(
        PARTITIONED_TABLE, rows((1, "keep"), (1, "drop"), (None, "drop"), (2, "drop"))
    )
    affected_partitions = [(1,), (None,)]
    filtered_df = (
        store.read(PARTITIONED_TABLE)
        .where(is_one_of(["month"], affected_partitions))
        .where("code = 'keep'")
    )
    store.update(PARTITIONED_TABLE, filtered_df, affected_partitions)
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == [(1, "keep"), (2, "drop")]


def test_full_table_update_can_read_target_table(store, rows):
    store.replace(UNPARTITIONED_TABLE, rows((1, "a")))
    store.update(
        UNPARTITIONED_TABLE,
        store.read(UNPARTITIONED_TABLE).withColumn("code", F.upper("code")),
    )
    assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(1, "A")]


def test_update_interrupted_after_deleting_old_rows_is_recovered(store, rows):
    store.replace(PARTITIONED_TABLE, rows((1, "a"), (2, "b")))
    updated_df = (
        store.read(PARTITIONED_TABLE)
        .where("month = 1")
        .withColumn("code", F.upper("code"))
    )
    with stopped_before("_swap_in", PARTITIONED_TABLE):
        store.update(PARTITIONED_TABLE, updated_df, [(1,)])
    simulate_interrupted_overwrite(store, PARTITIONED_TABLE, "month=1")
    with pytest.raises(UnusableTableError):
        store.read(PARTITIONED_TABLE)
    assert store.open_for_update(PARTITIONED_TABLE)
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == [(1, "A"), (2, "b")]


@pytest.mark.parametrize("write", ["append", "replace", "replace_partitions", "update"])
def test_unmanaged_table_is_read_only(store, rows, write):
    rows((1, "a")).write.parquet(store.path(PARTITIONED_TABLE))
    with pytest.raises(UnmanagedTableError):
        getattr(store, write)(PARTITIONED_TABLE, rows((1, "b")))
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == [(1, "a")]


def test_append_to_invalidated_table_raises(store, rows):
    store.replace(PARTITIONED_TABLE, rows((1, "a")))
    store.invalidate(PARTITIONED_TABLE, "out of date")
    with pytest.raises(UnusableTableError, match="out of date"):
        store.append(PARTITIONED_TABLE, rows((2, "b")))


def test_strings_are_cast_to_schema_types_with_blanks_as_null(spark, store):
    store.replace(
        UNPARTITIONED_TABLE,
        make_df(spark, "code string, month string", [("a", " 7"), ("b", " ")]),
    )
    assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(7, "a"), (None, "b")]


def test_is_one_of_matches_full_tuples_and_is_null_safe(spark):
    pairs = [(year, month) for year in (2011, 2012, None) for month in (1, 2, None)]
    target_pairs = [(2011, 1), (2012, 2), (2012, None), (None, None)]
    df = make_df(spark, "year int, month int", pairs)
    assert sorted_rows(df.where(is_one_of(df.columns, target_pairs))) == target_pairs
    assert df.where(~is_one_of(df.columns, target_pairs)).count() == len(pairs) - len(
        target_pairs
    )


def test_update_cleans_up_temporary_table(store, rows):
    store.replace(PARTITIONED_TABLE, rows((1, "a")))
    store.update(PARTITIONED_TABLE, rows((1, "b")), [(1,)])
    assert list(data_files(store.root)) == [".", "by_month.parquet/month=1"]


def test_rewrite_count_increments_only_when_existing_rows_are_replaced(store, rows):
    store.replace(PARTITIONED_TABLE, rows((1, "a"), (None, "b")))
    store.append(PARTITIONED_TABLE, rows((1, "c")))
    store.replace_partitions(PARTITIONED_TABLE, rows((2, "d")), [(2,)])
    assert store.rewrites(PARTITIONED_TABLE) == 0
    store.replace_partitions(PARTITIONED_TABLE, rows((2, "e")), [(2,), (None,)])
    assert store.rewrites(PARTITIONED_TABLE) == 1
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == [(1, "a"), (1, "c"), (2, "e")]
