from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from burdenmart.operators.joins import (
    BROADCAST_LIMIT_CONFIG_KEY,
    Lookup,
    join_lookup,
    join_null_safe,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows, sorted_rows
from tests.plan_checks import explain_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have null keys."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 500)
    return spark.range(12_000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def labels(spark):
    rows = [(7, "again"), (None, "none"), *((key, f"k{key}") for key in range(400))]
    return Lookup.of(make_df(spark, "key int, label string", rows))


def test_lookup_size_measures_strings_in_bytes(spark):
    short, long = (
        Lookup.of_stored(make_df(spark, "s string", [(s,)])) for s in ("", "é" * 500)
    )
    assert long.size_bytes - short.size_bytes == 1000


def test_lookup_is_broadcast_only_within_size_limit(skewed, labels, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_LIMIT_CONFIG_KEY, str(labels.size_bytes))
    assert "Broadcast" in explain_plan(join_lookup(skewed, labels, ["key"]))
    setting(BROADCAST_LIMIT_CONFIG_KEY, str(labels.size_bytes - 1))
    assert "Broadcast" not in explain_plan(join_lookup(skewed, labels, ["key"]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, labels, how):
    unsalted_df = skewed.join(labels.table, "key", how)
    assert_same_rows(join_lookup(skewed, labels, ["key"], how), unsalted_df)
    assert_same_rows(
        join_lookup(skewed, labels, ["key"], how, null_safe=True),
        join_null_safe(skewed, labels.table, ["key"], how),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_hot_key_across_partitions(skewed, labels):
    joined_df = join_lookup(skewed, labels, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 7}) > 1


def test_join_lookup_rejects_full_outer_join(skewed, labels):
    with pytest.raises(ValueError, match="full"):
        join_lookup(skewed, labels, ["key"], "full")


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3), ("x", 4)])
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert sorted_rows(joined_df) == [("", 2, None), ("x", None, 4), (None, 1, 3)]
