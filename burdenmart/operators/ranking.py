"""Distributed ranking and quantile operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.session import materialize

# Bloom filter size in 64-bit words, small enough to fit within the default broadcast limit.
_FILTER_WORDS = 500_000


def add_dense_rank(
    df: DataFrame, name: str, order: Sequence[Column], start: int = 1
) -> DataFrame:
    """Add a global bigint dense rank: ties share a rank and no rank is skipped.

    Rows are range-partitioned and ranked within each partition. Only each partition's maximum rank
    is collected, to offset later partitions. The ranked rows are materialized first, because Spark
    samples to choose the range bounds and would choose different ones on re-evaluation.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    local_rank = F.dense_rank().over(Window.partitionBy("_range").orderBy(*order))
    ranked = materialize(partitioned.withColumn(name, local_rank.cast("bigint")))
    max_ranks = dict(ranked.groupBy("_range").agg(F.max(name)).collect())
    rank_counts = (
        max_ranks.get(index, 0) for index in range(max(max_ranks, default=0))
    )
    offsets = F.lit(list(accumulate(rank_counts, initial=start - 1)))
    return ranked.withColumn(name, F.col(name) + F.get(offsets, "_range")).drop(
        "_range"
    )


def add_surrogate_key(
    df: DataFrame, name: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Prepend a sequential surrogate key, ordered by `order_by` with nulls last.

    Rows must be unique on `order_by`. Keys are deterministic regardless of input partitioning or
    row order.
    """
    order = [F.asc_nulls_last(column) for column in order_by]
    return add_dense_rank(df, name, order, start).select(name, *df.columns)


def compute_value_ranks(
    df: DataFrame, by: Sequence[str], value: str, bucket_width: int
) -> DataFrame:
    """Compute the position of each distinct value within its group, in ascending order.

    Returns one row per group and value, with `n_equal` (rows with that value), `n_below` (rows with
    a smaller one) and `n_group` (group size). Keys and values must be non-null. Ties are counted
    before any shuffle, and running totals are computed within buckets of `bucket_width` and then
    across bucket sizes, so a large group is spread over as many tasks as it has buckets.
    """
    counts = materialize(
        _value_counts(_with_bucket(df, value, bucket_width), by, value)
    )
    buckets = _bucket_offsets(counts, by, size=F.sum("n_equal"))
    return counts.join(buckets, [*by, "_bucket"]).select(
        *by, value, "n_equal", _count_rows_below(by, value).alias("n_below"), "n_group"
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Mapping[str, Fraction],
    bucket_width: int,
) -> DataFrame:
    """Return each group's size `n_group` and its exact quantile for each named probability.

    The quantile for probability p is the value at rank ceil(p * n_group). Keys and values must be
    non-null. The first pass counts the rows in each bucket of `bucket_width` to locate the target
    ranks. The second pass processes only the buckets containing them, so `df` is scanned twice but
    neither sorted nor shuffled.
    """
    bucketed = _with_bucket(df, value, bucket_width)
    ranks = {
        name: F.ceil(F.col("n_group") * prob.numerator / prob.denominator)
        for name, prob in probs.items()
    }
    contains_rank = (
        rank.between(F.col("_start") + 1, F.col("_end")) for rank in ranks.values()
    )
    buckets = _bucket_offsets(bucketed, by, size=F.count("*")).where(
        reduce(or_, contains_rank)
    )
    candidates = join_lookup(bucketed, Lookup.of(buckets), [*by, "_bucket"])
    quantile_aggs = (
        F.max(F.when(F.col("n_below") < rank, F.col(value))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        _value_counts(candidates, [*by, "n_group", "_start"], value)
        .withColumn("n_below", _count_rows_below(by, value))
        .groupBy(*by, "n_group")
        .agg(*quantile_aggs)
    )


def with_previous_year(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>` with the group's value in `nu_ano` - 1, or null if there is none.

    `df` must have one row per group and year. Each row is exploded into its own year and the next,
    which avoids both a self-join and a window, and so also works when `by` is empty.
    """
    values = [column for column in df.columns if column not in (*by, "nu_ano")]
    exploded = df.withColumn("_ahead", F.explode(F.lit([0, 1])))
    is_current = F.col("_ahead") == 0
    return (
        exploded.groupBy(*by, (F.col("nu_ano") + F.col("_ahead")).alias("nu_ano"))
        .agg(
            F.bool_or(is_current).alias("_occurs"),
            *(F.max(F.when(is_current, F.col(name))).alias(name) for name in values),
            *(
                F.max(F.when(~is_current, F.col(name))).alias(f"previous_{name}")
                for name in columns
            ),
        )
        .where("_occurs")
        .drop("_occurs")
    )


def best_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order` values.

    Ties are broken by the non-key columns, and nulls sort lowest. This is an aggregation, so each
    task shuffles only one candidate per key, even for hot keys.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    best = F.max(F.struct(F.struct(*order).alias("_order"), *non_key_columns))
    return (
        df.groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, "_best.*")
        .select(*df.columns)
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is definitely unique and rows that may be duplicates.

    Only key hashes are shuffled. Each repeated hash sets a bit in a single-hash Bloom filter of
    bounded size, and a row is a candidate if its bit is set. The candidates include every
    duplicate, along with some false positives.
    """
    key_hash = F.col("_code")
    bit_position = {
        "_word": F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS)),
        "_bit": F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64))
        ),
    }
    hashed = df.withColumn("_code", F.xxhash64(*keys))
    repeated = (
        hashed.groupBy(key_hash)
        .count()
        .where(F.col("count") > 1)
        .withColumns(bit_position)
    )
    bloom_filter = Lookup.of(
        repeated.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    )
    joined = join_lookup(
        hashed.withColumns(bit_position), bloom_filter, ["_word"], "left"
    )
    is_unique = F.zeroifnull("_bits").bitwiseAND(F.col("_bit")) == 0
    return joined.where(is_unique).select(*df.columns), joined.where(~is_unique).select(
        *df.columns
    )


def _with_bucket(df: DataFrame, value: str, width: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(value).cast("double") / width))


def _value_counts(bucketed: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return bucketed.groupBy(*by, "_bucket", value).agg(F.count("*").alias("n_equal"))


def _bucket_offsets(bucketed: DataFrame, by: Sequence[str], size: Column) -> DataFrame:
    """Compute each bucket's start and end row offsets within its group, and the group size."""
    window = Window.partitionBy(*by)
    end = F.sum("_size").over(window.orderBy("_bucket"))
    return (
        bucketed.groupBy(*by, "_bucket")
        .agg(size.alias("_size"))
        .withColumns(
            {
                "_start": end - F.col("_size"),
                "_end": end,
                "n_group": F.sum("_size").over(window),
            }
        )
    )


def _count_rows_below(by: Sequence[str], value: str) -> Column:
    running_count = F.sum("n_equal").over(
        Window.partitionBy(*by, "_bucket").orderBy(value)
    )
    return F.col("_start") + running_count - F.col("n_equal")
