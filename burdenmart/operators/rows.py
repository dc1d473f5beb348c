"""Projections, filters and aggregations shared by the staging and warehouse jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import zip_longest
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.functions.codes import has_prefix
from burdenmart.functions.parsing import as_column
from burdenmart.session import materialize


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df`, matched case-insensitively."""
    present = {column.lower() for column in df.columns}
    return [name for name in names if name.lower() in present]


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the listed columns that exist, using the order and casing of `names`."""
    return project_as(df, {name: name for name in existing_columns(df, names)})


def project_as(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and alias columns from an {output name: expression or column name} mapping."""
    return df.select(
        *(as_column(source).alias(name) for name, source in mapping.items())
    )


def filter_any_prefix(
    df: DataFrame, required: str, optional: Sequence[str], prefixes: Sequence[str]
) -> DataFrame:
    """Keep rows where the required column, or an optional one that exists, has a listed prefix."""
    columns = [required, *existing_columns(df, optional)]
    return df.where(reduce(or_, (has_prefix(column, prefixes) for column in columns)))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Empty strings are valid keys."""
    for key in keys:
        df = df.where(F.isnotnull(key))
    return df


def filter_min_age(df: DataFrame, min_age: int) -> DataFrame:
    """Keep rows whose `nu_idade` is at least `min_age`."""
    return df.where(F.col("nu_idade") >= min_age)


def filter_years(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Keep rows whose `nu_ano` is between `first_year` and `last_year`, inclusive."""
    # Unlike a pair of comparisons, isin evaluates the year parsing expression only once per row.
    return df.where(F.col("nu_ano").isin(*range(first_year, last_year + 1)))


def drop_sentinels(df: DataFrame, column: str, sentinels: Sequence[str]) -> DataFrame:
    """Drop rows where the column is null or holds a sentinel value for 'unknown'."""
    return df.where(F.isnotnull(column) & ~F.col(column).isin(*sentinels))


def add_load_timestamp(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the load timestamp `data_carga`, set to `at` or to the local time at write."""
    timestamp = (
        F.localtimestamp()
        if at is None
        else F.lit(at.isoformat()).cast("timestamp_ntz")
    )
    return df.withColumn("data_carga", timestamp)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def distinct_members(
    df: DataFrame, attributes: Mapping[str, Column | str]
) -> DataFrame:
    """Return the distinct attribute combinations, treating nulls as equal."""
    return project_as(df, attributes).distinct()


def aggregate_to_grain(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in measures.items()))


def count_values_in_one_pass(
    df: DataFrame, groups: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Compute value counts (`n_rows`) for each group of string columns in a single scan.

    The groups are unpivoted into shared columns, which gives shorter keys than grouping sets.
    """
    fields = [f"_{index}" for index in range(max(map(len, groups)))]

    def to_struct(index: int, group: Sequence[str]) -> Column:
        values = zip_longest(fields, map(F.col, group), fillvalue=F.lit(""))
        return F.struct(
            F.lit(index).alias("_group"), *(col.alias(name) for name, col in values)
        )

    unpivoted = df.select(
        F.inline(F.array(*(to_struct(*item) for item in enumerate(groups))))
    )
    counts = materialize(
        aggregate_to_grain(unpivoted, unpivoted.columns, {"n_rows": F.count("*")})
    )
    return [
        project_as(
            counts.where(F.col("_group") == index),
            dict(zip(group, fields), n_rows="n_rows"),
        )
        for index, group in enumerate(groups)
    ]


def count_rows_by_predicate(
    df: DataFrame, by: Sequence[str], **predicates: Column
) -> DataFrame:
    """Count each group's total rows (`rows_read`) and the rows matching each named predicate."""
    match_counts = {
        name: F.count_if(predicate) for name, predicate in predicates.items()
    }
    return aggregate_to_grain(df, by, {"rows_read": F.count("*"), **match_counts})


def sort_periods(df: DataFrame) -> DataFrame:
    """Order rows chronologically by their numeric year and month."""
    return df.orderBy("nu_ano", "nu_mes")
