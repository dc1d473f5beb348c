"""Sums and ratios that follow the warehouse's conventions.

Sums ignore nulls and return null if there are no non-null values. Monetary amounts stay decimal
until they are divided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenmart.functions.parsing import as_column, parse_integer

RATE_BASE = 100_000


def count_records(admission_number: Column | str) -> Column:
    """Count records with a non-null admission number, including duplicates."""
    return F.count(admission_number)


def sum_integer_strings(text: Column | str) -> Column:
    """Sum integers stored as strings, ignoring unparseable values."""
    return F.sum(parse_integer(text))


def sum_where(value: Column | str, condition: Column) -> Column:
    """Sum `value` over rows matching `condition`; return 0 if no row in the group matches."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, with two decimal places."""
    return F.sum(amount).cast("decimal(20,2)")


def weighted_sum(amount: Column | str, weight: Column | str) -> Column:
    """Return the exact, unrounded weighted sum for weights with two decimal places."""
    return F.sum(as_column(amount) * as_column(weight)).cast("decimal(24,4)")


def ratio(numerator: Column | str, denom: Column | str, per: int = 1) -> Column:
    """Return `per * numerator / denom` as a double; null if an operand is null or `denom` is 0.

    Uses a single division, so equivalent integer fractions produce identical doubles.
    """
    return F.try_divide(
        as_column(numerator).cast("double") * per, as_column(denom).cast("double")
    )


def percent_change(value: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from `previous` to `value`."""
    return ratio(as_column(value) - as_column(previous), previous, per=100)
