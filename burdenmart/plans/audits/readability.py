"""Report the values that the warehouse jobs cannot parse, so that none is skipped silently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import sum_where
from burdenmart.functions.parsing import is_blank, parse_integer
from burdenmart.operators.rows import drop_sentinels, union_batches
from burdenmart.plans.records import NUMERIC_FIELDS

logger = logging.getLogger(__name__)

# Placeholder values that the population service returns for a missing estimate.
MISSING_ESTIMATE_SENTINELS = ("...",)


class NonNumericValueError(ValueError):
    """A numeric field holds text that is neither a number nor blank."""


def check_admission_numbers(
    tallies: Iterable[DataFrame], fail_on_junk: bool = False
) -> None:
    """Log blank and non-numeric row counts per numeric field in the pre-aggregated `tallies`."""
    _report_parse_failures(tallies, dict(NUMERIC_FIELDS.values()), fail_on_junk)


def check_population_values(
    census: DataFrame,
    fail_on_junk: bool = False,
    sentinels: Sequence[str] = MISSING_ESTIMATE_SENTINELS,
) -> None:
    """Log counts of unparseable years and population values, ignoring rows with sentinel values."""
    estimates = drop_sentinels(census, "v", sentinels).withColumn("n_rows", F.lit(1))
    _report_parse_failures(
        [estimates], {"d2c": parse_integer, "v": parse_integer}, fail_on_junk
    )


def _report_parse_failures(
    tallies: Iterable[DataFrame],
    parsers: Mapping[str, Callable[[str], Column]],
    fail_on_junk: bool,
) -> None:
    parse_failures = [
        df.where(parsers[field](field).isNull()).select(
            F.lit(field).alias("field"), is_blank(field).alias("is_blank"), "n_rows"
        )
        for df in tallies
        for field in df.columns
        if field in parsers
    ]
    if not parse_failures:
        return
    aggregates = (
        sum_where("n_rows", condition)
        for condition in (F.col("is_blank"), ~F.col("is_blank"))
    )
    counts = sorted(
        union_batches(parse_failures).groupBy("field").agg(*aggregates).collect()
    )
    for row in counts:
        logger.warning("%s: %d blank and %d non-numeric values read as null", *row)
    non_numeric_counts = {field: count for field, _, count in counts if count}
    if non_numeric_counts and fail_on_junk:
        raise NonNumericValueError(
            f"rows with non-numeric text, by field: {non_numeric_counts}"
        )
