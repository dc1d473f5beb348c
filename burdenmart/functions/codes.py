"""Diagnosis, municipality and admission codes, compared without trimming or case folding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenmart.functions.parsing import as_column

CATEGORY_WIDTH = 3
STATE_WIDTH = 2
MUNICIPALITY_WIDTH = 6
FACILITY_WIDTH = 7
ADMISSION_NUMBER_WIDTH = 13
LABEL_SEPARATOR = " - "


def as_string_key(code: Column | str) -> Column:
    """Cast a join key to string so it matches across sources with different column types."""
    return as_column(code).cast("string")


def code_prefix(code: Column | str, width: int) -> Column:
    """Return the first `width` characters of a code."""
    return F.substring(as_string_key(code), 1, width)


def diagnosis_category(diagnosis: Column | str) -> Column:
    """Return the ICD-10 category of a diagnosis, e.g. 'C34' for 'C341'."""
    return code_prefix(diagnosis, CATEGORY_WIDTH)


def state_code(municipality: Column | str) -> Column:
    """Extract the state code from a municipality code."""
    return code_prefix(municipality, STATE_WIDTH)


def municipality_code(census_code: Column | str) -> Column:
    """Drop the check digit from a census municipality code to match the admissions format."""
    return code_prefix(census_code, MUNICIPALITY_WIDTH)


def has_prefix(code: Column | str, prefixes: Iterable[str]) -> Column:
    """Check whether a code starts with any of the prefixes; false for null.

    Uses one set lookup per distinct prefix length, regardless of the number of prefixes.
    """
    prefixes_by_width = defaultdict(list)
    for prefix in prefixes:
        prefixes_by_width[len(prefix)].append(prefix)
    matches = (
        code_prefix(code, width).isin(group)
        for width, group in prefixes_by_width.items()
    )
    return as_column(code).isNotNull() & reduce(or_, matches, F.lit(False))


def is_digits(code: Column | str, width: int) -> Column:
    """Check whether a code is exactly `width` ASCII digits; false for null."""
    code = as_column(code)
    return code.isNotNull() & code.rlike(rf"\A[0-9]{{{width}}}\z")


def is_admission_number(number: Column | str) -> Column:
    """Check whether a value is a valid admission number: 13 digits, not all zeros."""
    placeholder = "0" * ADMISSION_NUMBER_WIDTH
    return is_digits(number, ADMISSION_NUMBER_WIDTH) & (
        as_column(number) != placeholder
    )


def is_diagnosis_code(code: Column | str) -> Column:
    """Check whether a code is an uppercase letter followed by 2-3 digits; false for null."""
    code = as_column(code)
    return code.isNotNull() & code.rlike(r"\A[A-Z][0-9]{2,3}\z")


def extract_label_part(label: Column | str, position: int) -> Column:
    """Return the trimmed part of a 'name - UF' label at 1-based `position`; '' if out of range."""
    return F.trim(F.split_part(label, F.lit(LABEL_SEPARATOR), F.lit(position)))


def override_by_prefix(
    code: Column | str, prefix: str, value: str, fallback_col: Column | str
) -> Column:
    """Return `value` if the code starts with `prefix`, otherwise `fallback_col`."""
    return F.when(as_column(code).startswith(prefix), value).otherwise(
        as_column(fallback_col)
    )
