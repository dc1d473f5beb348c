"""Parsing and casting for numbers and dates stored as strings.

Source files store every field as a string. A value is *valid* if it matches the format given below,
*blank* if it is null, empty or only spaces, and *malformed* otherwise. The `parse_*` functions
return null for unparseable values; the strict casts raise an error instead. None of them depends on
the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"
AMOUNT_PATTERN = r"\A *[+-]?[0-9]{1,9}(?:\.[0-9]{1,2})? *\z"
# yyyyMMdd for 1900-2099. Failed casts are slow, so only 29 February is left for the cast to check.
DATE_PATTERN = (
    r"\A(?:19|20)[0-9]{2}"
    r"(?:(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9])|(?:0[13-9]|1[0-2])30|(?:0[13578]|1[02])31)\z"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def parse_integer(text: Column | str) -> Column:
    """Parse 1-9 digits, with an optional sign and space padding, as an int; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_amount(text: Column | str) -> Column:
    """Parse a number with up to two decimal places as an exact decimal; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(15,2)"))


def parse_date(text: Column | str) -> Column:
    """Parse a yyyyMMdd string as a date; null if invalid or outside 1900-2099."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(DATE_PATTERN), iso_date.try_cast("date"))


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Compute age in years from yyyyMMdd strings; null if the dates are invalid or out of order.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """
    diff = as_column(as_of).try_cast("int") - as_column(birth_date).try_cast("int")
    return F.when(
        parse_date(birth_date) <= parse_date(as_of), F.floor(diff / 10_000).cast("int")
    )


def checked_cast(value: Column | str, dtype: DataType | str) -> Column:
    """Cast to `dtype`, failing the job if a value cannot be cast. Nulls are preserved."""
    value = as_column(value)
    type_name = dtype if isinstance(dtype, str) else dtype.simpleString()
    message = F.concat(
        F.lit("'"), value.cast("string"), F.lit(f"' does not fit {type_name}")
    )
    return F.coalesce(
        value.try_cast(dtype), F.when(value.isNotNull(), F.raise_error(message))
    )


def strict_int(text: Column | str, dtype: str = "int") -> Column:
    """Cast a string to an integer type. Nulls are kept; blank or malformed values fail the job."""
    return checked_cast(text, dtype)


def blank_safe_cast(text: Column | str, dtype: DataType | str) -> Column:
    """Cast a string to `dtype`. Blanks become null; malformed values fail the job."""
    return F.when(~is_blank(text), checked_cast(text, dtype))


def to_decimal(value: Column | str, precision: int, scale: int) -> Column:
    """Cast to decimal, rounding half away from zero. Overflow fails the job."""
    return checked_cast(value, DecimalType(precision, scale).simpleString())
