"""Column expressions and row filters shared by the text operators. Uses no Python UDFs."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.operators.joins import Lookup, join_lookup

DOCUMENT_KEY = ["id", "digest"]

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing only A-Z.

    Translating and then splitting on one character is much faster than a regular expression.
    """
    normalized = F.translate(
        text_or_empty(text),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if used in an array lambda."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns: the id and the first 128 bits of the text's SHA-256.

    This composite key distinguishes documents with duplicate or null ids.
    """
    digest = F.unhex(F.substring(F.sha2(text_or_empty(text_col), 256), 1, 32))
    return [F.col(id_col).alias("id"), digest.alias("digest")]


def filter_by_document_keys(
    docs: DataFrame, keys: Lookup, how: str, id_col: str, text_col: str
) -> DataFrame:
    """Keep ('left_semi') or drop ('left_anti') the rows whose `DOCUMENT_KEY` is in `keys`.

    Each row is packed into a struct so its column names cannot collide with the join keys.
    """
    packed = docs.select(F.struct("*").alias("row"), *document_key(id_col, text_col))
    return join_lookup(packed, keys, DOCUMENT_KEY, how, null_safe=True).select("row.*")
