"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from burdenmart.session import create_small_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00\x01\x1c\x7f\x85",
    "it's  I'LL we'RE   they've\n\n\n  end  ",
    "ÉCOLE École İstanbul ΟΔΟΣ K ſ straße é",
    "日本語のテキスト。한국어 текст نص",
    "😀😀 👩‍👩‍👧 \U0010ffff﻿  a",
    "1234567890 ²³ ٣٤ 3.14e-10",
    "<|endoftext|> <a> $1 \\ %s",
]

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = (
    "id digest row node words score kept n count order range start text_digest label statistics "
    "vector code block _salt _right_id"
).split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubklmnprstv", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_small_df(spark, rows, DataType.fromDDL(schema)).repartition(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame with one row per text and `doc_id` starting at 0."""
    return make_keyed_documents(spark, enumerate(texts))


def make_keyed_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def evaluate(spark: SparkSession, texts: Iterable[str | None], column: Column) -> list:
    """Evaluate a column expression for each text, with extra columns to expose name collisions."""
    docs = with_clashing_columns(make_documents(spark, texts))
    return [value for _, value in sorted(docs.select("doc_id", column).collect())]


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
