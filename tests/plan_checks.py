"""Physical plan checks that catch operators that do not scale to large inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

_ALL_PAIRS_OR_ROW_WISE_PYTHON = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
)
# A single-partition shuffle is safe only for the one-row partial results of a global aggregate.
_SINGLE_PARTITION_EXCHANGE = re.compile(
    r"Exchange SinglePartition[^\n]*\n(?![^\n]*Aggregate\(keys?=\[\])"
)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_scalable(df: DataFrame) -> None:
    plan = explain_plan(df)
    assert not _ALL_PAIRS_OR_ROW_WISE_PYTHON.search(plan), plan
    assert not _SINGLE_PARTITION_EXCHANGE.search(plan), plan
