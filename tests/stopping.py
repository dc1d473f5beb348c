"""Fault injection helpers that simulate a job crashing at a given step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from burdenmart import Store
from burdenmart.session import create_small_df
from burdenmart.sources.tables import Table


@contextmanager
def stopped_before(method: str, table: Table, nth: int = 1) -> Iterator[None]:
    """Fail the enclosed job just before its nth call to `Store.<method>` for the table."""
    original, calls = getattr(Store, method), []

    def fail_on_nth_call(store: Store, target: Table, *args: object) -> None:
        if target is table:
            calls.append(target)
            if len(calls) == nth:
                raise InterruptedError("stopped by the test")
        original(store, target, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, method, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def simulate_interrupted_overwrite(
    store: Store, table: Table, partition_dir: str
) -> None:
    """Empty a partition, as if an overwrite failed between deleting old rows and writing new ones."""
    path = f"{store.path(table)}/{partition_dir}"
    empty_df = create_small_df(store.spark, [], table.schema).drop(*table.partition_by)
    empty_df.write.parquet(path, "overwrite")
