"""Input snapshots for stored fact tables, used to detect stale facts and changed partitions."""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import with_numeric_columns
from burdenmart.sources.store import (
    Partition,
    Store,
    UnusableTableError,
    partition_filter,
)
from burdenmart.sources.tables import FILE_MONTH_COLUMNS, RAW_IBGE, RAW_SIH, Table
from burdenmart.study import Study

PartitionVersions = dict[Partition, str]

_VERSIONED_FIELDS = ("admissions", "census", "fact")


class StudyMismatchError(ValueError):
    """Raised when a stored table was built for a different study than the one passed to the job."""


class PartitionMonthStats(NamedTuple):
    """Row count and load time range for one reporting month within a staging partition."""

    partition: Partition
    month: tuple[int, int]
    n_rows: int
    first_load: str | None
    last_load: str | None


@dataclass(frozen=True)
class InputSnapshot:
    """The state of a fact table's inputs at write time.

    `data_dir` is None when staging and the fact table share a store. The last four fields support
    incremental refresh and are recorded for the admission fact only. `may_lack_members` indicates
    that the dimensions were not updated with new members for this fact.
    """

    study: str
    data_dir: str | None
    admissions: PartitionVersions
    census: PartitionVersions
    holdings: tuple[PartitionMonthStats, ...] = ()
    fact: PartitionVersions = field(default_factory=dict)
    last_keys: dict[str, int] = field(default_factory=dict)
    may_lack_members: bool = False

    @classmethod
    def of_inputs(cls, staging: Store, store: Store, study: Study) -> InputSnapshot:
        """Snapshot the current staging file listings without reading any rows."""
        data_dir = None if staging.root == store.root else staging.root
        inputs = get_partition_versions(staging, RAW_SIH), get_partition_versions(
            staging, RAW_IBGE
        )
        return cls(study.to_json(), data_dir, *inputs)

    @classmethod
    def of_fact(cls, store: Store, fact: Table) -> InputSnapshot | None:
        """Load a fact table's snapshot, or return None if another tool wrote the table."""
        if (metadata := store.recall(fact, "basis")) is None:
            return None
        for name in _VERSIONED_FIELDS:
            metadata[name] = {
                tuple(partition): version for partition, version in metadata[name]
            }
        metadata["holdings"] = tuple(
            PartitionMonthStats(tuple(part), tuple(month), *rest)
            for part, month, *rest in metadata["holdings"]
        )
        return cls(**metadata)

    def record(self, store: Store, fact: Table) -> None:
        version_pairs = {
            name: list(getattr(self, name).items()) for name in _VERSIONED_FIELDS
        }
        store.remember(fact, "basis", asdict(self) | version_pairs)

    def with_holdings(
        self, admissions: DataFrame, previous: InputSnapshot | None = None
    ) -> InputSnapshot:
        """Add monthly stats per partition, scanning only partitions changed since `previous`."""
        unchanged = {
            partition
            for partition, version in (previous.admissions if previous else {}).items()
            if partition and self.admissions.get(partition) == version
        }
        partition_columns = () if () in self.admissions else FILE_MONTH_COLUMNS
        raw_counts = (
            admissions.where(
                partition_filter(RAW_SIH, self.admissions.keys() - unchanged)
            )
            .groupBy(*partition_columns, "ano_cmpt", "mes_cmpt", "data_carga")
            .count()
        )
        load_bounds = (agg_fn("data_carga").cast("string") for agg_fn in (F.min, F.max))
        parsed = drop_null_keys(
            with_numeric_columns(raw_counts, *PERIOD_COLUMNS), PERIOD_COLUMNS
        )
        rows = (
            parsed.groupBy(*partition_columns, *PERIOD_COLUMNS)
            .agg(F.sum("count"), *load_bounds)
            .collect()
        )
        new_stats = [
            PartitionMonthStats(
                row[: len(partition_columns)], (row.nu_ano, row.nu_mes), *row[-3:]
            )
            for row in rows
        ]
        reused_stats = [
            stats
            for stats in (previous.holdings if previous else ())
            if stats.partition in unchanged
        ]
        return replace(self, holdings=(*reused_stats, *new_stats))


def get_partition_versions(store: Store, table: Table) -> PartitionVersions:
    """Return a hash of each partition's file names, which change on every write."""
    return {
        partition: hashlib.sha256("/".join(file_names).encode()).hexdigest()[:16]
        for partition, file_names in store.files(table).items()
    }


def require_matching_study(
    store: Store, table: Table, recorded: str, study: Study
) -> None:
    """Raise `StudyMismatchError` if the study recorded for a table differs from `study`."""
    if recorded != study.to_json():
        raise StudyMismatchError(
            f"{store.path(table)} was built for another study; pass that one, or rebuild the star: "
            f"{recorded}"
        )


def require_fresh_facts(store: Store, facts: tuple[Table, ...], study: Study) -> None:
    """Raise unless the fact tables were built for `study` from the current staging data.

    A staging table that has since been archived and no longer exists does not make a fact stale.
    """
    version_cache: dict[tuple[str, Table], PartitionVersions] = {}
    for fact in facts:
        store.require_usable(fact)
        if (snapshot := InputSnapshot.of_fact(store, fact)) is None:
            continue
        require_matching_study(store, fact, snapshot.study, study)
        staging = Store(store.spark, snapshot.data_dir or store.root)
        for table, recorded in (
            (RAW_SIH, snapshot.admissions),
            (RAW_IBGE, snapshot.census),
        ):
            if (staging.root, table) not in version_cache:
                version_cache[staging.root, table] = get_partition_versions(
                    staging, table
                )
            if version_cache[staging.root, table] not in ({}, recorded):
                raise UnusableTableError(
                    f"{store.path(fact)}: {staging.path(table)} has changed since it was built; "
                    "run refresh_fact_months"
                )
