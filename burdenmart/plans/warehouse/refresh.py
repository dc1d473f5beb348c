"""Incremental refresh of a stored star schema. Existing surrogate keys never change."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.operators.joins import Lookup, join_lookup, join_null_safe
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.plans.ingest.admissions import delivered_admissions
from burdenmart.plans.warehouse.basis import (
    InputSnapshot,
    require_matching_study,
    get_partition_versions,
)
from burdenmart.plans.warehouse.build import (
    NON_UNIQUE_NATURAL_KEYS,
    FACT_MEASURES,
    StarBuilder,
    fact_totals,
)
from burdenmart.plans.warehouse.facts import build_admission_fact, eligible_admissions
from burdenmart.plans.warehouse.members import observed_codes
from burdenmart.plans.warehouse.star import StoredStar, stored_dimensions
from burdenmart.session import run_concurrently, scratch_scope
from burdenmart.sources.landing import Delivery, Selection
from burdenmart.sources.store import (
    Store,
    rebalance_by_partition,
    partition_filter,
    is_one_of,
    get_distinct_partitions,
)
from burdenmart.sources.tables import (
    ADMISSION_FACT,
    CALENDAR,
    DIMENSIONS,
    FACILITY,
    POPULATION_FACT,
    RAW_SIH,
    Dimension,
)
from burdenmart.study import SMOKING, Study

logger = logging.getLogger(__name__)


def extend_facility_dimension(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    selection: Selection = Selection(),
    study: Study = SMOKING,
) -> DataFrame:
    """Append a delivery's new facilities to the stored dimension, and return it with `is_new`.

    If the dimension does not exist, it is first built from staging.
    """
    store = Store(spark, store_dir)
    builder = StarBuilder(data_dir, store, study)
    if not store.has(FACILITY):
        builder.replace_dimension(FACILITY)
    incoming_df = delivered_admissions(Delivery(spark, data_dir), selection, study)
    with scratch_scope(spark):
        previous_max_key = builder.append_members(FACILITY, incoming_df)
    return store.read(FACILITY).withColumn(
        "is_new", F.col(FACILITY.key) > previous_max_key
    )


def refresh_fact_months(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    loaded_since: str = "2018-05-01",
    study: Study = SMOKING,
    unique_keys: bool = False,
) -> DataFrame:
    """Apply staging changes to the stored star schema and return totals by month and facility state.

    Added, reloaded and repaired months are detected automatically, and the totals match a full
    rebuild. `loaded_since` is used only to bootstrap a missing admission fact from records loaded
    before that date. With `unique_keys`, an existing natural key keeps its current member.
    """
    store = Store(spark, store_dir)
    builder = StarBuilder(data_dir, store, study, unique_keys)
    if not store.has(ADMISSION_FACT):
        is_before_cutoff = F.col("data_carga") < F.lit(loaded_since).cast(
            "timestamp_ntz"
        )
        builder.replace_facts(
            [ADMISSION_FACT], builder.admissions().where(is_before_cutoff)
        )
    with scratch_scope(spark):
        apply_changes(builder)
    group_cols = [*PERIOD_COLUMNS, "uf_cnes"]
    return fact_totals(
        StoredStar(store).admissions(*group_cols, *FACT_MEASURES), group_cols
    )


def apply_changes(builder: StarBuilder) -> None:
    """Sync the dimensions with staging, then recompute the stale monthly fact partitions.

    Changes are detected from the fact's input snapshot, so after a load only the new partitions and
    others containing the same months are read. The snapshot is saved last, so a rerun recovers from
    an interrupted run. Partitions for months removed from the calendar are cleared.
    """
    store = builder.store
    staged_df = builder.admissions()
    snapshot = builder.basis()
    previous = InputSnapshot.of_fact(store, ADMISSION_FACT) or replace(
        snapshot, admissions={}, census={}
    )
    require_matching_study(store, ADMISSION_FACT, previous.study, builder.study)
    current = snapshot.with_holdings(staged_df, previous)
    changed_entries = set(previous.holdings) ^ set(current.holdings)
    if previous.may_lack_members:
        changed_entries |= set(current.holdings)

    if append_only := _is_append_only(previous, current):
        changed_df = staged_df.where(
            partition_filter(RAW_SIH, {entry.partition for entry in changed_entries})
        )
        _update_members(builder, changed_df, retire_others=False)
    else:
        _update_members(builder, staged_df, retire_others=True)
    dimensions = stored_dimensions(store, DIMENSIONS)

    calendar_rows = (
        dimensions[CALENDAR].table.select(CALENDAR.key, *PERIOD_COLUMNS).collect()
    )
    month_by_key = {key: (year, month) for key, year, month in calendar_rows}
    changed_months = {entry.month for entry in changed_entries}
    stale_keys = {key for key, month in month_by_key.items() if month in changed_months}
    stale_keys |= _find_invalidated_months(store, previous, dimensions, append_only)
    if not append_only:
        stale_keys |= {
            key for (key,) in filter(None, previous.fact)
        } - month_by_key.keys()
    logger.info("recomputing %d months of %s", len(stale_keys), ADMISSION_FACT.name)

    stale_months = {month_by_key[key] for key in stale_keys & month_by_key.keys()}
    source_partitions = {
        entry.partition for entry in current.holdings if entry.month in stale_months
    }
    eligible_df = eligible_admissions(
        staged_df.where(partition_filter(RAW_SIH, source_partitions)), builder.study
    )
    fact_df = build_admission_fact(
        eligible_df.where(is_one_of(PERIOD_COLUMNS, stale_months)), dimensions
    )
    target_partitions = [(key,) for key in stale_keys]
    store.replace_partitions(
        ADMISSION_FACT,
        rebalance_by_partition(fact_df, ADMISSION_FACT),
        target_partitions,
    )
    if store.exists(POPULATION_FACT):
        builder.store_population(dimensions, current)
    current = replace(
        current,
        fact=get_partition_versions(store, ADMISSION_FACT),
        last_keys=builder.last_keys(),
    )
    current.record(store, ADMISSION_FACT)


def _is_append_only(previous: InputSnapshot, current: InputSnapshot) -> bool:
    """Return whether staging changes are append-only, so all previous members are still present."""
    row_counts = {
        (entry.partition, entry.month, entry.first_load): entry.n_rows
        for entry in current.holdings
    }
    return previous.census == current.census and all(
        row_counts.get((entry.partition, entry.month, entry.first_load), 0)
        >= entry.n_rows
        for entry in previous.holdings
    )


def _update_members(
    builder: StarBuilder, admissions: DataFrame, retire_others: bool
) -> None:
    store = builder.store
    codes = observed_codes(admissions, [*DIMENSIONS, ADMISSION_FACT])

    def update_dimension(dimension: Dimension) -> None:
        store.open_for_update(dimension)
        builder.append_members(dimension, codes[dimension])
        if retire_others:
            source_df = builder.members(dimension, codes[dimension])
            join_keys = builder.identity(dimension)
            store.update(
                dimension,
                join_null_safe(
                    store.read(dimension), source_df, join_keys, "left_semi"
                ),
            )

    updates = [partial(update_dimension, dimension) for dimension in DIMENSIONS]
    builder.run_checked(lambda: run_concurrently(store.spark, *updates), codes)


def _find_invalidated_months(
    store: Store,
    previous: InputSnapshot,
    dimensions: Mapping[Dimension, Lookup],
    append_only: bool,
) -> set[int]:
    """Return calendar keys of fact partitions that are stale even if their source rows are unchanged.

    These are partitions modified by an interrupted run, and those referencing a natural key that
    has gained or lost a member. The fact table is scanned only if such a key may exist.
    """
    fact_df = store.read(ADMISSION_FACT)
    changed_versions = (
        previous.fact.items() ^ get_partition_versions(store, ADMISSION_FACT).items()
    )
    partitions = {partition for partition, _ in changed_versions if partition}
    for dimension, natural_key in NON_UNIQUE_NATURAL_KEYS.items():
        lookup = dimensions[dimension].rename({dimension.key: dimension.fact_key})
        is_new = F.col(dimension.fact_key) > previous.last_keys.get(dimension.name, 0)
        affected_members = lookup.table.where(~is_new).join(
            lookup.table.where(is_new), natural_key, "left_semi"
        )
        if not (affected_members := Lookup.of(affected_members)).is_empty:
            affected_df = join_lookup(
                fact_df, affected_members, [dimension.fact_key], "left_semi"
            )
            partitions.update(get_distinct_partitions(affected_df, ADMISSION_FACT))
        if not append_only:
            orphaned_df = join_lookup(
                fact_df, lookup, [dimension.fact_key], "left_anti"
            )
            partitions.update(get_distinct_partitions(orphaned_df, ADMISSION_FACT))
    return {key for (key,) in partitions}
