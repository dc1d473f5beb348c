"""Detect changes in reissued months and apply them by partition overwrite or upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import sum_money
from burdenmart.functions.codes import is_admission_number
from burdenmart.functions.parsing import strict_int
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.ranking import best_per_key, split_duplicate_candidates
from burdenmart.operators.rows import (
    drop_null_keys,
    project_as,
    add_load_timestamp,
    union_batches,
)
from burdenmart.plans.ingest.admissions import delivered_admissions
from burdenmart.plans.ingest.staging import open_staging
from burdenmart.plans.records import (
    matches_file_month,
    staged_admissions,
    with_numeric_columns,
)
from burdenmart.session import (
    materialize,
    releases_scratch,
    run_concurrently,
    scratch_scope,
)
from burdenmart.sources.landing import Delivery, Selection
from burdenmart.sources.store import (
    Store,
    partition_filter,
    is_one_of,
    get_distinct_partitions,
)
from burdenmart.sources.tables import (
    ADMISSION_COLUMNS,
    ADMISSION_FIELDS,
    FILE_MONTH_COLUMNS,
    INT,
    RAW_SIH,
    TEXT,
    Table,
)
from burdenmart.study import SMOKING, Study

MISFILED_ADMISSIONS = Table(
    "misfiled_admissions", RAW_SIH.columns, partition_by=FILE_MONTH_COLUMNS
)
UNNUMBERED_STAGED = Table("unnumbered_staged_admissions", RAW_SIH.columns)
UNNUMBERED_DELIVERED = Table(
    "unnumbered_delivered_admissions", RAW_SIH.columns, partition_by=FILE_MONTH_COLUMNS
)
# An admission number consists of a state, an issue year and a nine-digit serial. Each partition
# covers a million consecutive serials of one year, so partition size is bounded, a key never moves
# between partitions, and a delivery touches only a few of them.
CURRENT_ADMISSIONS = Table(
    "current_admissions",
    {**ADMISSION_COLUMNS, "outcome": TEXT, "issue_year": INT, "serial_million": INT},
    partition_by=("issue_year", "serial_million"),
)


def reload_months(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    selection: Selection = Selection(),
    study: Study = SMOKING,
) -> DataFrame:
    """Overwrite reissued reporting months in staging and return a summary of every month.

    Delivered rows whose reporting month differs from their file month are quarantined, as they
    would otherwise overwrite that month. Only partitions with rows of a reissued month are written.
    """
    if selection.states is not None:
        raise ValueError(
            "a month is replaced whole, so reloading some states would lose the rest"
        )
    store = Store(spark, store_dir)
    delivered = delivered_admissions(Delivery(spark, data_dir), selection, study)
    delivered = with_numeric_columns(add_load_timestamp(delivered), *PERIOD_COLUMNS)
    valid_rows = delivered.where(matches_file_month())
    staged, reissued_months, _ = run_concurrently(
        spark,
        lambda: with_numeric_columns(open_staging(store, data_dir), *PERIOD_COLUMNS),
        lambda: get_distinct_partitions(valid_rows, RAW_SIH),
        lambda: store.replace_partitions(
            MISFILED_ADMISSIONS, delivered.where(~matches_file_month())
        ),
    )
    is_reissued = is_one_of(PERIOD_COLUMNS, reissued_months)
    # A plain overwrite is enough unless a partition must retain some rows or be emptied.
    mixed_partitions = get_distinct_partitions(
        staged.where(is_reissued != is_one_of(FILE_MONTH_COLUMNS, reissued_months)),
        RAW_SIH,
    )
    in_mixed_partition = is_one_of(FILE_MONTH_COLUMNS, mixed_partitions)
    store.update(
        RAW_SIH,
        union_batches([staged.where(~is_reissued), valid_rows]).where(
            in_mixed_partition
        ),
        mixed_partitions,
    )
    store.replace_partitions(
        RAW_SIH,
        valid_rows.where(~in_mixed_partition),
        set(reissued_months) - set(mixed_partitions),
    )
    return (
        with_numeric_columns(store.read(RAW_SIH))
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.count("*").alias("n_rows"), sum_money("gross_cost").alias("gross_cost"))
        .select(*PERIOD_COLUMNS, is_reissued.alias("replaced"), "n_rows", "gross_cost")
    )


def upsert_admissions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    selection: Selection = Selection(),
    study: Study = SMOKING,
) -> DataFrame:
    """Upsert a delivery into the current admissions table, keyed by admission number.

    The table is initialised from staging, and delivered records replace stored ones. Records are
    deduplicated by latest reporting month, then latest load, then highest cost. Records without a
    valid admission number are quarantined, and nothing is deleted.
    """
    store = Store(spark, store_dir)
    delivered = add_load_timestamp(
        delivered_admissions(Delivery(spark, data_dir), selection, study)
    )
    has_invalid_key = ~is_admission_number("n_aih")
    with scratch_scope(spark):
        latest_records, _, _ = run_concurrently(
            spark,
            lambda: materialize(_get_latest_records(delivered)),
            lambda: store.replace_partitions(
                UNNUMBERED_DELIVERED, delivered.where(has_invalid_key)
            ),
            lambda: _init_current_admissions(store, data_dir),
        )
        _upsert_records(store, latest_records)
    current = with_numeric_columns(store.read(CURRENT_ADMISSIONS))
    return current.select("n_aih", "outcome", *PERIOD_COLUMNS, "gross_cost")


@releases_scratch
def delivery_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = Selection(),
    study: Study = SMOKING,
) -> DataFrame:
    """Return the admissions that a delivery adds, withdraws or changes in already staged months."""
    delivered = delivered_admissions(Delivery(spark, data_dir), selection, study)
    return compare_months(staged_admissions(spark, data_dir), delivered)


def compare_months(staged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return one row per reporting month and admission number that differs between the inputs.

    Only months present in both inputs are compared. A field has changed if any of its values occurs
    in only one input, so duplicates have no effect. Values are compared by grouping rather than
    collecting them into sets, and only for the few keys whose full records already differ.
    """
    key_columns = [*PERIOD_COLUMNS, "n_aih"]
    value_columns = [name for name in ADMISSION_FIELDS if name != "n_aih"]
    staged = _prepare_for_comparison(staged, is_staged=True)
    delivered = _prepare_for_comparison(delivered, is_staged=False)
    shared_months = Lookup.of(
        staged.select(*PERIOD_COLUMNS)
        .distinct()
        .join(delivered.select(*PERIOD_COLUMNS).distinct(), list(PERIOD_COLUMNS))
    )
    source_flags = [
        F.bool_or(flag).alias(flag) for flag in ("is_staged", "is_delivered")
    ]
    is_unmatched = F.col("is_staged") != F.col("is_delivered")
    records = materialize(
        join_lookup(
            union_batches([staged, delivered]),
            shared_months,
            PERIOD_COLUMNS,
            "left_semi",
        )
        .groupBy(*key_columns, *value_columns)
        .agg(*source_flags)
    )
    diff_keys = materialize(
        records.groupBy(*key_columns)
        .agg(*source_flags, F.bool_or(is_unmatched).alias("differs"))
        .where("differs")
    )
    candidate_keys = Lookup.of_stored(
        diff_keys.where(~is_unmatched).select(*key_columns)
    )
    changed = (
        join_lookup(records, candidate_keys, key_columns, "left_semi")
        .unpivot(
            [*key_columns, "is_staged", "is_delivered"], value_columns, "field", "value"
        )
        .groupBy(*key_columns, "field", "value")
        .agg(*source_flags)
        .where(is_unmatched)
        .groupBy(*key_columns, F.lit("changed").alias("change_kind"))
        .agg(
            F.array_join(F.array_sort(F.collect_set("field")), ",").alias(
                "changed_fields"
            )
        )
    )
    change_kind = F.when(F.col("is_staged"), "withdrawn").otherwise("added")
    added_or_withdrawn = diff_keys.where(is_unmatched).select(
        *key_columns, change_kind.alias("change_kind")
    )
    return union_batches([added_or_withdrawn, changed])


def _prepare_for_comparison(admissions: DataFrame, is_staged: bool) -> DataFrame:
    keyed_rows = admissions.where(is_admission_number("n_aih")).select(
        *ADMISSION_FIELDS
    )
    valid_rows = drop_null_keys(
        with_numeric_columns(keyed_rows, *PERIOD_COLUMNS), PERIOD_COLUMNS
    )
    return valid_rows.withColumns(
        {"is_staged": F.lit(is_staged), "is_delivered": F.lit(not is_staged)}
    )


def _init_current_admissions(store: Store, data_dir: str) -> None:
    if store.open_for_update(CURRENT_ADMISSIONS):
        return
    staged = staged_admissions(store.spark, data_dir)
    has_valid_key = is_admission_number("n_aih")
    (unique_rows, duplicate_candidates), _ = run_concurrently(
        store.spark,
        lambda: split_duplicate_candidates(staged.where(has_valid_key), ["n_aih"]),
        lambda: store.replace(UNNUMBERED_STAGED, staged.where(~has_valid_key)),
    )
    current = _with_partition_columns(unique_rows).unionByName(
        _get_latest_records(duplicate_candidates)
    )
    store.replace(CURRENT_ADMISSIONS, current.withColumn("outcome", F.lit("kept")))


def _admission_number_as_int() -> Column:
    """Cast a valid admission number to bigint, which sorts much faster than a string."""
    return F.col("n_aih").try_cast("bigint").alias("number")


def _get_latest_records(admissions: DataFrame) -> DataFrame:
    order_columns = [*PERIOD_COLUMNS, "data_carga", "gross_cost"]
    valid_rows = with_numeric_columns(admissions.where(is_admission_number("n_aih")))
    records = valid_rows.select(
        _admission_number_as_int(), *ADMISSION_FIELDS, *order_columns
    )
    return _with_partition_columns(best_per_key(records, ["number"], order_columns))


def _with_partition_columns(records: DataFrame) -> DataFrame:
    return records.select(
        *ADMISSION_FIELDS,
        strict_int(F.substring("n_aih", 3, 2)).alias("issue_year"),
        strict_int(F.substring("n_aih", 5, 3)).alias("serial_million"),
    )


def _upsert_records(store: Store, updates: DataFrame) -> None:
    """Upsert one record per admission number. Keys first marked 'inserted' keep that outcome.

    Only partitions containing a delivered key are compared, and only those with changed rows are
    rewritten. Keys are unique on both sides, so the join has no hot key.
    """
    table = CURRENT_ADMISSIONS
    record_struct = F.struct(*updates.columns)
    existing = store.read(table).where(
        partition_filter(table, get_distinct_partitions(updates, table))
    )
    joined = existing.select(
        _admission_number_as_int(), record_struct.alias("old"), "outcome"
    ).join(
        updates.select(_admission_number_as_int(), record_struct.alias("new")),
        "number",
        "full",
    )
    old_outcome = F.col("outcome")
    record = F.coalesce("new", "old")
    outcome = (
        F.when(F.isnull("new"), old_outcome)
        .when(old_outcome != "inserted", "updated")
        .otherwise("inserted")
    )
    is_unchanged = record.eqNullSafe(F.col("old")) & outcome.eqNullSafe(old_outcome)
    merged = project_as(
        joined, {"record": record, "outcome": outcome, "is_changed": ~is_unchanged}
    )
    merged = materialize(merged.select("record.*", "outcome", "is_changed"))
    changed_partitions = get_distinct_partitions(merged.where("is_changed"), table)
    store.update(
        table,
        merged.where(partition_filter(table, changed_partitions)),
        changed_partitions,
    )
