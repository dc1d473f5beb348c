"""Jobs that rebuild individual warehouse tables or the full star schema from staging."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import sum_money
from burdenmart.operators.joins import Lookup, join_null_safe
from burdenmart.operators.lookups import PERIOD_COLUMNS, PROFILE_COLUMNS
from burdenmart.operators.ranking import add_surrogate_key
from burdenmart.operators.rows import aggregate_to_grain, sort_periods, union_batches
from burdenmart.plans.audits.readability import (
    check_admission_numbers,
    check_population_values,
)
from burdenmart.plans.records import staged_admissions, read_staged_population
from burdenmart.plans.warehouse import members
from burdenmart.plans.warehouse.basis import (
    InputSnapshot,
    require_matching_study,
    get_partition_versions,
)
from burdenmart.plans.warehouse.facts import (
    build_admission_fact,
    eligible_admissions,
    build_population_fact,
)
from burdenmart.plans.warehouse.star import StoredStar, stored_dimensions
from burdenmart.session import run_concurrently, scratch_scope
from burdenmart.sources.store import Store, rebalance_by_partition
from burdenmart.sources.tables import (
    ADMISSION_FACT,
    CALENDAR,
    DIAGNOSIS,
    DIMENSIONS,
    FACILITY,
    FACTS,
    LOCALITY,
    PATIENT,
    POPULATION_FACT,
    Dimension,
    Table,
    get_fact_dimensions,
)
from burdenmart.study import SMOKING, Study

FACT_MEASURES = ("qt_internacoes", "qt_mortes", "qt_dias_permanencia", "vl_total")
NON_UNIQUE_NATURAL_KEYS = {LOCALITY: "cd_municipio", FACILITY: "cd_cnes"}

CodesByDimension = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class StarBuilder:
    """Builds tables in `store` from the staging tables in `data_dir`.

    With `unique_keys`, only the first member per municipality or facility code is kept, which
    prevents double-counting admissions. Malformed numeric values are logged and skipped; with
    `fail_on_junk`, they fail the build before anything is written.
    """

    data_dir: str
    store: Store
    study: Study = SMOKING
    unique_keys: bool = False
    fail_on_junk: bool = False

    def replace_dimension(self, dimension: Dimension) -> DataFrame:
        """Rebuild one dimension with new surrogate keys and return it."""
        self.replace_dimensions([dimension])
        return self.store.read(dimension)

    def replace_dimensions(self, dimensions: Sequence[Dimension]) -> None:
        """Rebuild dimensions with new surrogate keys in a single pass over staging."""
        with scratch_scope(self.store.spark):
            codes = members.observed_codes(self.admissions(), dimensions)
            self.run_checked(
                partial(self._store_dimensions, dimensions, [], codes), codes
            )

    def absent_dimensions(self) -> list[Dimension]:
        """Return the dimensions that must be built before a fact table can reference them."""
        return [dimension for dimension in DIMENSIONS if not self._can_keep(dimension)]

    def replace_fact_alone(self, fact: Table) -> None:
        """Rebuild only this fact table, dropping rows with no match in a stored dimension."""
        admissions = self.admissions()
        snapshot = self.basis()
        if fact is ADMISSION_FACT:
            snapshot = replace(
                snapshot.with_holdings(admissions), may_lack_members=True
            )
        lookups = stored_dimensions(self.store, get_fact_dimensions(fact))
        self._store_fact(fact, admissions, lookups, snapshot)

    def replace_facts(
        self,
        facts: Sequence[Table],
        admissions: DataFrame | None = None,
        keep_keys: bool = True,
    ) -> None:
        """Rebuild fact tables from all staged admissions or a subset, using stored dimension keys.

        Existing dimensions keep their surrogate keys and have new members appended; missing ones
        are built. Without `keep_keys`, all are rebuilt. Admissions are scanned twice, for their
        codes and for the admission fact, plus a scan of months and load times for its snapshot.
        """
        spark = self.store.spark
        snapshot, is_full_load = self.basis(), admissions is None
        admissions = self.admissions() if is_full_load else admissions
        required_dims = [
            d
            for d in DIMENSIONS
            if any(d in get_fact_dimensions(fact) for fact in facts)
        ]
        reused_dims = [d for d in required_dims if keep_keys and self._can_keep(d)]
        profiled_tables = (
            [*required_dims, ADMISSION_FACT]
            if ADMISSION_FACT in facts
            else required_dims
        )
        census = self.census() if POPULATION_FACT in facts else None
        with scratch_scope(spark):
            codes, snapshot = run_concurrently(
                spark,
                partial(members.observed_codes, admissions, profiled_tables),
                lambda: (
                    snapshot.with_holdings(admissions)
                    if ADMISSION_FACT in facts
                    else snapshot
                ),
            )
            self.run_checked(
                partial(self._store_dimensions, required_dims, reused_dims, codes),
                codes,
                census,
            )
        snapshot = snapshot if is_full_load else replace(snapshot, admissions={})
        lookups = stored_dimensions(self.store, required_dims)
        writes = (
            partial(self._store_fact, fact, admissions, lookups, snapshot)
            for fact in facts
        )
        run_concurrently(spark, *writes)

    def append_members(self, dimension: Dimension, admissions: DataFrame) -> int:
        """Append new members from `admissions` and return the previous maximum surrogate key."""
        existing_df = self.store.read(dimension)
        max_key = self.last_key(dimension)
        builder = replace(self, unique_keys=self._has_unique_keys(dimension))
        incoming_df = builder.members(dimension, admissions)
        new_df = join_null_safe(
            incoming_df, existing_df, self.identity(dimension), "left_anti"
        )
        keyed_df = add_surrogate_key(
            new_df, dimension.key, dimension.attributes, start=max_key + 1
        )
        self.store.append(dimension, keyed_df)
        return max_key

    def identity(self, dimension: Dimension) -> list[str]:
        """Return the attributes that uniquely identify a member of a stored dimension."""
        if dimension in NON_UNIQUE_NATURAL_KEYS and self._has_unique_keys(dimension):
            return [NON_UNIQUE_NATURAL_KEYS[dimension]]
        return dimension.attributes

    def last_key(self, dimension: Dimension) -> int:
        return self.store.read(dimension).agg(F.max(dimension.key)).first()[0] or 0

    def basis(self) -> InputSnapshot:
        return InputSnapshot.of_inputs(
            Store(self.store.spark, self.data_dir), self.store, self.study
        )

    def last_keys(self) -> dict[str, int]:
        """Return the maximum surrogate key of each dimension whose natural key can repeat."""
        return {
            dimension.name: self.last_key(dimension)
            for dimension in NON_UNIQUE_NATURAL_KEYS
        }

    def store_population(
        self, dimensions: Mapping[Dimension, Lookup], snapshot: InputSnapshot
    ) -> None:
        self.store.replace(
            POPULATION_FACT, build_population_fact(self.census(), dimensions)
        )
        replace(snapshot, holdings=()).record(self.store, POPULATION_FACT)

    def run_checked(
        self,
        write: Callable[[], object],
        codes: CodesByDimension,
        census: DataFrame | None = None,
    ) -> None:
        """Check for malformed values concurrently with `write`, or before it if `fail_on_junk`."""
        checks = [partial(check_admission_numbers, codes.values(), self.fail_on_junk)]
        if census is not None:
            checks.append(partial(check_population_values, census, self.fail_on_junk))
        if self.fail_on_junk:
            run_concurrently(self.store.spark, *checks)
            write()
        else:
            run_concurrently(self.store.spark, write, *checks)

    def members(self, dimension: Dimension, admissions: DataFrame) -> DataFrame:
        """Derive a dimension's members, without surrogate keys, from admissions or their codes."""
        if dimension is CALENDAR:
            return members.calendar_members(admissions)
        if dimension is PATIENT:
            return members.patient_members(admissions, self.study)
        if dimension is DIAGNOSIS:
            return members.diagnosis_members(admissions, self.study)
        build_members = (
            members.locality_members
            if dimension is LOCALITY
            else members.facility_members
        )
        members_df = build_members(admissions, self.census())
        return (
            members.deduplicate_by_code(members_df) if self.unique_keys else members_df
        )

    def admissions(self) -> DataFrame:
        return staged_admissions(self.store.spark, self.data_dir)

    def census(self) -> DataFrame:
        return read_staged_population(self.store.spark, self.data_dir)

    def _has_unique_keys(self, dimension: Dimension) -> bool:
        return self.unique_keys or self.store.recall(dimension, "unique_keys", False)

    def _can_keep(self, dimension: Dimension) -> bool:
        """Return whether a dimension exists and, if this build requires it, has unique natural keys."""
        if not self.store.open_for_update(dimension):
            return False
        if dimension in (PATIENT, DIAGNOSIS):
            stored_study = self.store.recall(dimension, "study", self.study.to_json())
            require_matching_study(self.store, dimension, stored_study, self.study)
        must_be_unique = self.unique_keys and dimension in NON_UNIQUE_NATURAL_KEYS
        return not must_be_unique or self.store.recall(dimension, "unique_keys", False)

    def _store_dimensions(
        self,
        dimensions: Sequence[Dimension],
        reused_dims: Sequence[Dimension],
        codes: CodesByDimension,
    ) -> None:
        """Append to `reused_dims` and rebuild the rest, invalidating facts that use the old keys."""
        rebuilt_dims = set(dimensions) - set(reused_dims)
        for fact in FACTS:
            if rebuilt_dims & set(get_fact_dimensions(fact)) and self.store.exists(
                fact
            ):
                self.store.invalidate(
                    fact, "its dimensions were rebuilt; rebuild it too"
                )

        def rebuild_dimension(dimension: Dimension, admissions: DataFrame) -> None:
            members_df = self.members(dimension, admissions)
            keyed_df = add_surrogate_key(
                members_df, dimension.key, dimension.attributes
            )
            settings = {"study": self.study.to_json(), "unique_keys": self.unique_keys}
            self.store.replace(dimension, keyed_df, settings)

        run_concurrently(
            self.store.spark,
            *(
                partial(rebuild_dimension, dimension, codes[dimension])
                for dimension in rebuilt_dims
            ),
            *(
                partial(self.append_members, dimension, codes[dimension])
                for dimension in reused_dims
            ),
        )

    def _store_fact(
        self,
        fact: Table,
        admissions: DataFrame,
        dimensions: Mapping[Dimension, Lookup],
        snapshot: InputSnapshot,
    ) -> None:
        if fact is POPULATION_FACT:
            self.store_population(dimensions, snapshot)
            return
        fact_df = build_admission_fact(
            eligible_admissions(admissions, self.study), dimensions
        )
        write = partial(self.store.replace, fact, rebalance_by_partition(fact_df, fact))
        _, max_keys = run_concurrently(self.store.spark, write, self.last_keys)
        snapshot = replace(
            snapshot, fact=get_partition_versions(self.store, fact), last_keys=max_keys
        )
        snapshot.record(self.store, fact)


def dim_calendar(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the calendar dimension from the reporting months in staging, with chronological keys."""
    builder = StarBuilder(data_dir, Store(spark, store_dir))
    return sort_periods(builder.replace_dimension(CALENDAR))


def dim_patient(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Rebuild the patient dimension (age, sex, race, age band) for ages of at least `study.min_age`."""
    return StarBuilder(data_dir, Store(spark, store_dir), study).replace_dimension(
        PATIENT
    )


def dim_diagnosis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Rebuild the diagnosis dimension with disease groups and attributable fractions."""
    return StarBuilder(data_dir, Store(spark, store_dir), study).replace_dimension(
        DIAGNOSIS
    )


def dim_locality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    unique_keys: bool = False,
) -> DataFrame:
    """Rebuild the municipality-of-residence dimension, with names from the population estimates."""
    builder = StarBuilder(data_dir, Store(spark, store_dir), unique_keys=unique_keys)
    return builder.replace_dimension(LOCALITY)


def dim_facility(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    unique_keys: bool = False,
) -> DataFrame:
    """Rebuild the facility dimension with the state in which each facility treated patients."""
    builder = StarBuilder(data_dir, Store(spark, store_dir), unique_keys=unique_keys)
    return builder.replace_dimension(FACILITY)


def fact_admissions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Rebuild the admission fact against the stored dimensions and return it denormalized."""
    store = Store(spark, store_dir)
    StarBuilder(data_dir, store, study).replace_facts([ADMISSION_FACT])
    attributes = [
        *PERIOD_COLUMNS,
        *PROFILE_COLUMNS,
        *LOCALITY.attributes,
        "cd_cid",
        "cd_cnes",
        "uf_cnes",
    ]
    return StoredStar(store).admissions(*attributes, *FACT_MEASURES)


def fact_population(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Rebuild the population fact against the stored dimensions and return it denormalized."""
    store = Store(spark, store_dir)
    StarBuilder(data_dir, store, study).replace_facts([POPULATION_FACT])
    return StoredStar(store).population(
        *PERIOD_COLUMNS, *LOCALITY.attributes, "nu_populacao_estimada"
    )


def fact_unique_members(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Rebuild the admission fact with dimensions deduplicated by natural key.

    Return totals by year, state of residence and facility state.
    """
    store = Store(spark, store_dir)
    StarBuilder(data_dir, store, study, unique_keys=True).replace_facts(
        [ADMISSION_FACT]
    )
    group_cols = ["nu_ano", "no_uf", "uf_cnes"]
    return fact_totals(
        StoredStar(store).admissions(*group_cols, *FACT_MEASURES), group_cols
    ).drop("stay_days")


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
    unique_keys: bool = False,
    fail_on_junk: bool = False,
) -> DataFrame:
    """Rebuild all seven warehouse tables and return control totals for the stored data.

    Every table is overwritten, so the job is idempotent and safe to rerun after an interruption.
    """
    store = Store(spark, store_dir)
    builder = StarBuilder(data_dir, store, study, unique_keys, fail_on_junk)
    builder.replace_facts(FACTS, keep_keys=False)
    return control_totals({table: store.read(table) for table in (*FACTS, *DIMENSIONS)})


def control_totals(tables: dict[Table, DataFrame]) -> DataFrame:
    """Return one row per warehouse table with its row count and, for facts, its measure totals."""
    sums = {
        ADMISSION_FACT: _measure_sums(),
        POPULATION_FACT: {"population": F.sum("nu_populacao_estimada")},
    }
    return union_batches(
        aggregate_to_grain(
            df,
            [],
            {
                "table_name": F.lit(table.name),
                "n_rows": F.count("*"),
                **sums.get(table, {}),
            },
        )
        for table, df in tables.items()
    )


def fact_totals(fact_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the admission fact's row count and measure totals per group."""
    return aggregate_to_grain(
        fact_df, group_cols, {"n_fact_rows": F.count("*"), **_measure_sums()}
    )


def star_totals(store: Store, group_cols: Sequence[str]) -> DataFrame:
    """Return row counts and measure totals of both stored facts for each group present in either."""
    star = StoredStar(store)
    fact_dfs = run_concurrently(
        store.spark,
        partial(star.admissions, *group_cols, *FACT_MEASURES),
        partial(star.population, *group_cols, "nu_populacao_estimada"),
    )
    aggregations = {
        "n_fact_rows": F.count("qt_internacoes"),
        "n_population_rows": F.count("nu_populacao_estimada"),
        **_measure_sums(),
        "population": F.sum("nu_populacao_estimada"),
    }
    return aggregate_to_grain(union_batches(fact_dfs), group_cols, aggregations)


def _measure_sums() -> dict[str, Column]:
    return {
        "admissions": F.sum("qt_internacoes"),
        "deaths": F.sum("qt_mortes"),
        "stay_days": F.sum("qt_dias_permanencia"),
        "cost": sum_money("vl_total"),
    }
