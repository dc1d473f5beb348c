"""Denormalized views of the star schema for reports: fact measures with dimension attributes.

Reports request only the columns they need from a `Star`, which lets `StoredStar` skip joins and
`StagedStar` aggregate to a coarser grain than the fact table. Both produce the same totals.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.labels import (
    age_band,
    attributable_fraction,
    disease_group,
    month_name,
    month_quarter,
)
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.plans.warehouse.basis import require_fresh_facts
from burdenmart.plans.warehouse.facts import (
    eligible_admissions,
    aggregate_gross_totals,
    monthly_population,
    with_attributable_cost,
)
from burdenmart.plans.warehouse.members import (
    calendar_members,
    facility_members,
    locality_members,
    observed_codes,
)
from burdenmart.session import run_concurrently
from burdenmart.sources.store import Store
from burdenmart.sources.tables import (
    ADMISSION_FACT,
    CALENDAR,
    DIAGNOSIS,
    FACILITY,
    FACTS,
    LOCALITY,
    PATIENT,
    POPULATION_FACT,
    RAW_IBGE,
    RAW_SIH,
    Dimension,
    Table,
    get_fact_dimensions,
)
from burdenmart.study import SMOKING, Study

# Attributes shared by both facts. `no_uf` is the state of residence; the facility's state
# is aliased to `uf_cnes`.
CONFORMED_ATTRIBUTES = (*CALENDAR.attributes, *LOCALITY.attributes)
_FACILITY_COLUMN_ALIASES = {"no_uf": "uf_cnes"}
# Attributes that can be derived from an admission record without a census lookup.
_RECORD_ATTRIBUTES = (*CALENDAR.attributes, *PATIENT.attributes, *DIAGNOSIS.attributes)


class Star(ABC):
    """Query interface for both facts. Rows may have any grain that rolls up to the requested attributes."""

    @abstractmethod
    def admissions(
        self, *columns: str, states: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the requested attributes and measures of the admission fact.

        `states` is a filter pushdown hint on state of residence; callers must still apply the filter.
        """

    @abstractmethod
    def population(self, *columns: str) -> DataFrame:
        """Return the requested attributes and measure of the population fact."""


def open_star(spark: SparkSession, data_dir: str, study: Study = SMOKING) -> Star:
    """Open the star schema stored in `data_dir`, falling back to one computed from staging.

    A stored star must match this study and be up to date with staging. The population fact has no
    year filter because the estimates cover the default study's years; for a study with different
    years, the star is filtered so that only those years' population is counted.
    """
    store = Store(spark, data_dir)
    if all(store.exists(fact) for fact in FACTS):
        require_fresh_facts(store, FACTS, study)
        star = StoredStar(store)
    else:
        star = StagedStar(store.read(RAW_SIH), store.read(RAW_IBGE), study)
    return (
        star
        if study.years == SMOKING.years
        else SlicedStar(star, {"nu_ano": study.years})
    )


def stored_dimensions(
    store: Store, dimensions: Sequence[Dimension]
) -> dict[Dimension, Lookup]:
    """Load the stored dimensions as lookups, with size statistics for joins."""

    def load_lookup(dimension: Dimension) -> Lookup:
        return Lookup.of_stored(store.read(dimension))

    lookups = run_concurrently(
        store.spark, *(partial(load_lookup, dimension) for dimension in dimensions)
    )
    return dict(zip(dimensions, lookups))


@dataclass(frozen=True)
class StoredStar(Star):
    """A star schema backed by the warehouse tables in a store."""

    store: Store

    def admissions(
        self, *columns: str, states: Sequence[str] | None = None
    ) -> DataFrame:
        return self.describe(self.store.read(ADMISSION_FACT), ADMISSION_FACT, columns)

    def population(self, *columns: str) -> DataFrame:
        return self.describe(self.store.read(POPULATION_FACT), POPULATION_FACT, columns)

    def describe(self, df: DataFrame, fact: Table, columns: Sequence[str]) -> DataFrame:
        """Select `columns` for the given fact rows, joining only the dimensions that provide them."""
        renames_by_dim = {
            dimension: {dimension.key: dimension.fact_key}
            | (_FACILITY_COLUMN_ALIASES if dimension is FACILITY else {})
            for dimension in get_fact_dimensions(fact)
        }
        required_dims = [
            dimension
            for dimension, renames in renames_by_dim.items()
            if any(renames.get(name, name) in columns for name in dimension.attributes)
        ]
        for dimension, lookup in stored_dimensions(self.store, required_dims).items():
            df = join_lookup(
                df, lookup.rename(renames_by_dim[dimension]), [dimension.fact_key]
            )
        return df.select(*columns)


@dataclass(frozen=True)
class StagedStar(Star):
    """Computes the same results as a build directly from staging, without surrogate keys or stored facts."""

    staged_admissions: DataFrame
    census: DataFrame
    study: Study

    def admissions(
        self, *columns: str, states: Sequence[str] | None = None
    ) -> DataFrame:
        eligible_df = eligible_admissions(self.staged_admissions, self.study)
        if states is not None:
            localities = self._members[LOCALITY].where(
                F.col("no_uf").isin(list(states))
            )
            eligible_df = join_lookup(
                eligible_df, localities, ["cd_municipio"], "left_semi"
            )
        if "vl_total" in columns:
            # Cost is rounded per fact row, so it is the only measure that requires the fact's grain.
            df = self._with_attributes(
                aggregate_gross_totals(eligible_df), [*columns, "nu_fap"]
            )
            df = with_attributable_cost(df)
        else:
            record_cols = [name for name in columns if name in _RECORD_ATTRIBUTES]
            grain = [*record_cols, "cd_municipio", "cd_cnes"]
            df = aggregate_gross_totals(
                self._with_attributes(eligible_df, record_cols), grain
            )
        # Join even if no label is requested: a code with several members fans out to each of them.
        df = join_lookup(df, self._members[LOCALITY], ["cd_municipio"])
        df = join_lookup(
            df, self._members[FACILITY].rename(_FACILITY_COLUMN_ALIASES), ["cd_cnes"]
        )
        return df.select(*columns)

    def population(self, *columns: str) -> DataFrame:
        calendar = calendar_members(self._codes[CALENDAR])
        return monthly_population(
            self.census, calendar, self._members[LOCALITY]
        ).select(*columns)

    @cached_property
    def _codes(self) -> dict[Table, DataFrame]:
        return observed_codes(self.staged_admissions, [CALENDAR, LOCALITY, FACILITY])

    @cached_property
    def _members(self) -> dict[Dimension, Lookup]:
        codes = self._codes
        lookups = run_concurrently(
            self.census.sparkSession,
            lambda: Lookup.of(locality_members(codes[LOCALITY], self.census)),
            lambda: Lookup.of(facility_members(codes[FACILITY], self.census)),
        )
        return dict(zip((LOCALITY, FACILITY), lookups))

    def _with_attributes(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        column_builders = {
            "no_mes": lambda: month_name("nu_mes"),
            "nu_trimestre": lambda: month_quarter("nu_mes"),
            "desc_faixa_etaria": lambda: age_band("nu_idade", self.study.min_age),
            "desc_doenca": lambda: disease_group("cd_cid", self.study.rules),
            "nu_fap": lambda: attributable_fraction("cd_cid", self.study.rules),
        }
        return df.withColumns(
            {
                name: build()
                for name, build in column_builders.items()
                if name in columns
            }
        )


@dataclass(frozen=True)
class SlicedStar(Star):
    """A star schema filtered by attribute values. Each filter applies only to facts with that attribute."""

    star: Star
    slicers: Mapping[str, Sequence]

    def admissions(
        self, *columns: str, states: Sequence[str] | None = None
    ) -> DataFrame:
        required_cols = dict.fromkeys([*columns, *self.slicers])
        df = self.star.admissions(
            *required_cols, states=self.slicers.get("no_uf", states)
        )
        return self._sliced(df).select(*columns)

    def population(self, *columns: str) -> DataFrame:
        required_cols = dict.fromkeys(
            [*columns, *(name for name in self.slicers if name in CONFORMED_ATTRIBUTES)]
        )
        return self._sliced(self.star.population(*required_cols)).select(*columns)

    def _sliced(self, df: DataFrame) -> DataFrame:
        for name in self.slicers.keys() & df.columns:
            df = df.where(F.col(name).isin(list(self.slicers[name])))
        return df
