"""Load fact tables against separately maintained dimensions that must not be modified."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import sum_money
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.rows import aggregate_to_grain, union_batches
from burdenmart.plans.ingest.delivery import stage_delivery
from burdenmart.plans.warehouse.build import StarBuilder, star_totals
from burdenmart.plans.warehouse.facts import (
    eligible_admissions,
    find_unmatched_admissions,
)
from burdenmart.plans.warehouse.star import stored_dimensions
from burdenmart.session import run_concurrently
from burdenmart.sources.landing import Selection
from burdenmart.sources.store import Store
from burdenmart.sources.tables import DIMENSIONS, FACTS
from burdenmart.study import SMOKING, Study

_COUNT_COLUMNS = ("n_unmatched", "n_fact_rows", "n_population_rows")


def facts_from_stored_dimensions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    selection: Selection = Selection(),
    study: Study = SMOKING,
) -> DataFrame:
    """Stage a delivery, rebuild the facts using only stored members, and return monthly totals.

    `n_unmatched` counts the admissions excluded by a failed dimension lookup;
    `refresh_fact_months` would add the missing members and load them. Any dimension missing from
    the store is first built from the staging tables in `data_dir`.
    """
    store = Store(spark, store_dir)
    bootstrap_builder = StarBuilder(data_dir, store, study)
    if missing_dims := bootstrap_builder.absent_dimensions():
        bootstrap_builder.replace_dimensions(missing_dims)
    stage_delivery(data_dir, store, selection, study)
    builder = StarBuilder(store.root, store, study)
    dimensions, *_ = run_concurrently(
        spark,
        partial(stored_dimensions, store, DIMENSIONS),
        *(partial(builder.replace_fact_alone, fact) for fact in FACTS),
    )
    unmatched_df = find_unmatched_admissions(
        eligible_admissions(builder.admissions(), study), dimensions
    )
    return aggregate_to_grain(
        union_batches([star_totals(store, PERIOD_COLUMNS), unmatched_df]),
        PERIOD_COLUMNS,
        {
            **{name: F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS},
            "admissions": F.sum("admissions"),
            "deaths": F.sum("deaths"),
            "cost": sum_money("cost"),
            "population": F.sum("population"),
        },
    )
