"""Apply corrections to staging and the star schema, and compare published totals before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.operators.joins import join_null_safe
from burdenmart.plans.ingest.reissues import reload_months
from burdenmart.plans.ingest.staging import drop_repeated_loads, open_staging
from burdenmart.plans.records import read_staged_population
from burdenmart.plans.warehouse.build import StarBuilder, star_totals
from burdenmart.plans.warehouse.refresh import apply_changes
from burdenmart.session import scratch_scope
from burdenmart.sources.landing import Selection
from burdenmart.sources.store import Store
from burdenmart.sources.tables import (
    BIGINT,
    FACTS,
    INT,
    RAW_IBGE,
    TEXT,
    TOTAL_MONEY,
    Table,
)
from burdenmart.study import SMOKING, Study

_GROUP_COLUMNS = {"nu_ano": INT, "nu_mes": INT, "no_uf": TEXT}
_MEASURE_COLUMNS = {
    "admissions": BIGINT,
    "deaths": BIGINT,
    "cost": TOTAL_MONEY,
    "population": BIGINT,
}

PREVIOUS_FIGURES = Table(
    "earlier_figures", {**_GROUP_COLUMNS, **_MEASURE_COLUMNS, "n_fact_rows": BIGINT}
)
RESTATED_FIGURES = Table(
    "restated_figures",
    {
        **_GROUP_COLUMNS,
        **{f"old_{name}": dtype for name, dtype in _MEASURE_COLUMNS.items()},
        **_MEASURE_COLUMNS,
    },
)


def restate_after_corrections(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    selection: Selection = Selection(),
    study: Study = SMOKING,
) -> DataFrame:
    """Correct staging, refresh the star schema, and return old and new totals by month and state.

    Runs `drop_repeated_loads` followed by `reload_months`. Remaining members keep their surrogate
    keys, and only affected admission fact partitions are rewritten. The old totals are persisted
    before any correction, so a rerun after an interruption uses the same baseline. Missing staging
    or warehouse tables are first bootstrapped from `data_dir`.
    """
    store = Store(spark, store_dir)
    builder = StarBuilder(store.root, store, study)
    if not store.recall(PREVIOUS_FIGURES, "awaits_restatement"):
        _bootstrap_star(builder, data_dir)
        baseline_df = star_totals(store, list(_GROUP_COLUMNS))
        store.replace(PREVIOUS_FIGURES, baseline_df, {"awaits_restatement": True})
    drop_repeated_loads(spark, data_dir, store.root)
    reload_months(spark, data_dir, store.root, selection=selection, study=study)
    with scratch_scope(spark):
        apply_changes(builder)
    renames = {name: f"old_{name}" for name in (*_MEASURE_COLUMNS, "n_fact_rows")}
    previous_df = store.read(PREVIOUS_FIGURES).withColumnsRenamed(renames)
    comparison_df = join_null_safe(
        previous_df,
        star_totals(store, list(_GROUP_COLUMNS)),
        list(_GROUP_COLUMNS),
        "full",
    )
    has_admissions = F.greatest("old_n_fact_rows", "n_fact_rows") > 0
    store.replace(RESTATED_FIGURES, comparison_df.where(has_admissions))
    store.remember(PREVIOUS_FIGURES, "awaits_restatement", False)
    return store.read(RESTATED_FIGURES)


def _bootstrap_star(builder: StarBuilder, data_dir: str) -> None:
    store = builder.store
    open_staging(store, data_dir)
    if not store.has(RAW_IBGE):
        store.replace(RAW_IBGE, read_staged_population(store.spark, data_dir))
    if missing_facts := [fact for fact in FACTS if not store.has(fact)]:
        builder.replace_facts(missing_facts)
