"""End-to-end pipeline: stage a delivery, build the star schema and compute indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burdenmart.plans.ingest.delivery import stage_delivery
from burdenmart.plans.reports import measures as m
from burdenmart.plans.warehouse.build import StarBuilder
from burdenmart.plans.warehouse.star import StoredStar
from burdenmart.sources.landing import Selection
from burdenmart.sources.store import Store
from burdenmart.sources.tables import FACTS
from burdenmart.study import SMOKING, Study


def delivery_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    selection: Selection = Selection(),
    study: Study = SMOKING,
) -> DataFrame:
    """Stage a delivery, rebuild the star schema from it, and return indicators by year and state.

    Skipped months and invalid population fetches are logged and recorded in the store's load
    logs; the star schema is built from the data that was staged successfully.
    """
    store = Store(spark, store_dir)
    stage_delivery(data_dir, store, selection, study)
    StarBuilder(store.root, store, study).replace_facts(FACTS, keep_keys=False)
    indicators = [*m.TOTALS, m.person_years, m.admission_rate, m.cost_per_capita]
    return m.drill_across(StoredStar(store), ["nu_ano", "no_uf"], indicators)
