"""Check that full-table jobs avoid unnecessary reads and shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from burdenmart.plans.reports.dashboards import report_severity, report_trend
from burdenmart.plans.warehouse.build import build_warehouse
from tests.plan_checks import explain_plan


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args):
        plans[path] = explain_plan(writer._df, "formatted")
        original_write(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def columns_read(plan, table):
    """Return the set of columns read by each scan of the table."""
    schemas = re.findall(
        rf"/{table}\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_build_scans_staging_twice_and_uses_broadcast_joins(
    spark, dirty_dir, store, written
):
    build_warehouse(spark, dirty_dir, store.root)
    scans = [
        columns
        for plan in written.values()
        for columns in columns_read(plan, "raw_sih")
    ]
    assert len(scans) == 2
    assert not any(columns & {"nasc", "dt_inter", "diag_secun"} for columns in scans)
    fact_operators = operators(written[f"{store.root}/f_internacao.parquet"])
    assert fact_operators.count("BroadcastHashJoin") == 5
    # One shuffle aggregates to the fact grain; the other repartitions by month to limit file count.
    assert fact_operators.count("Exchange") == 2


def test_report_without_cost_prunes_fact_grain_columns(spark, dirty_dir):
    (columns,) = columns_read(
        explain_plan(report_severity(spark, dirty_dir), "formatted"), "raw_sih"
    )
    assert not columns & {"val_tot", "sexo", "raca_cor"}


def test_report_without_stored_star_scans_staging_twice(spark, dirty_dir, written):
    plans = [
        explain_plan(report_trend(spark, dirty_dir), "formatted"),
        *written.values(),
    ]
    assert sum(len(columns_read(plan, "raw_sih")) for plan in plans) == 2
