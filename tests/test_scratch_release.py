"""Test that jobs with large intermediate tables leave only their result in the shared directory."""

from __future__ import annotations

from pathlib import Path

import pytest

from burdenmart.jobs import JOBS
from burdenmart.session import materialize, releases_scratch, scratch_path

RELEASING_JOBS = [
    "approx_frequent_diagnosis_pairs",
    "care_regions",
    "cost_concentration",
    "cost_outliers",
    "death_risk_model",
    "delivery_changes",
    "expected_final_admissions",
    "facility_cost_effects",
    "facility_reporting_gaps",
    "facility_standardised_mortality",
    "forecast_admissions",
    "municipality_clusters",
    "referral_hub_scores",
    "scenario_costs",
    "smoothed_municipal_rates",
    "unrecognised_codes",
]


@pytest.fixture
def new_tables(spark):
    """Return a function listing the scratch tables created during the test that still exist."""
    scratch_root = Path(scratch_path(spark).removeprefix("file:")).parent
    tables_before = set(scratch_root.iterdir())
    return lambda: {table.name for table in set(scratch_root.iterdir()) - tables_before}


@pytest.mark.parametrize("name", RELEASING_JOBS)
def test_job_cleans_up_all_scratch_tables_except_result(
    spark, sample_dir, new_tables, name
):
    result_df = JOBS[name](spark, sample_dir)
    assert new_tables() == {Path(file).parent.name for file in result_df.inputFiles()}
    assert len(new_tables()) == 1


def test_failed_job_cleans_up_scratch_tables(spark, new_tables):
    @releases_scratch
    def failing_job(spark):
        materialize(spark.range(3))
        raise ArithmeticError

    with pytest.raises(ArithmeticError):
        failing_job(spark)
    assert new_tables() == set()
