"""Test that approximate aggregates match exact results within their documented error bounds."""

from __future__ import annotations

from burdenmart.plans.analyses import summaries
from tests.comparing import query_spec_as_pandas


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, any_dir):
    admissions_pdf = query_spec_as_pandas(
        any_dir, "study_admissions", "diag_princ IS NOT NULL"
    )
    groups = {
        (*key, measure): group_pdf[column].dropna().astype(float)
        for key, group_pdf in admissions_pdf.groupby(["nu_ano", "desc_doenca"])
        for measure, column in (("cost", "gross_cost"), ("stay", "stay_days"))
        if group_pdf[column].notna().any()
    }
    result = summaries.approx_cost_quantiles(spark, any_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(groups)
    for row in result:
        values, n = groups[row[:3]], row.n_values
        assert n == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in summaries.QUANTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).sum() <= (quantile + 0.001) * n + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * n - 1


def test_approx_distinct_counts_are_within_five_percent_in_every_subtotal(
    spark, any_dir
):
    admissions_pdf = query_spec_as_pandas(
        any_dir, "study_admissions", "n_aih IS NOT NULL AND munic_res IS NOT NULL"
    )
    groups = {}
    for year, municipality, n_aih in zip(
        admissions_pdf.nu_ano, admissions_pdf.munic_res, admissions_pdf.n_aih
    ):
        for key in (
            (year, municipality[:2]),
            (year, None),
            (None, municipality[:2]),
            (None, None),
        ):
            groups.setdefault(key, []).append(n_aih)
    result = summaries.approx_distinct_admissions(spark, any_dir).collect()
    assert len(result) == len(groups)
    for year, state, n_records, estimate in result:
        aih_numbers = groups[year, state]
        assert n_records == len(aih_numbers)
        assert abs(estimate - len(set(aih_numbers))) <= max(
            3, 0.05 * len(set(aih_numbers))
        )
