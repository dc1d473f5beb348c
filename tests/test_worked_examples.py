"""Edge cases for the analysis and audit jobs, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from burdenmart.jobs import JOBS
from burdenmart.plans.audits.delivery_checks import CLEAN_ADMISSIONS, QUARANTINE
from burdenmart.sources.landing import Delivery
from tests.builders import make_admission, make_estimate, number
from tests.comparing import assert_same_rows, sorted_rows

TWO_MUNICIPALITY_ESTIMATES = [
    make_estimate(),
    make_estimate("3500014", "Vila-Nova - SP"),
]


@pytest.fixture
def run(spark, data_dir_with):
    def run_job(
        job_name,
        admissions,
        *columns,
        estimates=(make_estimate(),),
        rules=(),
        **options,
    ):
        data_dir = data_dir_with(
            raw_sih=admissions, raw_ibge=estimates, fraction_rules=rules
        )
        return sorted_rows(JOBS[job_name](spark, data_dir, **options), *columns)

    return run_job


def make_hospital_stay(dt_inter, days, **overrides):
    return make_admission(dt_inter=dt_inter, dias_perm=str(days), **overrides)


def test_daily_beds_counts_stay_in_each_year_it_spans(run):
    cross_year_stay = make_hospital_stay("20111230", 4)
    stays = [
        cross_year_stay,
        cross_year_stay,
        make_hospital_stay("20120102", 0),
        make_hospital_stay("20101231", 2),
    ]
    assert run("daily_beds", stays, "nu_ano", "bed_days", "peak_beds", "peak_day") == [
        (2011, 3, 1, date(2011, 1, 1)),
        (2012, 3, 2, date(2012, 1, 2)),
    ]


def test_readmissions_include_non_consecutive_stays(run):
    long_stay = make_hospital_stay("20110101", 59)
    nested_stay = make_hospital_stay("20110105", 1)
    stay_after_30_day_gap = make_hospital_stay("20110331", 0)
    stay_after_31_day_gap = make_hospital_stay("20110501", 0, morte="1")
    stays = [long_stay, nested_stay, stay_after_30_day_gap, stay_after_31_day_gap]
    assert run("probable_readmissions", stays, "n_stays", "n_readmitted") == [(3, 1)]


def test_transfers_and_nested_stays_merge_into_one_episode(run):
    stays = [
        make_hospital_stay("20110101", 20),
        make_hospital_stay("20110105", 1),
        make_hospital_stay("20110122", 3),
        make_hospital_stay("20110127", 2),
    ]
    assert run("episodes_of_care", stays, "n_stays", "n_episodes", "mean_days") == [
        (4, 2, 13)
    ]


def test_cost_concentration_splits_ties_at_percentile_cutoff(run):
    rows = [
        make_admission(val_tot=cost) for cost in ["10"] * 3 + ["1"] * 10 + ["0", "-5"]
    ]
    ((n_rows, top_1_share, top_10_share, gini),) = run(
        "cost_concentration", rows, "n_rows", "top_1_share", "top_10_share", "gini"
    )
    assert (n_rows, top_1_share, top_10_share) == (13, 0.25, 0.5)
    assert gini == pytest.approx(3 * 10 * 9 / (13 * 40))


def test_cost_outliers_must_exceed_upper_fence_and_meet_min_group_size(run):
    costs = ["100"] * 9 + ["200"] * 9 + ["500", "500.01"]
    large_group = [make_admission(val_tot=cost) for cost in costs]
    small_group = [
        make_admission(val_tot=cost, diag_princ="J449") for cost in costs[1:]
    ]
    ((category, upper_fence),) = run(
        "cost_outliers", large_group + small_group, "category", "upper_fence"
    )
    assert (category, upper_fence) == ("C34", 500)


def test_care_regions_link_only_to_higher_volume_municipalities(run):
    flow_counts = {(1, 2): 2, (1, 3): 2, (2, 4): 1, (4, 4): 5, (4, 3): 1}
    rows = [
        make_admission(munic_res=f"32000{origin}", munic_mov=f"32000{destination}")
        for (origin, destination), n in flow_counts.items()
        for _ in range(n)
    ]
    assert run("care_regions", rows) == [
        ("320001", 0, "320002", "320004", 2),
        ("320002", 2, "320004", "320004", 1),
        ("320003", 3, None, "320003", 0),
        ("320004", 6, None, "320004", 0),
    ]


def test_seasonal_index_does_not_zero_fill_unreported_months(run):
    rows = [make_admission(mes_cmpt="1")] * 3 + [
        make_admission(mes_cmpt="7", diag_princ="J449")
    ]
    assert run("seasonal_index", rows, "desc_doenca", "nu_mes", "seasonal_index") == [
        ("Câncer de Pulmão", 1, 2.0),
        ("Câncer de Pulmão", 7, 0.0),
        ("DPOC", 1, 0.0),
        ("DPOC", 7, 2.0),
    ]


def test_cost_change_decomposes_into_volume_price_and_mix(run):
    def make_year_admissions(ano_cmpt, *costs):
        unrelated_admission = make_admission(ano_cmpt=ano_cmpt, diag_princ="K359")
        return [
            unrelated_admission,
            *(
                unrelated_admission | {"diag_princ": "F172", "val_tot": cost}
                for cost in costs
            ),
        ]

    rows = make_year_admissions("2011", "100") + make_year_admissions(
        "2012", "110", "110", "110"
    )
    assert run("cost_change_breakdown", rows) == [("ES", 2012, 230, 100, 30, 100)]


def test_expected_admissions_adjust_recent_month_for_reporting_lag(run):
    historical_rows = [
        make_admission(mes_cmpt="1"),
        *[make_admission(mes_cmpt="2")] * 3,
    ]
    recent_rows = [
        make_admission(dt_inter="20120610", ano_cmpt="2012", mes_cmpt=month)
        for month in "667"
    ]
    assert run(
        "expected_final_admissions", historical_rows + recent_rows, as_of="2012-06-30"
    ) == [
        (date(2011, 1, 1), 17, 4, 0, 1.0, 4.0),
        (date(2012, 6, 1), 0, 2, 1, 0.25, 8.0),
    ]


def test_reporting_gaps_include_only_high_volume_facilities_and_staged_months(run):
    high_volume_rows = [
        make_admission(n_aih=number(n), mes_cmpt=month)
        for month in "15"
        for n in range(10)
    ]
    low_volume_rows = [
        make_admission(cnes="0000002", mes_cmpt=month) for month in "246"
    ]
    assert run("facility_reporting_gaps", high_volume_rows + low_volume_rows) == [
        ("0000001", date(2011, 1, 1), date(2011, 5, 1), 2, 10.0),
        ("0000001", date(2011, 5, 1), None, 1, 5.0),
    ]


def test_normalisation_resolves_some_unrecognised_codes(run):
    rows = [
        make_admission(sexo="M", raca_cor="3", diag_princ=" j449"),
        make_admission(diag_princ="K359"),
    ]
    assert run("unrecognised_codes", rows) == [
        ("diag_princ", " j449", 1, "DPOC"),
        ("raca_cor", "3", 1, "Parda"),
        ("sexo", "M", 1, None),
    ]


def test_expected_admissions_account_for_multi_year_reporting_lag(run):
    historical_rows = [make_admission(), make_admission(ano_cmpt="2013")]
    recent_rows = [
        make_admission(dt_inter="20200610", ano_cmpt="2020", mes_cmpt="6")
    ] * 3
    totals = run(
        "expected_final_admissions",
        historical_rows + recent_rows,
        "age_months",
        "expected_total",
    )
    assert totals == [(18, 6.0), (131, 2.0)]


def test_reporting_gap_is_open_ended_when_facility_stops_reporting(run):
    inactive_facility_rows = [
        make_admission(mes_cmpt=month) for month in "12" for _ in range(50)
    ]
    active_facility_rows = [
        make_admission(cnes="0000002", mes_cmpt=month) for month in "12345678"
    ]
    assert run(
        "facility_reporting_gaps", inactive_facility_rows + active_facility_rows
    ) == [("0000001", date(2011, 2, 1), None, 6, 300.0)]


def test_episodes_ignore_placeholder_length_of_stay_and_end_at_death(run):
    stays = [
        make_hospital_stay("20110101", 9999),
        make_hospital_stay("20150101", 4),
        make_hospital_stay("20200101", 9, morte="1"),
    ]
    stays += [make_hospital_stay("20200102", 1), make_hospital_stay("20200106", 2)]
    columns = ["admission_year", "n_episodes", "n_fatal", "mean_days"]
    assert run("episodes_of_care", stays, *columns) == [
        (2011, 1, 0, None),
        (2015, 1, 0, 4),
        (2020, 3, 1, 4),
    ]


def test_scenario_costs_apply_matching_rule_with_lowest_id(run):
    lung_cancer_rule = {
        "scenario": "s",
        "first_category": "C33",
        "last_category": "C34",
    }
    rules = [
        lung_cancer_rule | {"rule_id": 2, "fraction": Decimal("0.50")},
        lung_cancer_rule
        | {"rule_id": 1, "fraction": Decimal("0.25"), "sexo": "3", "max_age": 60},
    ]
    female_rows = [
        make_admission(sexo="3", morte="1"),
        make_admission(sexo="3", idade="61"),
    ]
    rows = [*female_rows, make_admission(), make_admission(diag_princ="J449")]
    assert run("scenario_costs", rows, rules=rules) == [
        ("s", 2011, 4, 3, 1.25, 0.25, 125)
    ]


def test_cube_splits_admissions_but_not_population_by_sex(run):
    rows = [make_admission(), make_admission(), make_admission(sexo="3")]
    cells = run(
        "slicer_cube", rows, "desc_sexo", "admissions", "person_years", "admission_rate"
    )
    expected_by_sex = [
        ("Feminino", 1, 1000, 100),
        ("Masculino", 2, 1000, 200),
        (None, 3, 1000, 300),
    ]
    assert cells == [cell for cell in expected_by_sex for _ in range(8)]


def test_rolling_window_drops_month_after_twelve_calendar_months(run):
    rows = [make_admission(), make_admission(), make_admission(mes_cmpt="2")]
    windows = run("rolling_twelve_months", rows)
    assert len(windows) == 121
    assert windows[:3] == [
        ("ES", 2011, 12, 3, 2000, 150),
        ("ES", 2012, 1, 1, 1000, 100),
        ("ES", 2012, 2, 0, 0, None),
    ]


def test_smoothed_rates_shrink_towards_national_rate(run):
    rows = [make_admission()] * 9 + [make_admission(munic_res="350001")]
    rates = run(
        "smoothed_municipal_rates",
        rows,
        "crude_rate",
        "smoothed_rate",
        estimates=TWO_MUNICIPALITY_ESTIMATES,
    )
    # The national mean is 500, and each crude rate has a weight of (16 - 5) / 16.
    assert rates == [pytest.approx((100, 225)), pytest.approx((900, 775))]


def test_trend_excludes_years_without_population(run):
    counts_by_year = {"2011": 1, "2012": 2, "2013": 50, "2014": 4}
    rows = [
        make_admission(ano_cmpt=year)
        for year, n in counts_by_year.items()
        for _ in range(n)
    ]
    estimates = [make_estimate(d2c=year) for year in ("2011", "2012", "2014")]
    trend = run(
        "municipal_trend_slopes",
        rows,
        "n_years",
        "mean_rate",
        "slope",
        estimates=estimates,
    )
    assert trend == [pytest.approx((3, 700 / 3, 100))]


def test_top_facilities_break_ties_by_code_and_report_share_of_total_cost(run):
    rows = [make_admission(cnes=code, diag_princ="F172") for code in "KJIHGFEDCBA"]
    rows.append(make_admission(cnes="Z", diag_princ="F172", val_tot="900"))
    top_facilities = run("top_facilities", rows, "cost_rank", "cd_cnes", "cost_share")
    assert top_facilities == [
        (1, "Z", 0.45),
        *((rank, code, 0.05) for rank, code in enumerate("ABCDEFGHI", 2)),
    ]


def test_interstate_flows_report_shares_of_residents_and_treated_patients(run):
    interstate_admission = make_admission(munic_mov="350001", cnes="SP")
    sp_residence = {"munic_res": "350001"}
    rows = [make_admission()] * 3 + [
        interstate_admission,
        interstate_admission | sp_residence,
    ]
    columns = ["no_uf", "uf_cnes", "cost", "share_of_residents", "share_of_treated"]
    assert run(
        "interstate_flows", rows, *columns, estimates=TWO_MUNICIPALITY_ESTIMATES
    ) == [
        ("ES", "ES", 234, 0.75, 1),
        ("ES", "SP", 78, 0.25, 0.5),
        ("SP", "SP", 78, 1, 0.5),
    ]


def test_admissions_without_parseable_population_estimate_count_as_uncovered(run):
    estimates = [
        make_estimate(),
        make_estimate(),
        make_estimate("3200027", "Brejal - ES", v="..."),
    ]
    rows = [make_admission()] * 3 + [make_admission(munic_res="320002")]
    assert run("population_coverage", rows, estimates=estimates) == [
        ("ES", 2011, 4, 1, 2, 1, 0.25)
    ]


def test_expected_deaths_adjust_for_facility_case_mix(run):
    lung_cancer_rows = [
        make_admission(cnes=cnes, morte=died) for cnes, died in ("A1", "A1", "B0", "B0")
    ]
    heart_disease_rows = [
        make_admission(cnes="B", diag_princ="I219", morte=died) for died in "10009"
    ]
    assert run(
        "facility_standardised_mortality", lung_cancer_rows + heart_disease_rows
    ) == [
        ("A", 2, 2, 1, 2),
        ("B", 6, 1, 2, 0.5),
    ]


def test_attributable_burden_weights_every_measure(run):
    heart_disease_admission = make_admission(diag_princ="I219", cnes=None)
    (row,) = run(
        "attributable_burden",
        [
            heart_disease_admission,
            heart_disease_admission | {"morte": "1", "val_tot": "?"},
        ],
    )
    assert row[2:] == (2, 1, 10, 100, 0.5, 0.25, 2.5, 25)


def test_years_of_life_lost_counts_only_deaths_below_age_limit(run):
    rows = [
        make_admission(diag_princ="I219", morte="1", idade=age)
        for age in ("50", "78", "80")
    ]
    (row,) = run("years_of_life_lost", [*rows, make_admission()])
    assert row[3:] == (2, 32, 0.5, 8)


def test_flags_population_estimates_with_conflicts_or_large_annual_changes(run):
    yearly_populations = [
        (2011, 1000),
        (2012, 1050),
        (2013, 2100),
        (2015, 9000),
        (2016, 9000),
        (2016, 8999),
    ]
    estimates = [
        make_estimate(d2c=str(year), v=str(population))
        for year, population in yearly_populations
    ]
    flagged_rows = run(
        "suspect_population_estimates", [], "nu_ano", "change", estimates=estimates
    )
    assert flagged_rows == [(2013, 100), (2016, 0)]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, dirty_dir, store):
    JOBS["quarantine_admissions"](spark, dirty_dir, store.root)
    clean_df = store.read(CLEAN_ADMISSIONS)
    quarantined_df = store.read(QUARANTINE).drop("reasons")
    assert not clean_df.isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(clean_df.union(quarantined_df), Delivery(spark, dirty_dir).rows())
