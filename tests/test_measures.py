from __future__ import annotations

from decimal import Decimal

import pytest
from burdenmart.plans.reports import measures as m
from burdenmart.plans.reports.dashboards import measure_report, report_geographic
from burdenmart.plans.warehouse.build import build_warehouse
from burdenmart.plans.warehouse.star import open_star
from tests.builders import make_admission, make_estimate, write_tables
from tests.comparing import sorted_rows
from tests.plan_checks import explain_plan


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Build a star schema for a municipality with a population of 12,000.

    It has one male admission in each month of 2011 and three female admissions in January.
    """
    men = [make_admission(mes_cmpt=str(month)) for month in range(1, 13)]
    women = [make_admission(sexo="3", diag_princ="F172", morte="1", dias_perm="10")] * 3
    tables = {"raw_sih": men + women, "raw_ibge": [make_estimate()]}
    return open_star(spark, write_tables(tmp_path_factory.mktemp("town"), **tables))


@pytest.fixture(scope="module")
def stored_dir(spark, dirty_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("star"))
    build_warehouse(spark, dirty_dir, store_dir)
    return store_dir


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        (m.total_cost, Decimal("1236.00")),
        (m.total_admissions, 15),
        (m.total_deaths, 3),
        (m.person_years, 12_000),
        (m.admission_rate, 125),
        (m.mortality_rate, 25),
        (m.lethality, 20),
        (m.mean_stay, 6),
        (m.cost_per_capita, 0.103),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_measure_grand_totals(star, measure, expected):
    assert sorted_rows(measure(star)) == [(expected,)]


def test_population_is_independent_of_sex_and_disease(star):
    female_slice = m.slice_star(star, sexes=["Feminino"], years=[2011], states=["ES"])
    measures = [m.total_admissions, m.person_years]
    assert sorted_rows(m.drill_across(female_slice, ["no_uf"], measures)) == [
        ("ES", 3, 12_000)
    ]
    assert sorted_rows(m.admission_rate(star, ["desc_sexo"])) == [
        ("Feminino", 25),
        ("Masculino", 100),
    ]


def test_unset_slicer_keeps_all_rows_and_empty_slicer_keeps_none(star):
    assert sorted_rows(m.total_admissions(m.slice_star(star))) == [(15,)]
    assert sorted_rows(m.total_admissions(m.slice_star(star, diseases=[]))) == [(None,)]


def test_ad_hoc_report_selects_measures_by_name(spark, data_dir_with):
    data_dir = data_dir_with(
        raw_sih=[make_admission(), make_admission(sexo="3")], raw_ibge=[make_estimate()]
    )
    group_cols = ["no_mes", "uf_cnes"]
    slicers = {"sexes": ["Feminino"]}
    report_df = measure_report(
        spark, data_dir, by=group_cols, measures=["stay_days"], slicers=slicers
    )
    assert sorted_rows(report_df) == [("Janeiro", "ES", 5)]
    with pytest.raises(ValueError, match="unknown measures"):
        measure_report(spark, data_dir, measures=["profit"])


def test_rates_are_dense_ranked_with_nulls_last(spark, data_dir_with):
    municipalities = {
        "320001": (1, "7"),
        "320002": (3, "21"),
        "320003": (1, "8"),
        "320004": (9, "..."),
    }
    data_dir = data_dir_with(
        raw_sih=[
            make_admission(munic_res=code)
            for code, (n, _) in municipalities.items()
            for _ in range(n)
        ],
        raw_ibge=[
            make_estimate(code, f"{code} - ES", v=population)
            for code, (_, population) in municipalities.items()
        ],
    )
    ranked_df = report_geographic(open_star(spark, data_dir), "municipality")
    assert sorted_rows(ranked_df, "no_municipio", "rate_rank") == list(
        zip(municipalities, [1, 1, 2, 3])
    )


def test_stored_star_joins_only_required_dimensions_and_prunes_partitions(
    spark, stored_dir
):
    year_slice = m.slice_star(open_star(spark, stored_dir), years=[2012])
    plan = explain_plan(m.total_cost(year_slice, ["desc_doenca"]), "formatted")
    assert "dynamicpruning" in plan
    assert "d_diagnostico" in plan
    assert "d_paciente" not in plan
    assert "qt_mortes" not in plan
