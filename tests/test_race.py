from __future__ import annotations

from burdenmart.plans.analyses.race import redistribute_unknown_race
from tests.builders import make_admission, make_estimate
from tests.comparing import sorted_rows


def test_redistributes_unknown_race_proportionally_within_stratum(spark, data_dir_with):
    men = [make_admission(raca_cor=race) for race in ("01", "01", "01", "03")]
    men += [make_admission(raca_cor="99", morte="1"), make_admission(raca_cor=None)]
    # The only female record with a known race has no admission number, so it contributes no weight.
    women = [
        make_admission(sexo="3", raca_cor="99"),
        make_admission(sexo="3", raca_cor="02", n_aih=None),
    ]
    data_dir = data_dir_with(raw_sih=men + women, raw_ibge=[make_estimate()])
    columns = (
        "desc_raca",
        "admissions",
        "adjusted_admissions",
        "adjusted_deaths",
        "adjusted_cost",
    )
    assert sorted_rows(redistribute_unknown_race(spark, data_dir), *columns) == [
        ("Branca", 3, 4.5, 0.75, 351.0),
        ("Parda", 1, 1.5, 0.25, 117.0),
        ("Preta", 0, 0.0, 0.0, 78.0),
        ("Sem Informação", 3, 1.0, 0.0, 78.0),
    ]
