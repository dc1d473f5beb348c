"""Seeded random tables covering edge cases. All data, including corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from burdenmart.sources.tables import FRACTION_RULES
from tests.builders import (
    make_admission,
    make_response_body,
    make_estimate,
    make_file_entry,
    number,
    make_payloads,
)

BAD_NUMBERS = [
    None,
    "",
    "  ",
    "N/D",
    "4.5",
    "1e2",
    "\t7",
    "7\n",
    "٧",
    "1234567890",
    "- 1",
    "7\xa0",
]
BAD_DATES = [
    None,
    "",
    "20130229",
    "20110431",
    "18991231",
    "21000101",
    "2011011",
    " 20110105",
]
MUNICIPALITY_CODES = [
    "320001",
    "320002",
    "350001",
    "310001",
    "530010",
    "530020",
    "999999",
    "330001",
]
DIAGNOSES = ["C340", "J449", "I219", "I64", "F172", "K359", "C329", "C15"]
LOAD_TIMESTAMPS = [
    datetime(2012, 3, 1),
    datetime(2016, 3, 1),
    datetime(2018, 5, 1),
    datetime(2022, 1, 9),
]

DIRTY_VALUES = {
    "n_aih": [None, "", "0" * 13, "123", number(1) + "\n"],
    "uf_zi": [None, ""],
    "ano_cmpt": [*BAD_NUMBERS, "2010", "2022", "+2015", " 2012 ", "-1", "999999999"],
    "mes_cmpt": [*BAD_NUMBERS, "1", " 1", "13", "0", "-3"],
    "munic_res": [None, "", "3", "32000", "3200019", "530", "320001 "],
    "munic_mov": [None, "", "530999", "777777"],
    "sexo": [None, "", "2", " 1", "M"],
    "nasc": [*BAD_DATES, "19760229", "20300101"],
    "idade": [*BAD_NUMBERS, "34", "35", " 80", "999", "-40", "999999999"],
    "cod_idade": [None, "", "2", "5"],
    "raca_cor": [None, "", "1", "99"],
    "dias_perm": [*BAD_NUMBERS, "0", "-1", "800", "999999999"],
    "morte": [*BAD_NUMBERS, " 1", "9", "-1"],
    "diag_princ": [
        None,
        "",
        "C1",
        "C0A",
        "c340",
        " C340",
        "I7",
        "Ç34",
        "😀01",
        "C34.1",
    ],
    "diag_secun": [None, "", "f172", "J44 C34", "C1"],
    "val_tot": [
        *BAD_NUMBERS,
        "0",
        "-0.50",
        "0.50",
        "1,50",
        "1.",
        ".5",
        "1.005",
        "999999999.99",
    ],
    "cnes": [None, "", "12"],
    "dt_inter": [
        *BAD_DATES,
        "20101228",
        "20211230",
        "20990101",
        "20120229",
        "20110228",
    ],
}
# Response bodies that are not exactly one well-formed JSON array of objects.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>down</html>",
    '{"V": "1"}',
    '[{"V": "1"}',
    '[{"V": "1"}] x',
    '[{"V": "1"}][{}]',
    '[{"V": "1"}],[{}]',
    "[{}],[]]",
    "[{'V': '1'}]",
    '[{"V": NaN}]',
    '[{"V": "1",}]',
    "[{}, null]",
    "[{}, 5]",
    "[[{}]]",
    '["header", {}]',
]


def make_dirty_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    staged = [
        _random_admission(rng, [2011, 2012, 2015, 2016, 2019, 2021])
        for _ in range(1200)
    ]
    staged += [
        row | {"data_carga": rng.choice(LOAD_TIMESTAMPS)}
        for row in rng.sample(staged, 200)
    ]
    staged += [
        make_admission(data_carga=LOAD_TIMESTAMPS[index % 2])
        for index in range(len(staged) // 2)
    ]
    reissued = [row for row in staged if row["ano_cmpt"] in ("2011", "2012")][:400]
    reissued = [row | _random_dirty_fields(rng, 0.02) for row in reissued]
    landed = [
        *reissued,
        *(_random_admission(rng, [2010, 2011, 2012, 2013]) for _ in range(400)),
    ]
    new_estimates = _estimates(rng)
    return {
        "raw_sih": staged,
        "raw_ibge": _estimates(rng),
        "sih_landing": [_with_file_columns(rng, row) for row in landed],
        "sih_files": _file_list(),
        "ibge_payloads": [
            *make_payloads(
                [make_response_body(make_estimate())],
                [
                    make_response_body(*new_estimates[:30]),
                    make_response_body(*new_estimates[30:]),
                    "[]",
                    " [ {} ]\n",
                    '[{}, {"v": "1"}]',
                ],
                [make_response_body(make_estimate()), *MALFORMED_BODIES],
            ),
            {"payload_id": 1, "fetch_id": 4, "http_status": 503, "body": "[]"},
            {"payload_id": 2, "fetch_id": 5, "http_status": None, "body": None},
        ],
        "fraction_rules": _fraction_rules(),
    }


def _random_admission(rng: random.Random, years: list[int]) -> dict:
    year = rng.choice(years)
    month = rng.choice([1, 2, 3, 4, 7, 12])
    admission_date = date(year, month, 1) + timedelta(days=rng.randint(-70, 35))
    return make_admission(
        n_aih=number(rng.randint(1, 300), issue_year=year % 100),
        ano_cmpt=str(year),
        mes_cmpt=f"{month:02}",
        munic_res=rng.choice(MUNICIPALITY_CODES),
        munic_mov=rng.choices(MUNICIPALITY_CODES, weights=[30, 9, 5, 3, 2, 1, 1, 0])[0],
        sexo=rng.choice("13"),
        nasc=rng.choice(["19500615", "19770301", "19400101"]),
        idade=rng.choice(["39", "40", "60", "79"]),
        raca_cor=rng.choice(["01", "03", "05"]),
        dias_perm=str(rng.randint(0, 40)),
        morte=rng.choice("00001"),
        diag_princ=rng.choice(DIAGNOSES),
        diag_secun=rng.choice(["0000", *DIAGNOSES]),
        val_tot=f"{rng.lognormvariate(6, 1.5):.{rng.randint(0, 2)}f}",
        cnes=f"{rng.randint(1, 14):07}",
        dt_inter=f"{admission_date:%Y%m%d}",
        data_carga=rng.choice(LOAD_TIMESTAMPS),
    ) | _random_dirty_fields(rng, 0.1)


def _random_dirty_fields(rng: random.Random, probability: float) -> dict:
    return {
        name: rng.choice(values)
        for name, values in DIRTY_VALUES.items()
        if rng.random() < probability
    }


def _with_file_columns(rng: random.Random, row: dict) -> dict:
    years = {str(year): year for year in range(2010, 2014)}
    months = {f"{month:02}": month for month in range(1, 13)}
    return row | {
        "file_group": rng.choices(["RD", "RJ"], weights=[9, 1])[0],
        "file_uf": rng.choice(["ES", "SP", "XX"]),
        "file_year": years.get(row["ano_cmpt"], 2011),
        "file_month": months.get(row["mes_cmpt"], 1) if rng.random() < 0.9 else 7,
        "uti_mes_to": rng.choice(["0", "0", "3", " 12", "-1", "x", None]),
    }


def _file_list() -> list[dict]:
    invalid_overrides = {
        (2011, 2, "SP"): {"damaged": True},
        (2011, 3, "ES"): {"field_names": None},
        (2012, 3, "ES"): {"field_names": ["N_AIH", None]},
        (2012, 3, "SP"): {"field_names": None},
    }
    return [
        make_file_entry(month, year, uf, **invalid_overrides.get((year, month, uf), {}))
        for year in range(2010, 2014)
        for month in (1, 2, 3, 5, 7, 12)
        for uf in ("ES", "SP")
    ] + [make_file_entry(1, file_group="RJ", file_name="rejected", damaged=True)]


def _estimates(rng: random.Random) -> list[dict]:
    names_by_code = {
        "3200019": ["Alvora - ES"],
        "3200027": ["São Brás - ES", "São Brás - ES", " São Brás - ES "],
        "3500014": ["Vila-Nova - SP", "Vila-Nova - SP", "Vila-Nova - MG - antiga"],
        "3500015": ["Vila-Nova - SP"],
        "3100012": ["Sem Separador", None, "Alvora - MG"],
        "5300108": ["Outro Nome - GO"],
        "4100010": ["Sem Pacientes - PR"],
        "": [" - "],
        None: ["Sem Código - AC"],
    }
    rows = [
        make_estimate(code, rng.choice(names), str(year), str(rng.randint(1, 9) * 1200))
        for code, names in names_by_code.items()
        for year in range(2010, 2023)
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    dirty_overrides = [{"v": v} for v in ("...", "-", None, "0", " 77 ")] + [
        {"d2c": None},
        {"d2c": "x"},
    ]
    rows = [
        row | rng.choice(dirty_overrides) if rng.random() < 0.25 else row
        for row in rows
    ]
    return [*rows, make_estimate("3300011", "Vazia - RJ", "2011", "0")]


def _fraction_rules() -> list[dict]:
    rules = [
        ("narrow", "C34", "C34", "1", 40, 60, Decimal("0.90")),
        ("narrow", "C00", "C99", None, None, 79, Decimal("0.33")),
        ("narrow", "I20", "J99", "3", 60, None, Decimal("0.00")),
        ("wide", "", "😀99", None, None, None, Decimal("0.01")),
        ("wide", "C34", "C34", None, None, None, Decimal("1.00")),
        ("reversed", "J44", "C00", None, None, None, Decimal("0.50")),
    ]
    return [
        dict(zip(FRACTION_RULES.columns, (index, *rule)))
        for index, rule in enumerate(rules)
    ]
