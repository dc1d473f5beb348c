from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from burdenmart import SMOKING, DiseaseRule, Study
from burdenmart.functions import codes, labels
from tests.builders import evaluate_column_function


def test_smoking_study_has_47_categories_in_12_groups_plus_other():
    assert len(SMOKING.categories) == 47
    assert len(SMOKING.diseases) == 13
    assert SMOKING.diseases[-1] == "Outros"


def test_study_loads_from_json():
    text = """{"min_age": 18, "rules": [
        {"first": "K70", "last": "K71", "disease": "Liver", "fraction": 0.35}]}"""
    study = Study.from_json(text)
    assert study == Study(
        (DiseaseRule("K70", "K71", "Liver", Decimal("0.35")),), min_age=18
    )
    assert study.categories == ["K70", "K71"]


@pytest.mark.parametrize("fraction", ["1.01", "-0.1", "0.355"])
def test_rejects_fraction_outside_warehouse_range_or_scale(fraction):
    with pytest.raises(ValueError, match="fraction"):
        DiseaseRule("K70", "K70", "Liver", Decimal(fraction))


def test_prefixes_match_exactly(spark):
    def is_smoking_related(code):
        return codes.has_prefix(code, SMOKING.categories)

    assert all(
        evaluate_column_function(
            spark, is_smoking_related, ["C00", "C149", "I709", "Z720"]
        )
    )
    non_matching = ["C16", "I26", "J45", "c340", " C340", "C1", "C0A", "", None]
    assert set(evaluate_column_function(spark, is_smoking_related, non_matching)) == {
        False
    }


def test_prefixes_may_differ_in_length(spark):
    matches = evaluate_column_function(
        spark, lambda c: codes.has_prefix(c, ["C", "F172"]), ["C9", "F172", "F17"]
    )
    assert matches == [True, True, False]


def test_admission_numbers_are_thirteen_digits_and_not_all_zeros(spark):
    numbers = [
        "0000000000001",
        "0000000000000",
        "000000000001",
        "0000000000001\n",
        None,
    ]
    assert (
        evaluate_column_function(spark, codes.is_admission_number, numbers)
        == [True] + [False] * 4
    )


def test_numeric_municipality_codes_are_truncated_as_strings(spark):
    assert evaluate_column_function(
        spark, codes.municipality_code, [3205309], "int"
    ) == ["320530"]


def test_labels_split_only_on_hyphen_surrounded_by_spaces(spark):
    texts = ["Vila-Nova - SP", "Foo (SP)", " A  -  B - C", None]
    assert evaluate_column_function(
        spark, lambda c: codes.extract_label_part(c, 1), texts
    ) == [*("Vila-Nova", "Foo (SP)", "A", None)]
    assert evaluate_column_function(
        spark, lambda c: codes.extract_label_part(c, 2), texts
    ) == ["SP", "", "B", None]


def test_prefix_overrides_lookup_value(spark):
    def resolve_state(code):
        return codes.override_by_prefix(code, "530", "DF", F.lit("GO"))

    assert evaluate_column_function(
        spark, resolve_state, ["530020", "531000", None]
    ) == ["DF", "GO", "GO"]


def test_months_map_to_name_and_quarter(spark):
    months = [3, 4, 13]
    assert evaluate_column_function(spark, labels.month_name, months, "int") == [
        "Março",
        "Abril",
        "Desconhecido",
    ]
    assert evaluate_column_function(spark, labels.month_quarter, months, "int") == [
        1,
        2,
        0,
    ]


def test_unknown_sex_and_race_codes_map_to_default_labels(spark):
    sexes = evaluate_column_function(spark, labels.decode_sex, ["1", "3", "2", None])
    assert sexes == ["Masculino", "Feminino", "Desconhecido", "Desconhecido"]
    races = evaluate_column_function(spark, labels.decode_race, ["01", "05", "1", "99"])
    assert races == ["Branca", "Indígena", "Sem Informação", "Sem Informação"]


def test_age_band_bounds_are_inclusive(spark):
    bands = evaluate_column_function(
        spark, labels.age_band, [34, 39, 40, 79, 80, None], "int"
    )
    assert bands == [
        None,
        "35 a 39 anos",
        "40 a 49 anos",
        "70 a 79 anos",
        "80 anos ou mais",
        None,
    ]


def test_diagnoses_are_classified_by_lexicographic_range(spark):
    expected = {
        "C1": ("Câncer de Boca e Faringe", Decimal("0.59")),
        "C150": ("Câncer de Esôfago", Decimal("0.65")),
        "T659": ("Doenças ligadas diretamente ao Tabaco", Decimal(1)),
        "I26": ("Outros", Decimal(0)),
        None: ("Outros", Decimal(0)),
    }
    groups = evaluate_column_function(spark, labels.disease_group, expected)
    fractions = evaluate_column_function(spark, labels.attributable_fraction, expected)
    assert list(zip(groups, fractions)) == list(expected.values())
