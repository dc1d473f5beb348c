"""Mappings from raw codes to the labels and weights used in the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenmart.functions.codes import diagnosis_category
from burdenmart.functions.parsing import as_column
from burdenmart.study import OTHER_DISEASES, SMOKING, DiseaseRule

# Portuguese labels for the hospital system's month, sex and race codes, and for the age bands.
UNKNOWN = "Desconhecido"
UNKNOWN_RACE = "Sem Informação"
MONTH_NAMES = {
    1: "Janeiro",
    2: "Fevereiro",
    3: "Março",
    4: "Abril",
    5: "Maio",
    6: "Junho",
    7: "Julho",
    8: "Agosto",
    9: "Setembro",
    10: "Outubro",
    11: "Novembro",
    12: "Dezembro",
}
SEXES = {"1": "Masculino", "3": "Feminino"}
RACES = {
    "01": "Branca",
    "02": "Preta",
    "03": "Parda",
    "04": "Amarela",
    "05": "Indígena",
}
AGE_BANDS_BY_LOWEST_AGE = {
    35: "35 a 39 anos",
    40: "40 a 49 anos",
    50: "50 a 59 anos",
    60: "60 a 69 anos",
    70: "70 a 79 anos",
    80: "80 anos ou mais",
}


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from ordered (condition, value) pairs, falling back to `default`."""
    first_case, *remaining_cases = cases
    case_expr = F.when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def decode(code: Column | str, labels: Mapping[Any, str], default: str) -> Column:
    """Map a code to its label, using `default` for null and unmapped codes."""
    code = as_column(code)
    return first_match(((code == key, label) for key, label in labels.items()), default)


def month_name(month: Column | str) -> Column:
    """Map months 1-12 to their names and any other value to `UNKNOWN`."""
    return decode(month, MONTH_NAMES, UNKNOWN)


def month_quarter(month: Column | str) -> Column:
    """Map months 1-12 to quarters 1-4 and any other value to 0."""
    month = as_column(month)
    return F.when(month.between(1, 12), F.ceil(month / 3)).otherwise(0).cast("int")


def decode_sex(code: Column | str) -> Column:
    """Map a sex code to its label."""
    return decode(code, SEXES, UNKNOWN)


def decode_race(code: Column | str) -> Column:
    """Map a two-digit race code to its label. An unpadded code such as '1' is unknown."""
    return decode(code, RACES, UNKNOWN_RACE)


def age_band(age: Column | str, min_age: int = SMOKING.min_age) -> Column:
    """Map an age in years to its band; null below the lowest. A lower `min_age` adds a band."""
    age, bands = as_column(age), dict(AGE_BANDS_BY_LOWEST_AGE)
    if min_age < min(bands):
        bands[min_age] = f"{min_age} a {min(bands) - 1} anos"
    bands_desc = sorted(bands.items(), reverse=True)
    return first_match((age >= lower_bound, band) for lower_bound, band in bands_desc)


def disease_group(
    diagnosis: Column | str, rules: Sequence[DiseaseRule] = SMOKING.rules
) -> Column:
    """Map a diagnosis to its disease group. Ranges are lexicographic, so 'C1' is in C00-C14."""
    conditions = _rule_conditions(diagnosis, rules)
    return first_match(
        zip(conditions, (rule.disease for rule in rules)), OTHER_DISEASES
    )


def attributable_fraction(
    diagnosis: Column | str, rules: Sequence[DiseaseRule] = SMOKING.rules
) -> Column:
    """Return the attributable fraction of a diagnosis as an exact decimal; 0 if no rule matches."""
    conditions = _rule_conditions(diagnosis, rules)
    fraction = first_match(
        zip(conditions, (rule.fraction for rule in rules)), Decimal("0.00")
    )
    return fraction.cast("decimal(3,2)")


def _rule_conditions(
    diagnosis: Column | str, rules: Sequence[DiseaseRule]
) -> list[Column]:
    category = diagnosis_category(diagnosis)
    ranges = ((rule.first, rule.last) for rule in rules)
    return [
        category == low if low == high else category.between(low, high)
        for low, high in ranges
    ]
