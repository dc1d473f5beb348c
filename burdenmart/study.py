"""Study configuration: diseases, attributable fractions, minimum age and reporting years."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from decimal import Decimal
from string import ascii_uppercase

OTHER_DISEASES = "Outros"


@dataclass(frozen=True)
class DiseaseRule:
    """An inclusive range of ICD-10 categories and the fraction attributable to the risk factor."""

    first: str
    last: str
    disease: str
    fraction: Decimal

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1 or self.fraction != round(self.fraction, 2):
            raise ValueError(
                f"a fraction is 0 to 1 with two decimals at most, not {self.fraction}"
            )


@dataclass(frozen=True)
class Study:
    """Disease rules, reporting years and minimum age. If rules overlap, the first match applies."""

    rules: tuple[DiseaseRule, ...]
    first_year: int = 2011
    last_year: int = 2021
    min_age: int = 35

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError("a study needs at least one disease rule")
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} is after last_year {self.last_year}"
            )

    @classmethod
    def from_json(cls, text: str) -> Study:
        """Parse a JSON object with this class's fields, where `rules` is an array of objects."""
        settings = json.loads(text, parse_float=Decimal)
        rules = tuple(DiseaseRule(**rule) for rule in settings.pop("rules"))
        return cls(rules, **settings)

    def to_json(self) -> str:
        """Serialize to the format read by `from_json`. Equal studies produce identical JSON."""
        rules = [
            asdict(rule) | {"fraction": float(rule.fraction)} for rule in self.rules
        ]
        return json.dumps(asdict(self) | {"rules": rules}, ensure_ascii=False)

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def categories(self) -> list[str]:
        """All well-formed categories (an uppercase letter and two digits) covered by a rule."""
        codes = (
            f"{letter}{number:02}"
            for letter in ascii_uppercase
            for number in range(100)
        )
        return [
            code for code in codes if any(r.first <= code <= r.last for r in self.rules)
        ]

    @property
    def diseases(self) -> list[str]:
        """The distinct disease groups in rule order, followed by the catch-all group."""
        return list(
            dict.fromkeys([*(rule.disease for rule in self.rules), OTHER_DISEASES])
        )


# Smoking-related ICD-10 categories with their disease group and population attributable fraction.
SMOKING = Study(
    rules=(
        DiseaseRule("C00", "C14", "Câncer de Boca e Faringe", Decimal("0.59")),
        DiseaseRule("C15", "C15", "Câncer de Esôfago", Decimal("0.65")),
        DiseaseRule("C25", "C25", "Câncer de Pâncreas", Decimal("0.20")),
        DiseaseRule("C32", "C32", "Câncer de Laringe", Decimal("0.80")),
        DiseaseRule("C33", "C34", "Câncer de Pulmão", Decimal("0.78")),
        DiseaseRule("C53", "C53", "Câncer do Colo do Útero", Decimal("0.09")),
        DiseaseRule("C67", "C67", "Câncer de Bexiga", Decimal("0.38")),
        DiseaseRule(
            "F17", "F17", "Doenças ligadas diretamente ao Tabaco", Decimal("1.00")
        ),
        DiseaseRule("I20", "I25", "Doença Isquêmica do Coração (IAM)", Decimal("0.25")),
        DiseaseRule("I60", "I69", "Doença Cerebrovascular (AVC)", Decimal("0.15")),
        DiseaseRule("I70", "I70", "Aterosclerose", Decimal("0.11")),
        DiseaseRule("J40", "J44", "DPOC", Decimal("0.68")),
        DiseaseRule(
            "T65", "T65", "Doenças ligadas diretamente ao Tabaco", Decimal("1.00")
        ),
        DiseaseRule(
            "Z72", "Z72", "Doenças ligadas diretamente ao Tabaco", Decimal("1.00")
        ),
    )
)
