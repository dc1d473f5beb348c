"""Explicit schemas for the landing, staging and warehouse tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from burdenmart.functions.parsing import blank_safe_cast, checked_cast

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(15, 2)
TOTAL_MONEY = DecimalType(20, 2)
WEIGHTED_MONEY = DecimalType(24, 4)
FRACTION = DecimalType(3, 2)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered columns and partition columns."""

    name: str
    columns: Mapping[str, DataType]
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast to their types. An invalid cast fails the job."""
        source_types = {field.name: field.dataType for field in df.schema.fields}

        def cast_column(name: str, dtype: DataType) -> Column | str:
            if source_types.get(name) == dtype:
                return name
            cast = blank_safe_cast if source_types.get(name) == TEXT else checked_cast
            return cast(name, dtype).alias(name)

        return df.select(
            *(cast_column(name, dtype) for name, dtype in self.columns.items())
        )


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table whose first column is a surrogate key `sk_x`, named `Id_x` in facts."""

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def fact_key(self) -> str:
        return "Id_" + self.key.removeprefix("sk_")

    @property
    def attributes(self) -> list[str]:
        return list(self.columns)[1:]


# Admission record fields retained in staging, named as in the source hospital system.
ADMISSION_FIELDS = (
    "n_aih",
    "uf_zi",
    "ano_cmpt",
    "mes_cmpt",
    "munic_res",
    "munic_mov",
    "sexo",
    "nasc",
    "idade",
    "cod_idade",
    "raca_cor",
    "dias_perm",
    "morte",
    "diag_princ",
    "diag_secun",
    "val_tot",
    "cnes",
    "dt_inter",
)
# The population service's fields: municipality code and label, year, value, unit and series.
POPULATION_FIELDS = ("d1c", "d1n", "d2c", "v", "mn", "d3c")

ADMISSION_COLUMNS = dict.fromkeys(ADMISSION_FIELDS, TEXT)
FILE_COLUMNS = {
    "file_group": TEXT,
    "file_uf": TEXT,
    "file_year": INT,
    "file_month": INT,
}
FILE_MONTH_COLUMNS = ("file_year", "file_month")

SIH_LANDING = Table(
    "sih_landing",
    {
        **ADMISSION_COLUMNS,
        **dict.fromkeys(("dt_saida", "proc_rea", "uti_mes_to", "aud_just"), TEXT),
        **FILE_COLUMNS,
    },
)
SIH_FILES = Table(
    "sih_files",
    {
        "file_name": TEXT,
        **FILE_COLUMNS,
        "field_names": ArrayType(TEXT),
        "damaged": BOOLEAN,
        "n_bytes": BIGINT,
    },
)
IBGE_PAYLOADS = Table(
    "ibge_payloads",
    {"payload_id": BIGINT, "fetch_id": BIGINT, "http_status": INT, "body": TEXT},
)
FRACTION_RULES = Table(
    "fraction_rules",
    {
        "rule_id": BIGINT,
        "scenario": TEXT,
        "first_category": TEXT,
        "last_category": TEXT,
        "sexo": TEXT,
        "min_age": INT,
        "max_age": INT,
        "fraction": FRACTION,
    },
)

# The file columns track each row's source file. They are null in tables staged by other tools.
RAW_SIH = Table(
    "raw_sih",
    {
        **ADMISSION_COLUMNS,
        "data_carga": TIMESTAMP_NTZ,
        "file_uf": TEXT,
        "file_year": INT,
        "file_month": INT,
    },
    partition_by=FILE_MONTH_COLUMNS,
)
RAW_IBGE = Table(
    "raw_ibge", {**dict.fromkeys(POPULATION_FIELDS, TEXT), "data_carga": TIMESTAMP_NTZ}
)

CALENDAR = Dimension(
    "d_calendario",
    {
        "sk_calendario": BIGINT,
        "nu_ano": INT,
        "nu_mes": INT,
        "no_mes": TEXT,
        "nu_trimestre": INT,
    },
)
PATIENT = Dimension(
    "d_paciente",
    {
        "sk_paciente": BIGINT,
        "nu_idade": INT,
        "desc_sexo": TEXT,
        "desc_raca": TEXT,
        "desc_faixa_etaria": TEXT,
    },
)
LOCALITY = Dimension(
    "d_localidade",
    {
        "sk_localidade": BIGINT,
        "cd_municipio": TEXT,
        "no_municipio": TEXT,
        "no_uf": TEXT,
    },
)
DIAGNOSIS = Dimension(
    "d_diagnostico",
    {"sk_diagnostico": BIGINT, "cd_cid": TEXT, "desc_doenca": TEXT, "nu_fap": FRACTION},
)
FACILITY = Dimension(
    "d_estabelecimento", {"sk_estabelecimento": BIGINT, "cd_cnes": TEXT, "no_uf": TEXT}
)
DIMENSIONS = (CALENDAR, PATIENT, LOCALITY, DIAGNOSIS, FACILITY)

ADMISSION_FACT = Table(
    "f_internacao",
    {
        **{dimension.fact_key: BIGINT for dimension in DIMENSIONS},
        "qt_internacoes": BIGINT,
        "qt_mortes": BIGINT,
        "qt_dias_permanencia": BIGINT,
        "vl_total": MONEY,
    },
    partition_by=(CALENDAR.fact_key,),
)
POPULATION_FACT = Table(
    "f_populacao",
    {
        CALENDAR.fact_key: BIGINT,
        LOCALITY.fact_key: BIGINT,
        "nu_populacao_estimada": BIGINT,
    },
)
FACTS = (ADMISSION_FACT, POPULATION_FACT)


def get_fact_dimensions(fact: Table) -> list[Dimension]:
    """Return the dimensions that a fact table references by foreign key."""
    return [dimension for dimension in DIMENSIONS if dimension.fact_key in fact.columns]
