"""Data quality checks to run on a new delivery before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio, sum_where
from burdenmart.functions.codes import (
    FACILITY_WIDTH,
    MUNICIPALITY_WIDTH,
    has_prefix,
    is_admission_number,
    is_diagnosis_code,
    is_digits,
)
from burdenmart.functions.parsing import parse_integer
from burdenmart.operators.rows import count_rows_by_predicate
from burdenmart.plans.records import matches_file_month, with_numeric_columns
from burdenmart.session import run_concurrently
from burdenmart.sources.landing import ACCEPTED_CLAIMS_FILE_GROUP, Delivery
from burdenmart.sources.payloads import HTTP_OK, parse_payloads, read_payloads
from burdenmart.sources.store import Store
from burdenmart.sources.tables import (
    ADMISSION_FIELDS,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FILE_COLUMNS,
    FILE_MONTH_COLUMNS,
    SIH_LANDING,
    TEXT,
    Table,
)
from burdenmart.study import SMOKING, Study

FILE_COUNTS = Table(
    "file_counts",
    {
        **FILE_COLUMNS,
        "listed": BOOLEAN,
        "rows_read": BIGINT,
        "by_primary": BIGINT,
        "by_secondary_only": BIGINT,
        "kept_share": DOUBLE,
    },
)
CLEAN_ADMISSIONS = Table("clean_admissions", SIH_LANDING.columns)
QUARANTINE = Table("quarantined_admissions", {**SIH_LANDING.columns, "reasons": TEXT})


def load_counts_by_file(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Write row counts before and after the diagnosis filter for each listed or delivered file."""
    delivery = Delivery(spark, data_dir)
    file_key = list(FILE_COLUMNS)
    categories = study.categories
    matches_primary = has_prefix("diag_princ", categories)
    counts = count_rows_by_predicate(
        delivery.rows(),
        file_key,
        by_primary=matches_primary,
        by_secondary_only=~matches_primary & has_prefix("diag_secun", categories),
    )
    listed_files = (
        delivery.files().select(*file_key).distinct().withColumn("listed", F.lit(True))
    )
    n_matched = F.col("by_primary") + F.col("by_secondary_only")
    audit = counts.join(listed_files, file_key, "full").fillna(0).fillna(False)
    store = Store(spark, store_dir)
    store.replace(
        FILE_COUNTS, audit.withColumn("kept_share", ratio(n_matched, "rows_read"))
    )
    return store.read(FILE_COUNTS)


def quarantine_admissions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split the delivered rows into clean and quarantine tables and return the quarantined rows."""
    rules = _row_validation_rules()
    failed_rules = (
        F.when(is_valid, None).otherwise(name) for name, is_valid in rules.items()
    )
    admissions = with_numeric_columns(Delivery(spark, data_dir).rows())
    admissions = admissions.withColumn("reasons", F.concat_ws(",", *failed_rules))
    store = Store(spark, store_dir)
    run_concurrently(
        spark,
        lambda: store.replace(
            CLEAN_ADMISSIONS, admissions.where(F.col("reasons") == "")
        ),
        lambda: store.replace(QUARANTINE, admissions.where(F.col("reasons") != "")),
    )
    return store.read(QUARANTINE).select(*FILE_COLUMNS, "n_aih", "reasons")


def profile_landed_fields(
    spark: SparkSession, data_dir: str, *, group: str = ACCEPTED_CLAIMS_FILE_GROUP
) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and max length per field and delivered month.

    Rows are counted per value first, so each distinct value is shuffled and examined only once.
    """
    value = F.col("value")
    trimmed = F.trim(value)
    return (
        Delivery(spark, data_dir)
        .rows()
        .where(F.col("file_group") == group)
        .unpivot(FILE_MONTH_COLUMNS, ADMISSION_FIELDS, "field_name", "value")
        .groupBy(*FILE_MONTH_COLUMNS, "field_name", "value")
        .count()
        .groupBy(*FILE_MONTH_COLUMNS, "field_name")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_where("count", value.isNull()).alias("n_null"),
            sum_where("count", trimmed == "").alias("n_blank"),
            sum_where("count", (trimmed != "") & (trimmed != value)).alias("n_padded"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def check_population_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each population service response and count its missing values and duplicate keys."""
    records = F.col("records")
    n_records = F.array_size(records)
    status = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "no_answer")
        .when(records.isNull(), "malformed")
        .when(n_records == 0, "empty")
        .otherwise("ok")
    )
    records_without_value = F.filter(
        records, lambda record: parse_integer(record["V"]).isNull()
    )
    # Serialize keys to JSON so array_distinct can hash them; structs would be compared pairwise.
    keys = F.transform(
        records, lambda record: F.to_json(F.array(record["D1C"], record["D2C"]))
    )
    payload_stats = parse_payloads(read_payloads(spark, data_dir)).select(
        "payload_id",
        "fetch_id",
        status.alias("verdict"),
        n_records.cast("bigint").alias("n_records"),
        F.array_size(records_without_value).cast("bigint").alias("n_without_value"),
        (n_records - F.array_size(F.array_distinct(keys)))
        .cast("bigint")
        .alias("n_repeated"),
    )
    # Response bodies were dropped above, so the window shuffles only one small row per request.
    all_parsed = F.bool_and(F.isnotnull("n_records")).over(
        Window.partitionBy("fetch_id")
    )
    return payload_stats.withColumn("fetch_usable", all_parsed)


def _row_validation_rules() -> dict[str, Column]:
    """Return the predicates a valid row satisfies, keyed by failure reason. A null result fails."""
    return {
        "number": is_admission_number("n_aih"),
        "period": matches_file_month(),
        "residence": is_digits("munic_res", MUNICIPALITY_WIDTH),
        "facility": is_digits("cnes", FACILITY_WIDTH),
        "diagnosis": is_diagnosis_code("diag_princ"),
        "age": F.col("nu_idade") >= 0,
        "stay": F.col("stay_days") >= 0,
        "death": F.col("death_flag").isin(0, 1),
        "cost": F.col("gross_cost") >= 0,
    }
