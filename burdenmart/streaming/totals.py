"""Streaming aggregations. Their state is one row per group, regardless of input size.

If a job rewrites staged rows, the aggregates are recomputed from the full staging table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import (
    RATE_BASE,
    count_records,
    ratio,
    sum_integer_strings,
    weighted_sum,
)
from burdenmart.functions.codes import state_code
from burdenmart.functions.parsing import parse_amount, parse_date, parse_integer
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import (
    filter_to_study,
    read_staged_population,
    with_disease,
    yearly_population,
)
from burdenmart.plans.warehouse.facts import eligible_admissions
from burdenmart.sources.store import Store
from burdenmart.sources.tables import (
    ADMISSION_COLUMNS,
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TIMESTAMP_NTZ,
    RAW_SIH,
    TEXT,
    WEIGHTED_MONEY,
    Table,
)
from burdenmart.streaming.runtime import (
    FILES_PER_BATCH,
    read_admissions_stream,
    batch_partition_sink,
    run_until_caught_up,
    upsert_sink,
)
from burdenmart.study import SMOKING, Study

# The largest state here has one row per municipality and year, about 60,000 in total.
STATE_PARTITIONS = 8

DASHBOARD_TOTALS = Table(
    "dashboard_totals",
    {
        "nu_ano": INT,
        "nu_mes": INT,
        "desc_doenca": TEXT,
        "desc_sexo": TEXT,
        "admissions": BIGINT,
        "deaths": BIGINT,
        "stay_days": BIGINT,
        "cost": WEIGHTED_MONEY,
    },
    partition_by=("nu_ano",),
)
WEEKLY_ADMISSIONS = Table(
    "weekly_admissions",
    {
        "week_start": DATE,
        "state_code": TEXT,
        "n_on_time": BIGINT,
        "n_late": BIGINT,
        "n_early": BIGINT,
        "deaths": BIGINT,
        "week_year": INT,
    },
    partition_by=("week_year",),
)
UNTIMELY_ADMISSIONS = Table(
    "untimely_admissions",
    {
        **ADMISSION_COLUMNS,
        "data_carga": TIMESTAMP_NTZ,
        "timing": TEXT,
        "batch_id": BIGINT,
    },
    partition_by=("batch_id",),
)
MUNICIPAL_RATES = Table(
    "municipal_rates",
    {
        "cd_municipio": TEXT,
        "nu_ano": INT,
        "admissions": BIGINT,
        "population": BIGINT,
        "admission_rate": DOUBLE,
    },
    partition_by=("nu_ano",),
)


def stream_dashboard_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain monthly totals by disease group and sex; late records update their original month.

    Unlike in the fact table, each record counts once and the attributable cost is not rounded.
    """
    store = Store(spark, store_dir)
    keys = [*PERIOD_COLUMNS, "desc_doenca", "desc_sexo"]
    admissions_df = eligible_admissions(
        read_admissions_stream(spark, data_dir, files_per_batch), study
    )
    totals_df = (
        with_disease(admissions_df, "cd_cid", study)
        .groupBy(*keys)
        .agg(
            count_records("n_aih").alias("admissions"),
            sum_integer_strings("morte").alias("deaths"),
            sum_integer_strings("dias_perm").alias("stay_days"),
            weighted_sum(parse_amount("val_tot"), "nu_fap").alias("cost"),
        )
    )
    sink = upsert_sink(
        totals_df,
        store,
        DASHBOARD_TOTALS,
        keys,
        _get_staging_rewrite_count(spark, data_dir),
    )
    run_until_caught_up(spark, sink, state_partitions=STATE_PARTITIONS)
    return store.read_or_empty(DASHBOARD_TOTALS)


def stream_weekly_admissions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    late_after_days: int = 180,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain on-time, late and early record counts by admission week and state.

    A record is early if loaded before its admission date, and late if loaded more than
    `late_after_days` after it. Both are also written to a side table. Classification uses the
    record's load timestamp rather than stream order, so it is deterministic across runs.
    """
    store = Store(spark, store_dir)
    keys = ["week_start", "state_code"]
    admission_date = F.col("began")
    lag_days = F.datediff(F.col("data_carga").cast("date"), admission_date)
    timing = (
        F.when(lag_days < 0, "early")
        .when(lag_days > late_after_days, "late")
        .otherwise("on_time")
    )
    admissions_df = (
        read_admissions_stream(spark, data_dir, files_per_batch)
        .withColumn("began", parse_date("dt_inter"))
        .where(admission_date.isNotNull())
        .withColumn("timing", timing)
    )
    timing_filters = {
        status: F.col("timing") == status for status in ("on_time", "late", "early")
    }
    counts_df = (
        admissions_df.groupBy(
            F.trunc(admission_date, "week").alias("week_start"),
            state_code("munic_res").alias("state_code"),
        )
        .agg(
            *(
                F.count_if(condition).alias(f"n_{status}")
                for status, condition in timing_filters.items()
            ),
            F.count_if(timing_filters["on_time"] & (parse_integer("morte") == 1)).alias(
                "deaths"
            ),
        )
        .withColumn("week_year", F.year("week_start"))
    )
    rewrite_count = _get_staging_rewrite_count(spark, data_dir)
    run_until_caught_up(
        spark,
        upsert_sink(counts_df, store, WEEKLY_ADMISSIONS, keys, rewrite_count),
        batch_partition_sink(
            admissions_df.where(~timing_filters["on_time"]),
            store,
            UNTIMELY_ADMISSIONS,
            rewrite_count,
        ),
        state_partitions=STATE_PARTITIONS,
    )
    return store.read_or_empty(WEEKLY_ADMISSIONS).drop("week_year")


def stream_municipal_rates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain yearly admission rates per municipality, based on the staged population.

    The population is joined to the updated counts rather than to every incoming record.
    """
    store = Store(spark, store_dir)
    keys = ["cd_municipio", "nu_ano"]
    admissions_df = filter_to_study(
        read_admissions_stream(spark, data_dir, files_per_batch), study
    )
    counts_df = (
        drop_null_keys(admissions_df, ["munic_res"])
        .groupBy(F.col("munic_res").alias("cd_municipio"), "nu_ano")
        .agg(count_records("n_aih").alias("admissions"))
    )
    population_df = yearly_population(read_staged_population(spark, data_dir))

    def with_rates(updates_df: DataFrame) -> DataFrame:
        rate = ratio("admissions", "population", per=RATE_BASE)
        return updates_df.join(population_df, keys, "left").withColumn(
            "admission_rate", rate
        )

    sink = upsert_sink(
        counts_df,
        store,
        MUNICIPAL_RATES,
        keys,
        _get_staging_rewrite_count(spark, data_dir),
        with_rates,
    )
    run_until_caught_up(spark, sink, state_partitions=STATE_PARTITIONS)
    return store.read_or_empty(MUNICIPAL_RATES)


def _get_staging_rewrite_count(spark: SparkSession, data_dir: str) -> int:
    staging = Store(spark, data_dir)
    staging.require_usable(RAW_SIH)
    return staging.rewrites(RAW_SIH)
