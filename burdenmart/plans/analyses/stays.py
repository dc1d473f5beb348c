"""Interval analyses of hospital stays: bed occupancy, readmissions and episodes of care."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio
from burdenmart.functions.codes import MUNICIPALITY_WIDTH, is_digits, state_code
from burdenmart.functions.labels import SEXES
from burdenmart.functions.parsing import parse_date
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import staged_admissions, with_numeric_columns
from burdenmart.session import get_task_count
from burdenmart.sources.tables import ADMISSION_FIELDS
from burdenmart.study import SMOKING, Study

# Records have no patient ID, so birth date, sex and municipality serve as a proxy key.
PERSON_KEY = ("nasc", "sexo", "munic_res")


def daily_beds(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Compute bed-days and peak occupancy per facility and calendar year of the study.

    A stay occupies a bed for its length in days, with a minimum of one; exact duplicates count
    once. Instead of being exploded into days, each stay emits a +1 start event and a -1 end event
    in every year it spans, so the running total covers at most 367 rows per facility and year.
    """
    staged = drop_null_keys(staged_admissions(spark, data_dir), ["cnes"])
    stays = _select_dated_admissions(staged.select(*ADMISSION_FIELDS).distinct())
    stay_end = F.col("day") + F.greatest("stay_days", F.lit(1))
    start = F.col("start")
    end = F.col("end")
    year = F.col("nu_ano")
    years = F.when(
        start < end,
        F.sequence(_year_from_epoch_day(start), _year_from_epoch_day(end - 1)),
    )
    occupancy_deltas = F.stack(
        F.lit(2),
        *(F.greatest(start, _year_start_epoch_day(year)), F.lit(1)),
        *(F.least(end, _year_start_epoch_day(year + 1)), F.lit(-1)),
    )
    facility_year_window = Window.partitionBy("cd_cnes", "nu_ano").orderBy("day")
    first_peak_day = F.max_by("day", F.struct("beds", -F.col("day")))
    return (
        stays.select(
            F.col("cnes").alias("cd_cnes"),
            F.greatest("day", _year_start_epoch_day(F.lit(study.first_year))).alias(
                "start"
            ),
            F.least(stay_end, _year_start_epoch_day(F.lit(study.last_year + 1))).alias(
                "end"
            ),
        )
        .withColumn("nu_ano", F.explode(years))
        .select("cd_cnes", "nu_ano", occupancy_deltas.alias("day", "change"))
        .groupBy("cd_cnes", "nu_ano", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("beds", F.sum("change").over(facility_year_window))
        .groupBy("cd_cnes", "nu_ano")
        .agg(
            F.sum(-F.col("change") * F.col("day")).alias("bed_days"),
            F.max("beds").alias("peak_beds"),
            F.date_from_unix_date(first_peak_day).alias("peak_day"),
        )
    )


def probable_readmissions(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Compute the readmission rate of non-fatal stays, by year and state.

    Each person's admission and discharge events are scanned in reverse chronological order, so
    every discharge is matched to the next admission, even when stays overlap.
    """
    stays = deduplicate_stays(staged_admissions(spark, data_dir))
    start = F.col("start")
    is_start = F.col("is_start")
    events = F.stack(
        F.lit(2), start, F.lit(True), start + F.col("stay_days"), F.lit(False)
    )
    latest_first_window = Window.partitionBy("person").orderBy(
        F.desc("day"), "is_start"
    )
    return (
        stays.select("*", events.alias("day", "is_start"))
        .withColumn(
            "next_start", F.min(F.when(is_start, start)).over(latest_first_window)
        )
        .where(~is_start & ~F.col("is_fatal"))
        .groupBy(*_year_and_state())
        .agg(
            F.count("*").alias("n_stays"),
            F.count_if(F.col("next_start") - F.col("day") <= within_days).alias(
                "n_readmitted"
            ),
        )
        .withColumn("readmitted_share", ratio("n_readmitted", "n_stays"))
    )


def episodes_of_care(
    spark: SparkSession, data_dir: str, *, within_days: int = 1, longest_stay: int = 365
) -> DataFrame:
    """Merge transfers into episodes and report counts, duration and deaths by year and state.

    A transfer is billed as a new admission, which overstates cases and understates case fatality.
    A stay continues an episode if it begins at most `within_days` after the episode's last day, and
    a death ends the episode. A length above `longest_stay` is treated as a placeholder: only that
    stay's start date is used, and its episode is excluded from `mean_days`.
    """
    start = F.col("start")
    end = F.col("start") + F.zeroifnull("stay_days")
    person_window = Window.partitionBy("person").orderBy("start")
    prior_rows = (Window.unboundedPreceding, -1)
    lifetime_window = Window.partitionBy("person", "earlier_deaths").orderBy("start")
    max_prior_end = F.max(end).over(lifetime_window.rowsBetween(*prior_rows))
    new_episode_flag = F.when(start - max_prior_end <= within_days, 0).otherwise(1)
    episodes = (
        deduplicate_stays(staged_admissions(spark, data_dir), longest_stay)
        .withColumn(
            "earlier_deaths",
            F.count_if("is_fatal").over(person_window.rowsBetween(*prior_rows)),
        )
        .withColumn("opens_episode", new_episode_flag)
        .withColumn("episode", F.sum("opens_episode").over(lifetime_window))
        .groupBy("person", "earlier_deaths", "episode")
        .agg(
            F.min(start).alias("start"),
            F.when(
                F.bool_and(F.isnotnull("stay_days")), F.max(end) - F.min(start)
            ).alias("days"),
            F.count("*").alias("n_stays"),
            F.bool_or("is_fatal").alias("is_fatal"),
        )
    )
    return (
        episodes.groupBy(*_year_and_state())
        .agg(
            F.sum("n_stays").alias("n_stays"),
            F.count("*").alias("n_episodes"),
            F.count_if("is_fatal").alias("n_fatal"),
            F.avg("days").alias("mean_days"),
        )
        .withColumn("lethality", ratio("n_fatal", "n_episodes", per=100))
    )


def deduplicate_stays(
    admissions: DataFrame, longest_stay: int | None = None
) -> DataFrame:
    """Return one row per `person` and `start` day, with the max `stay_days` and an `is_fatal` flag.

    This bounds skew: even the most frequent person key has at most one row per calendar day.
    Lengths above `longest_stay` become null. `person` is the 15 digits of PERSON_KEY as a bigint.
    The result is partitioned by person, and the partition count scales with the table to keep task
    size bounded, because downstream window functions buffer the stays several times.
    """
    stay_days = F.col("stay_days")
    valid_stay_days = (
        stay_days
        if longest_stay is None
        else F.when(stay_days <= longest_stay, stay_days)
    )
    has_valid_person_key = (
        parse_date("nasc").isNotNull()
        & F.col("sexo").isin(*SEXES)
        & is_digits("munic_res", MUNICIPALITY_WIDTH)
    )
    person_key = F.concat(*PERSON_KEY).try_cast("bigint")
    return (
        _select_dated_admissions(admissions.where(has_valid_person_key))
        .groupBy(person_key.alias("person"), F.col("day").alias("start"))
        .agg(
            F.max(valid_stay_days).alias("stay_days"),
            F.bool_or(F.col("death_flag").eqNullSafe(1)).alias("is_fatal"),
        )
        .repartition(
            get_task_count(admissions.sparkSession, admissions.count()), "person"
        )
    )


def _year_and_state() -> list[Column]:
    year = _year_from_epoch_day(F.col("start"))
    residence_code = F.right(F.col("person").cast("string"), F.lit(MUNICIPALITY_WIDTH))
    return [
        year.alias("admission_year"),
        state_code(residence_code).alias("state_code"),
    ]


def _select_dated_admissions(admissions: DataFrame) -> DataFrame:
    """Keep rows with a valid admission date and non-negative stay, adding `day` in epoch days."""
    parsed = with_numeric_columns(admissions, "stay_days", "death_flag")
    parsed = parsed.withColumn("day", F.unix_date(parse_date("dt_inter")))
    return parsed.where(F.isnotnull("day") & (F.col("stay_days") >= 0))


def _year_from_epoch_day(epoch_day: Column) -> Column:
    return F.year(F.date_from_unix_date(epoch_day))


def _year_start_epoch_day(year: Column) -> Column:
    return F.unix_date(F.make_date(year, F.lit(1), F.lit(1)))
