"""Probabilistic record linkage of admissions that carry no patient identifier.

The first rule requires every field to match. Each other rule omits one field that may be wrong or
may have changed. Under each rule, a stay is compared with the nearest earlier stay in its block,
which is its most likely match, so linkage needs a sort rather than an all-pairs comparison.
Following Fellegi and Sunter (1969), a pair is linked if a readmission after that gap is several
times more likely than a random match (a different patient with the same values). Readmission rates
for each agreement pattern are estimated from the data. If the nearest stay ended in death, it may
be a different patient's, so the nearest non-fatal stay is used instead.

Every stay is compared, however common its values. Random matches become more frequent as the table
grows, so a possible readmission with insufficient evidence is flagged as undecided. The odds only
choose between linked and undecided; whether a stay is one of the two is independent of table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from math import floor, prod
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio
from burdenmart.functions.codes import (
    MUNICIPALITY_WIDTH,
    diagnosis_category,
    is_admission_number,
    is_digits,
    state_code,
)
from burdenmart.functions.labels import SEXES, decode_race, disease_group
from burdenmart.functions.parsing import age_in_years, parse_date, parse_integer
from burdenmart.operators.graph import connected_components
from burdenmart.operators.joins import HOT_KEY_FRACTION, Lookup, join_lookup
from burdenmart.operators.rows import drop_null_keys, project_as, union_batches
from burdenmart.plans.records import filter_to_study, staged_admissions
from burdenmart.plans.warehouse.basis import get_partition_versions
from burdenmart.session import (
    ROWS_PER_TASK,
    materialize,
    scratch_scope,
    create_small_df,
    get_task_count,
)
from burdenmart.sources.store import Store
from burdenmart.sources.tables import (
    ADMISSION_FIELDS,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    RAW_SIH,
    Table,
)
from burdenmart.study import SMOKING, Study


class LinkRule(NamedTuple):
    """A blocking rule: the fields that must match and, optionally, one that may differ."""

    fields: tuple[str, ...]
    forgives: str | None = None


# Stays that are undecided or linked to a smaller stay id. For all others, patient_id is stay_id.
STAY_LINKS = Table(
    "stay_links", {"stay_id": BIGINT, "patient_id": BIGINT, "is_undecided": BOOLEAN}
)

LINK_RULES = (
    LinkRule(("born", "sex", "route", "race", "diagnosis")),
    LinkRule(("born", "sex", "home", "category"), forgives="race"),
    LinkRule(("born", "sex", "home", "race"), forgives="diagnosis"),
    LinkRule(("born", "sex", "treated_in", "race", "diagnosis"), forgives="home"),
    LinkRule(("born", "home", "diagnosis"), forgives="sex"),
    LinkRule(("birthday", "sex", "home", "race", "diagnosis"), forgives="born"),
    LinkRule(("age", "sex", "home", "race", "diagnosis"), forgives="born"),
)
MIN_ODDS = 4
MEDIAN_RETURN_DAYS = 45
MAX_RETURN_RATE = 0.5
YEAR_DAYS = 365
# Prior readmission rates per stay, without and with a conflicting field. PRIOR_STAYS is the weight
# of the prior, as a pseudo-count of stays.
PRIOR_RETURN_RATE = 0.1
PRIOR_FAULTY_RETURN_RATE = 0.001
PRIOR_STAYS = 500

AGE_IN_YEARS = "4"
MAX_AGE = 120

_AGREEMENT_COLUMNS = ["rule", "contradicts", "differs"]
_SORT_COLUMNS = ["block", "day", "died", "stay_id", "forgiven", "whole"]
_MATCH_FIELDS = list(
    dict.fromkeys(field for rule in LINK_RULES for field in rule.fields)
)
_RETURN_RATES = Table(
    "rates",
    {"rule": INT, "contradicts": BOOLEAN, "differs": BOOLEAN, "return_rate": DOUBLE},
)
# Groups of rules with shared fields. One shuffle on those fields co-locates the blocks of them all.
_RULE_FAMILIES = [
    [
        index
        for index, rule in enumerate(LINK_RULES)
        if ("born" in rule.fields) == requires_birth_date
    ]
    for requires_birth_date in (True, False)
]


def link_patient_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign a stay id and a probabilistically linked patient id to every staged record.

    Billing records with the same admission number, date and facility form one stay, and
    `patient_id` is the patient's smallest stay id. Both are content hashes, so they are stable
    across runs. `is_undecided` flags a stay that has no link to an earlier one but matches one
    under some rule, regardless of gap or value frequency, whose patient may still be alive.
    """
    records, links = _load_records_and_links(
        data_dir, Store(spark, store_dir), reuse=False
    )
    linked = (
        join_lookup(records, Lookup.of_stored(links), ["stay_id"], "left")
        .withColumn("patient_id", F.coalesce("patient_id", "stay_id"))
        .fillna(False, ["is_undecided"])
    )
    output_columns = [
        "n_aih",
        "dt_inter",
        "cnes",
        "nasc",
        "idade",
        "sexo",
        "munic_res",
        "diag_princ",
    ]
    return linked.select("patient_id", "stay_id", *output_columns, "is_undecided")


def patients_by_disease(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Count billing records, stays and distinct patients per reporting year and disease group.

    Each of the `n_undecided` stays may be a readmission that `n_patients` counts as a new patient.
    Links persisted by `link_patient_records` are reused as long as staging has not changed.
    """
    records, links = _load_records_and_links(
        data_dir, Store(spark, store_dir), reuse=True
    )
    group_columns = ["nu_ano", "desc_doenca"]
    stays = (
        drop_null_keys(filter_to_study(records, study), ["diag_princ"])
        .withColumn("desc_doenca", disease_group("diag_princ", study.rules))
        .groupBy("stay_id", *group_columns)
        .agg(F.count("*").alias("n_records"))
    )
    # With self-links added, only single-stay patients have a null id, and need no distinct count.
    self_links = drop_null_keys(links, ["patient_id"]).select(
        F.col("patient_id").alias("stay_id"), "patient_id"
    )
    all_links = (
        union_batches([links, self_links])
        .groupBy("stay_id")
        .agg(
            F.max("patient_id").alias("patient_id"),
            F.max("is_undecided").alias("is_undecided"),
        )
    )
    n_patients = F.count_if(F.isnull("patient_id")) + F.count_distinct("patient_id")
    return (
        stays.join(all_links, "stay_id", "left")
        .groupBy(*group_columns)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_stays"),
            n_patients.alias("n_patients"),
            F.count_if("is_undecided").alias("n_undecided"),
        )
        .withColumn("stays_per_patient", ratio("n_stays", "n_patients"))
    )


def _load_records_and_links(
    data_dir: str, store: Store, reuse: bool
) -> tuple[DataFrame, DataFrame]:
    staging = Store(store.spark, data_dir)
    source_version = [
        staging.root,
        *sorted(get_partition_versions(staging, RAW_SIH).values()),
    ]
    key_hash = F.xxhash64("n_aih", "dt_inter", "cnes")
    content_hash = F.xxhash64(F.to_json(F.array(*ADMISSION_FIELDS)))
    records = staged_admissions(store.spark, data_dir).withColumn(
        "stay_id",
        F.when(is_admission_number("n_aih"), key_hash).otherwise(content_hash),
    )
    if not (
        reuse
        and store.has(STAY_LINKS)
        and store.recall(STAY_LINKS, "source") == source_version
    ):
        with scratch_scope(store.spark):
            store.replace(
                STAY_LINKS, _build_stay_links(records), {"source": source_version}
            )
    return records, store.read(STAY_LINKS)


def _build_stay_links(records: DataFrame) -> DataFrame:
    """Build the `STAY_LINKS` rows from the staged records.

    Only links and pairs that a death could rule out are validated. Any other pair flags its later
    stay as undecided, unless that stay is linked to an earlier one by another pair.
    """
    stays = drop_null_keys(
        materialize(_normalize_match_fields(records).distinct()), ["day"]
    )
    classified_pairs = _classify_pairs(stays)
    needs_validation = F.col("is_link") | (F.col("past_death") & F.col("is_first"))
    validated_pairs = _reject_links_after_death(
        materialize(classified_pairs.where(needs_validation)), stays
    )
    patient_stays, validated_pairs = _resolve_patients(validated_pairs, stays)
    pairs = union_batches([classified_pairs.where(~needs_validation), validated_pairs])
    return (
        union_batches(
            [patient_stays, pairs.select(F.col("a").alias("stay_id"), "is_link")]
        )
        .groupBy("stay_id")
        .agg(
            F.max("patient_id").alias("patient_id"),
            F.when(~F.bool_or("is_link"), True).alias("is_undecided"),
        )
        .where(F.isnotnull("patient_id") | F.col("is_undecided"))
    )


def _reject_links_after_death(pairs: DataFrame, stays: DataFrame) -> DataFrame:
    """Reject `past_death` links where `b` is fatal or is linked to a fatal stay before `a`.

    A rejected pair remains undecided, because the fatal stay may be a random match, or `a` may be
    a readmission of a patient seen before `b`. The pair is dropped only if the link to the fatal
    stay matches on every field and `b` is the first non-fatal stay in its block.
    """
    death_columns = {"b": "stay_id", "gap": F.lit(0), "differs": F.lit(False)}
    fatal_links = pairs.where(F.col("is_link") & F.col("died")).select(*death_columns)
    deaths = (
        union_batches([project_as(stays.where("died"), death_columns), fatal_links])
        .groupBy("b")
        .agg(
            F.min("gap").alias("likely_end"),
            F.min(F.when(~F.col("differs"), F.col("gap"))).alias("sure_end"),
        )
    )

    def is_after_death(death_gap_column: str) -> Column:
        return F.col("past_death") & (
            F.col("gap") > F.col(death_gap_column)
        ).eqNullSafe(True)

    past_death_pairs = (
        join_lookup(pairs.where("past_death"), Lookup.of(deaths), ["b"], "left")
        .where(~(is_after_death("sure_end") & F.col("is_first")))
        .withColumn("is_link", F.col("is_link") & ~is_after_death("likely_end"))
        .select(*pairs.columns)
    )
    return pairs.where(~F.col("past_death")).unionByName(materialize(past_death_pairs))


def _resolve_patients(
    pairs: DataFrame, stays: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stay-to-patient mapping and the pairs with their final `is_link` flags.

    If a patient would have a stay after their death, their `past_death` links are rejected. Only
    patients with such links are checked, and components are recomputed only where one is rejected.
    """

    def assign_patient_ids(edges: DataFrame) -> DataFrame:
        return connected_components(edges.where("is_link")).toDF(
            "stay_id", "patient_id"
        )

    patient_stays = materialize(assign_patient_ids(pairs))
    is_past_death_link = F.col("is_link") & F.col("past_death")
    past_death_stays = (
        pairs.where(is_past_death_link).select(F.col("a").alias("stay_id")).distinct()
    )
    patient_id = F.coalesce("patient_id", "stay_id").alias("patient_id")
    patients_to_check = Lookup.of(
        past_death_stays.join(patient_stays, "stay_id", "left")
        .select(patient_id)
        .distinct()
    )
    if patients_to_check.is_empty:
        return patient_stays, pairs
    self_links = patients_to_check.table.withColumn("stay_id", F.col("patient_id"))
    stay_to_patient = Lookup.of(
        join_lookup(patient_stays, patients_to_check, ["patient_id"]).unionByName(
            self_links
        )
    )
    has_stay_after_death = F.min(F.when(F.col("died"), F.col("day"))) < F.max("day")
    stays_by_patient = join_lookup(stays, stay_to_patient, ["stay_id"]).groupBy(
        "patient_id"
    )
    invalid_patients = Lookup.of(
        stays_by_patient.agg(has_stay_after_death.alias("is_revived")).where(
            "is_revived"
        )
    )
    if invalid_patients.is_empty:
        return patient_stays, pairs
    affected_stays = join_lookup(
        stay_to_patient.table, invalid_patients, ["patient_id"]
    ).select("stay_id", "is_revived")
    pairs = join_lookup(
        pairs, Lookup.of(affected_stays).rename({"stay_id": "a"}), ["a"], "left"
    )
    is_rejected = is_past_death_link & F.isnotnull("is_revived")
    pairs = pairs.withColumn("is_link", F.col("is_link") & ~is_rejected)
    unchanged = join_lookup(
        patient_stays, invalid_patients, ["patient_id"], "left_anti"
    )
    return unchanged.unionByName(assign_patient_ids(pairs.where("is_revived"))), pairs


def _normalize_match_fields(records: DataFrame) -> DataFrame:
    """Normalise and hash the match fields, using null for missing or invalid values."""
    normalized_diagnosis = F.nullif(
        F.replace(F.upper(F.trim("diag_princ")), F.lit(".")), F.lit("")
    )
    records = records.withColumns(
        {"birth_day": parse_date("nasc"), "diagnosis": normalized_diagnosis}
    )
    has_birth_date = F.isnotnull("birth_day")
    month = F.substring("nasc", 5, 2)
    day = F.substring("nasc", 7, 2)
    reported_age = F.when(F.col("cod_idade") == AGE_IN_YEARS, parse_integer("idade"))
    reported_age = F.when(reported_age.between(0, MAX_AGE), reported_age)
    normalized_columns = {
        "stay_id": "stay_id",
        "day": F.unix_date(parse_date("dt_inter")),
        "died": parse_integer("morte").eqNullSafe(1),
        "born": F.when(has_birth_date, F.col("nasc")),
        # Omits the year and is insensitive to a transposed day and month.
        "birthday": F.when(
            has_birth_date, F.concat(F.least(month, day), F.greatest(month, day))
        ),
        "age": F.coalesce(reported_age, age_in_years("nasc", "dt_inter")),
        "sex": F.when(F.trim("sexo").isin(*SEXES), F.trim("sexo")),
        "race": decode_race("raca_cor"),
        "home": F.when(is_digits("munic_res", MUNICIPALITY_WIDTH), F.col("munic_res")),
        # Residence and facility are correlated, so use their joint frequency.
        "route": F.concat_ws("/", "munic_res", "munic_mov", "cnes"),
        "treated_in": state_code("munic_mov"),
        "diagnosis": "diagnosis",
        "category": diagnosis_category("diagnosis"),
    }
    hashed_columns = {
        field: F.when(F.isnotnull(field), F.xxhash64(field)) for field in _MATCH_FIELDS
    }
    return project_as(records, normalized_columns).withColumns(hashed_columns)


def _classify_pairs(stays: DataFrame) -> DataFrame:
    """Classify each candidate pair of a stay `a` and an earlier stay `b` as a link or undecided.

    Readmission gaps of g days have density m / (m + g)^2, where m is the median gap. Random matches
    occur uniformly over time.
    """
    n_stays, n_days = stays.agg(F.count("*"), F.count_distinct("day")).first()
    frequency_lookups = _build_frequency_lookups(stays, n_stays)
    # Join large lookups now. Small ones are joined on use, to keep their columns out of shuffles.
    for field in [
        field
        for field, lookup in frequency_lookups.items()
        if not lookup.fits_in_memory
    ]:
        stays = materialize(
            _with_value_frequencies(stays, {field: frequency_lookups.pop(field)})
        )
    match_stats = _RandomMatchStats(frequency_lookups, n_stays / max(n_days, 1))
    candidates = _generate_candidate_pairs(stays, n_stays, match_stats)
    weights = (
        F.sum(_no_random_match_probability(match_stats.strangers_per_day(rule)))
        for rule in LINK_RULES
    )
    rates = _estimate_return_rates(
        candidates,
        _with_value_frequencies(stays, frequency_lookups).agg(*weights).first(),
    )
    pairs_with_rates = join_lookup(
        drop_null_keys(candidates, ["a"]), Lookup.of_stored(rates), _AGREEMENT_COLUMNS
    )
    output_columns = ["a", "b", "gap", "differs", "died", "past_death", "is_first"]
    return pairs_with_rates.select(
        *output_columns, _meets_min_odds(F.col("return_rate")).alias("is_link")
    )


def _meets_min_odds(return_rate: Column) -> Column:
    density = MEDIAN_RETURN_DAYS / (MEDIAN_RETURN_DAYS + F.col("gap")) ** 2
    return return_rate * density / F.col("strangers_per_day") >= MIN_ODDS


def _build_frequency_lookups(stays: DataFrame, n_stays: int) -> dict[str, Lookup]:
    """Build a lookup per match field that maps values to their relative frequency, `<field>_share`.

    Lookups are sized separately, so one high-cardinality field doesn't make them all count as large.
    """
    frequencies = Lookup.of(
        stays.select(F.posexplode(F.array(*_MATCH_FIELDS)).alias("field", "value"))
        .groupBy("field", "value")
        .agg((F.count("*") / n_stays).alias("share"))
    )
    frequency_lookups = {}
    for index, field in enumerate(_MATCH_FIELDS):
        lookup = frequencies.where(F.col("field") == index).select("value", "share")
        lookup = lookup.rename({"value": field, "share": f"{field}_share"})
        frequency_lookups[field] = (
            lookup if lookup.fits_in_memory else Lookup.of_stored(lookup.table)
        )
    return frequency_lookups


def _with_value_frequencies(
    stays: DataFrame, frequency_lookups: Mapping[str, Lookup]
) -> DataFrame:
    """Add a `<field>_share` column per lookup, which is null where the field is missing."""
    for field, lookup in frequency_lookups.items():
        stays = join_lookup(stays, lookup, [field], "left")
    return stays


class _RandomMatchStats(NamedTuple):
    """Inputs to the random match rate: frequency lookups not yet joined, and mean stays per day."""

    shares: Mapping[str, Lookup]
    stays_per_day: float

    def strangers_per_day(self, rule: LinkRule) -> Column:
        return (
            prod(F.col(f"{field}_share") for field in rule.fields) * self.stays_per_day
        )


def _assign_blocks(
    stays: DataFrame, family: Sequence[int], match_stats: _RandomMatchStats
) -> DataFrame:
    """Explode stays to one row per rule whose fields are non-null, with blocking key `block`."""

    def build_block_struct(index: int, rule: LinkRule) -> Column:
        relaxed_field = (
            F.col(rule.forgives) if rule.forgives else F.lit(None).cast("bigint")
        )
        return F.struct(
            F.lit(index).alias("rule"),
            F.xxhash64(F.lit(index), *rule.fields).alias("block"),
            relaxed_field.alias("forgiven"),
            match_stats.strangers_per_day(rule).alias("strangers_per_day"),
        )

    required_fields = {field for index in family for field in LINK_RULES[index].fields}
    frequency_lookups = {
        field: lookup
        for field, lookup in match_stats.shares.items()
        if field in required_fields
    }
    blocks = F.inline(
        F.array(*(build_block_struct(index, LINK_RULES[index]) for index in family))
    )
    exact_match_hash = F.xxhash64(*LINK_RULES[0].fields).alias("whole")
    blocked_stays = _with_value_frequencies(stays, frequency_lookups).select(
        "stay_id", "day", "died", "part", exact_match_hash, blocks
    )
    return drop_null_keys(blocked_stays, ["strangers_per_day"])


def _family_blocking_key(family: Sequence[int]) -> Column:
    """Hash the fields shared by every rule in the family, or return null if any is missing."""
    shared_fields = [
        name
        for name in _MATCH_FIELDS
        if all(name in LINK_RULES[index].fields for index in family)
    ]
    return F.when(reduce(and_, map(F.isnotnull, shared_fields)), F.hash(*shared_fields))


def _generate_candidate_pairs(
    stays: DataFrame, n_stays: int, match_stats: _RandomMatchStats
) -> DataFrame:
    """Pair each stay `a` with the nearest eligible earlier stay `b` under each rule.

    Stays are shuffled once per rule family, before being exploded per rule. Hot keys too large for
    one task are range-partitioned instead. Each range is processed separately, with boundary rows
    from the preceding ranges added so that no pair is lost at a partition boundary.
    The ranges are materialised first, because Spark chooses their bounds by sampling.
    """
    blocking_keys = F.posexplode(
        F.array(*map(_family_blocking_key, _RULE_FAMILIES))
    ).alias("family", "part")
    key_counts = (
        drop_null_keys(stays.select(blocking_keys), ["part"])
        .groupBy("family", "part")
        .count()
    )
    hot_key_rows = key_counts.where(
        F.col("count") > min(n_stays * HOT_KEY_FRACTION, ROWS_PER_TASK)
    ).collect()
    pair_batches, skewed_batches = [], []
    for index, family in enumerate(_RULE_FAMILIES):
        keyed_stays = drop_null_keys(
            stays.withColumn("part", _family_blocking_key(family)), ["part"]
        )
        if hot_keys := [row.part for row in hot_key_rows if row.family == index]:
            skewed_batches.append(
                _assign_blocks(
                    keyed_stays.where(F.col("part").isin(hot_keys)), family, match_stats
                )
            )
            keyed_stays = keyed_stays.where(~F.col("part").isin(hot_keys))
        keyed_stays = keyed_stays.repartition(
            get_task_count(stays.sparkSession, n_stays), "part"
        )
        pair_batches.append(
            _pair_within_blocks(_assign_blocks(keyed_stays, family, match_stats))
        )
    if skewed_batches:
        range_partitioned = union_batches(skewed_batches).repartitionByRange(
            *_SORT_COLUMNS
        )
        range_partitioned = materialize(
            range_partitioned.withColumn("part", F.spark_partition_id())
        )
        pair_batches.append(
            _pair_within_blocks(
                union_batches(
                    [range_partitioned, _range_boundary_rows(range_partitioned)]
                )
            )
        )
    return materialize(union_batches(pair_batches))


def _pair_within_blocks(blocked_stays: DataFrame) -> DataFrame:
    """Pair each stay with the nearest eligible earlier stay in the same `block` and `part`.

    `past_death` means that fatal stays on earlier days were skipped to reach `b`, and `is_first`
    that `b` is the block's first non-fatal stay. Ids not needed downstream are set to null: `a` for
    self-pairs, and `b` where no readmission rate could produce a link and no death could rule the
    pair out.
    """
    block_window = Window.partitionBy("block", "part").orderBy(
        *_SORT_COLUMNS[1:], "rule"
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    stay_struct = F.struct(*_SORT_COLUMNS[1:])
    survived = ~F.col("died")
    first_survivor = F.first(F.when(survived, F.col("stay_id")), ignorenulls=True)
    windowed_stays = blocked_stays.withColumns(
        {
            "previous": F.struct(
                *(
                    F.lag(name).over(block_window).alias(name)
                    for name in _SORT_COLUMNS[1:]
                )
            ),
            "first_survivor": first_survivor.over(preceding_window),
            "last_survivor": F.last(
                F.when(survived, stay_struct), ignorenulls=True
            ).over(preceding_window),
        }
    )
    past_death = F.col("previous.died") & (F.col("previous.day") < F.col("day"))
    earlier_stay = F.when(past_death, F.col("last_survivor")).otherwise(
        F.col("previous")
    )
    pairs = project_as(
        windowed_stays,
        {
            "a": F.nullif("stay_id", earlier_stay["stay_id"]),
            "b": earlier_stay["stay_id"],
            "rule": "rule",
            "contradicts": (F.col("forgiven") != earlier_stay["forgiven"]).eqNullSafe(
                True
            ),
            "differs": (F.col("whole") != earlier_stay["whole"]).eqNullSafe(True),
            "gap": F.col("day") - earlier_stay["day"],
            "died": "died",
            "past_death": past_death,
            "is_first": earlier_stay["stay_id"] == F.col("first_survivor"),
            "strangers_per_day": "strangers_per_day",
        },
    )
    needs_earlier_id = _meets_min_odds(F.lit(MAX_RETURN_RATE)) | (
        F.col("past_death") & F.col("is_first")
    )
    return drop_null_keys(pairs, ["rule", "b"]).withColumn(
        "b", F.when(needs_earlier_id, F.col("b"))
    )


def _range_boundary_rows(range_partitioned: DataFrame) -> DataFrame:
    """Return the row preceding each range, plus its block's first and last non-fatal stays so far."""
    stay_struct = F.struct(*_SORT_COLUMNS)
    survivor = F.when(~F.col("died"), stay_struct)
    block_desc_key = F.when(
        ~F.col("died"), F.struct(F.bitwise_not("block"), stay_struct)
    )
    partition_bounds = range_partitioned.groupBy("part").agg(
        F.max(stay_struct), F.max(survivor), F.min_by(stay_struct, block_desc_key)
    )
    boundary_rows, survivors = [], []
    for (_, last_row, *partition_survivors), (next_partition_id, *_) in pairwise(
        sorted(partition_bounds.collect())
    ):
        survivors = sorted(
            row
            for row in survivors + partition_survivors
            if row and row.block == last_row.block
        )
        survivors = survivors[:1] + survivors[-1:]
        boundary_rows += [(*row, next_partition_id) for row in {last_row, *survivors}]
    return create_small_df(
        range_partitioned.sparkSession,
        boundary_rows,
        range_partitioned.select(*_SORT_COLUMNS, "part").schema,
    )


def _no_random_match_probability(strangers_per_day: Column) -> Column:
    return F.exp(-strangers_per_day * YEAR_DAYS)


def _estimate_return_rates(
    candidates: DataFrame, weights: Sequence[float | None]
) -> DataFrame:
    """Estimate readmissions per stay by rule and by whether the relaxed field or any field differs.

    Half of all readmissions occur within the median gap. Random matches occur at any gap, so their
    number among short-gap candidates is estimated from an equally long control window one year
    later, correcting for those masked by a nearer random match. Each stay is weighted by its
    probability of no random match in that year, since stays with frequent random matches carry
    little information about readmissions. Gaps of `past_death` pairs are excluded, as they may
    start at a stay of the deceased patient.

    `weights` holds each rule's total weight over all stays, including those with no earlier match.
    """
    gap = F.when(~F.col("past_death"), F.col("gap"))
    weight = _no_random_match_probability(F.col("strangers_per_day"))
    in_control_window = gap.between(YEAR_DAYS, YEAR_DAYS + MEDIAN_RETURN_DAYS - 1)
    excess = F.when(gap < MEDIAN_RETURN_DAYS, weight).when(in_control_window, -1.0)
    readmissions = 2 * F.greatest(F.round(F.sum(excess)), F.lit(0))
    aggregates = [readmissions.alias("returns"), F.sum(weight).alias("weight")]
    patterns = candidates.groupBy(*_AGREEMENT_COLUMNS).agg(*aggregates).collect()
    mismatch_patterns = [
        pattern for pattern in patterns if pattern.contradicts or pattern.differs
    ]
    rates = []
    for rule, contradicts, differs, n_readmissions, _ in patterns:
        mismatch_weights = [
            pattern.weight for pattern in mismatch_patterns if pattern.rule == rule
        ]
        n_stays = sum(
            floor(subtotal + 0.5)
            for subtotal in (*mismatch_weights, weights[rule] - sum(mismatch_weights))
        )
        prior = PRIOR_FAULTY_RETURN_RATE if contradicts else PRIOR_RETURN_RATE
        rate = (n_readmissions + PRIOR_STAYS * prior) / (n_stays + PRIOR_STAYS)
        rates.append((rule, contradicts, differs, min(rate, MAX_RETURN_RATE)))
    return create_small_df(candidates.sparkSession, rates, _RETURN_RATES.schema)
