"""Evaluate record linkage on synthetic patients with injected data errors."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from burdenmart.operators import joins
from burdenmart.plans.models import linkage
from burdenmart.plans.models.linkage import (
    STAY_LINKS,
    link_patient_records,
    patients_by_disease,
)
from tests.builders import make_admission, number, write_tables
from tests.comparing import assert_matches_sql, sorted_rows

MUNICIPALITY_CODES = [f"32{i:04}" for i in range(150)]
DIAGNOSES = [f"{letter}{code}" for letter in "CIJ" for code in range(200, 460, 10)]
FAULTS = {
    "none": lambda row, rng: {},
    "moved": lambda row, rng: {"munic_res": rng.choice(MUNICIPALITY_CODES)},
    "no birth day": lambda row, rng: {"nasc": "00000000"},
    "wrong day": lambda row, rng: {"nasc": row["nasc"][:6] + "01"},
    "wrong year": lambda row, rng: {"nasc": "1920" + row["nasc"][4:], "idade": "95"},
    "no sex": lambda row, rng: {"sexo": "9"},
    "junk age": lambda row, rng: {"idade": "999"},
    "other illness": lambda row, rng: {"diag_princ": rng.choice(DIAGNOSES)},
}


@pytest.fixture(scope="module")
def linked(spark, tmp_path_factory):
    """Return (true person ID, fault, patient ID) per record, in admission order for each person."""
    rng, rows, ground_truth = random.Random(6), [], []
    for person in range(4000):
        birth_date = date(1930, 1, 1) + timedelta(days=rng.randrange(16_000))
        day = date(2011, 1, 1) + timedelta(days=rng.randrange(3_600))
        base_record = make_admission(
            nasc=f"{birth_date:%Y%m%d}",
            sexo=rng.choice("13"),
            raca_cor=rng.choice(["01", "02", "03"]),
            munic_res=(
                MUNICIPALITY_CODES[0]
                if rng.random() < 1 / 3
                else rng.choice(MUNICIPALITY_CODES)
            ),
            diag_princ=rng.choice(DIAGNOSES),
        )
        for visit in range(rng.choice([1, 1, 1, 2, 3])):
            fault = rng.choice(list(FAULTS)) if visit else "first"
            row = base_record | {
                "dt_inter": f"{day:%Y%m%d}",
                "idade": str((day - birth_date).days // 365),
            }
            rows.append(row | FAULTS.get(fault, FAULTS["none"])(row, rng))
            rows[-1]["n_aih"] = number(len(rows))
            ground_truth.append((person, fault))
            day += timedelta(days=1 + int(rng.expovariate(1 / 50)))
    data_dir = write_tables(tmp_path_factory.mktemp("people"), raw_sih=rows)
    ids = sorted_rows(link_patient_records(spark, data_dir), "n_aih", "patient_id")
    return [
        (*label, patient) for label, (_, patient) in zip(ground_truth, ids, strict=True)
    ]


def count_pairs(keys):
    return sum(n * (n - 1) // 2 for n in Counter(keys).values())


def test_pairwise_precision_and_recall_meet_thresholds(linked):
    true_positives = count_pairs((person, patient) for person, _, patient in linked)
    assert true_positives / count_pairs(patient for _, _, patient in linked) >= 0.97
    assert true_positives / count_pairs(person for person, _, _ in linked) >= 0.85


@pytest.mark.parametrize("fault", FAULTS)
def test_readmission_recall_meets_threshold_for_each_fault_type(linked, fault):
    first_patient_ids = {
        person: patient for person, kind, patient in linked if kind == "first"
    }
    matches = [
        patient == first_patient_ids[person]
        for person, kind, patient in linked
        if kind == fault
    ]
    assert sum(matches) / len(matches) >= (
        0.99 if fault in ("none", "junk age") else 0.5
    )


@pytest.mark.usefixtures("as_if_large")
def test_merges_repeat_bills_and_does_not_link_stays_after_death(spark, data_dir_with):
    unrelated_rows = [
        make_admission(
            n_aih=number(i), nasc=None, sexo="3", munic_res="350001", diag_princ="J449"
        )
        | {"dt_inter": f"{date(2011, 1, 1) + timedelta(days=i):%Y%m%d}"}
        for i in range(100, 300)
    ]
    history = [
        make_admission(n_aih=number(1)),
        make_admission(n_aih=number(1), mes_cmpt="02", nasc=None),
        make_admission(n_aih=number(2), dt_inter="20110201", morte="1"),
        make_admission(n_aih=number(3), dt_inter="20110301"),
    ]
    counts_df = patients_by_disease(
        spark, data_dir_with(raw_sih=unrelated_rows + history)
    )
    assert sorted_rows(counts_df.drop("nu_ano", "stays_per_patient")) == [
        ("Câncer de Pulmão", 4, 3, 2, 0),
        # Agreement on values shared by nearly all records is not evidence of a match.
        ("DPOC", 200, 200, 200, 199),
    ]


def test_assigns_deterministic_ids_to_every_record(spark, dirty_dir, request):
    linked_df = link_patient_records(spark, dirty_dir)
    assert linked_df.where("patient_id IS NULL OR stay_id IS NULL").isEmpty()
    source_df = linked_df.drop(*STAY_LINKS.columns)
    assert_matches_sql(
        source_df, dirty_dir, f"SELECT {', '.join(source_df.columns)} FROM raw_sih"
    )
    first_run = sorted_rows(linked_df)
    request.getfixturevalue("as_if_large")
    assert sorted_rows(link_patient_records(spark, dirty_dir)) == first_run


@pytest.mark.parametrize("n_people", [300, 30_000])
def test_linkage_quality_holds_at_low_and_high_density(spark, data_dir_with, n_people):
    rng, rows, person_ids = random.Random(7), [], []
    for person in range(n_people):
        birth_date = date(1950, 1, 1) + timedelta(days=rng.randrange(150))
        day = date(2011, 1, 1) + timedelta(days=rng.randrange(3_600))
        base_record = make_admission(
            nasc=f"{birth_date:%Y%m%d}",
            sexo=rng.choice("13"),
            raca_cor=rng.choice(["01", "02", "03"]),
            diag_princ=f"{rng.choice(['C34', 'I21', 'I64', 'J44'])}{rng.randrange(10)}",
            cnes=str(rng.randrange(30)),
        )
        for _ in range(rng.choice([1, 1, 2])):
            rows.append(
                base_record
                | {"dt_inter": f"{day:%Y%m%d}", "n_aih": number(len(rows) + 1)}
            )
            person_ids.append(person)
            day += timedelta(days=1 + int(rng.expovariate(1 / 50)))
    linked_df = link_patient_records(spark, data_dir_with(raw_sih=rows))
    _, patient_ids, undecided = zip(
        *sorted_rows(linked_df, "n_aih", "patient_id", "is_undecided")
    )
    true_positives = count_pairs(zip(person_ids, patient_ids))
    assert true_positives / count_pairs(patient_ids) >= 0.97
    assert true_positives / count_pairs(person_ids) >= 0.99
    readmissions = [
        i for i in range(1, len(rows)) if person_ids[i] == person_ids[i - 1]
    ]
    unflagged_misses = [
        i
        for i in readmissions
        if patient_ids[i] != patient_ids[i - 1] and not undecided[i]
    ]
    assert len(unflagged_misses) <= 0.002 * len(readmissions)


def make_noisy_readmissions(n_people):
    """Generate admissions for one municipality and a (true person ID, fault) label for each."""
    rng, rows, ground_truth = random.Random(8), [], []
    for person in range(n_people):
        birth_date = date(1950, 1, 1) + timedelta(days=rng.randrange(150))
        day = date(2011, 1, 1) + timedelta(days=rng.randrange(3_600))
        base_record = make_admission(
            nasc=f"{birth_date:%Y%m%d}",
            sexo=rng.choice("13"),
            raca_cor=rng.choice(["01", "02", "03"]),
            diag_princ=f"{rng.choice(['C34', 'I21', 'I64', 'J44'])}{rng.randrange(10)}",
            cnes=str(rng.randrange(30)),
        )
        for visit in range(rng.choice([1, 1, 2])):
            fault = rng.choice([*FAULTS, "other facility"]) if visit else "first"
            row = base_record | {
                "dt_inter": f"{day:%Y%m%d}",
                "n_aih": number(len(rows) + 1),
            }
            row |= {"cnes": "30"} if fault == "other facility" else {}
            rows.append(row | FAULTS.get(fault, FAULTS["none"])(row, rng))
            ground_truth.append((person, fault))
            day += timedelta(days=1 + int(rng.expovariate(1 / 50)))
    return rows, ground_truth


@pytest.mark.parametrize("n_people", [300, 30_000])
def test_noisy_readmission_is_linked_or_flagged_at_any_density(
    spark, data_dir_with, n_people
):
    rows, ground_truth = make_noisy_readmissions(n_people)
    linked_df = link_patient_records(spark, data_dir_with(raw_sih=rows))
    _, patient_ids, undecided = zip(
        *sorted_rows(linked_df, "n_aih", "patient_id", "is_undecided")
    )
    days = [row["dt_inter"] for row in rows]
    days_by_patient = defaultdict(list)
    for patient, day in zip(patient_ids, days):
        days_by_patient[patient].append(day)
    classified_as_new = [
        fault
        for (_, fault), patient, day, is_undecided in zip(
            ground_truth, patient_ids, days, undecided, strict=True
        )
        if not is_undecided
        and sum(other_day <= day for other_day in days_by_patient[patient]) == 1
    ]
    assert set(classified_as_new) == {"first"}


def make_stay(day, serial, **overrides):
    admission_date = date(2011, 1, 1) + timedelta(days=day)
    return make_admission(
        n_aih=number(serial), dt_inter=f"{admission_date:%Y%m%d}", **overrides
    )


def test_flags_late_readmission_but_not_unrelated_stay(spark, data_dir_with):
    rows = [
        make_stay(0, 1),
        make_stay(500, 2, diag_princ="J449"),
        make_stay(510, 3, nasc="19400101", idade="72"),
    ]
    linked_df = link_patient_records(spark, data_dir_with(raw_sih=rows))
    assert [flag for _, flag in sorted_rows(linked_df, "n_aih", "is_undecided")] == [
        False,
        True,
        False,
    ]


def test_readmission_after_similar_patient_dies_is_linked_or_flagged(
    spark, data_dir_with
):
    second_profile = {
        "nasc": "19410203",
        "idade": "69",
        "munic_res": "320002",
        "diag_princ": "C341",
    }
    third_profile = {
        "nasc": "19320405",
        "idade": "78",
        "munic_res": "320003",
        "diag_princ": "C342",
    }
    rows = [
        make_stay(0, 1),
        make_stay(10, 2, diag_princ="I219", morte="1"),
        make_stay(20, 3, diag_princ="I640"),
        make_stay(0, 4, **second_profile),
        make_stay(900, 5, **second_profile | {"diag_princ": "I219", "morte": "1"}),
        make_stay(910, 6, **second_profile | {"diag_princ": None}),
        # Same scenario, but two more stays link the first stay to that patient's own death.
        make_stay(0, 7, **third_profile),
        make_stay(900, 8, **third_profile | {"diag_princ": "I219", "morte": "1"}),
        make_stay(910, 9, **third_profile | {"diag_princ": None}),
        make_stay(5, 10, **third_profile | {"munic_res": "320004"}),
        make_stay(9, 11, **third_profile | {"munic_res": "320004", "morte": "1"}),
    ]
    unrelated_profile = {"nasc": None, "munic_res": "350001", "diag_princ": "J449"}
    rows += [make_stay(day, 100 + day, **unrelated_profile) for day in range(6_000)]
    linked_df = link_patient_records(spark, data_dir_with(raw_sih=rows))
    _, patient_ids, undecided = zip(
        *sorted_rows(linked_df, "n_aih", "patient_id", "is_undecided")
    )
    assert undecided[2] and patient_ids[2] != patient_ids[1]
    assert patient_ids[5] == patient_ids[3] != patient_ids[4] and not undecided[5]
    assert undecided[8] and patient_ids[8] != patient_ids[6] == patient_ids[10]


@pytest.mark.usefixtures("as_if_large")
def test_finds_surviving_candidate_across_ranges_containing_only_deaths(
    spark, data_dir_with
):
    rows = [
        make_stay(day, day + 1, diag_princ=None, morte="1" if 0 < day < 60 else "0")
        for day in range(61)
    ]
    linked_df = link_patient_records(spark, data_dir_with(raw_sih=rows))
    assert [flag for _, flag in sorted_rows(linked_df, "n_aih", "is_undecided")] == [
        False
    ] + [True] * 60


def test_reuses_stored_links_only_when_staging_is_unchanged(
    spark, data_dir_with, store
):
    data_dir = data_dir_with(raw_sih=[make_admission()])
    link_patient_records(spark, data_dir, store.root)
    patients_by_disease(spark, data_dir, store.root)
    assert store.rewrites(STAY_LINKS) == 0
    patients_by_disease(
        spark, data_dir_with(raw_sih=[make_admission()] * 2), store.root
    )
    assert store.rewrites(STAY_LINKS) == 1


def test_unmatched_stays_are_not_materialized_once_per_rule(
    spark, data_dir_with, monkeypatch
):
    birth_dates = (date(1940, 1, 1) + timedelta(days=i) for i in range(300))
    rows = [
        make_stay(i, i, nasc=f"{birth_date:%Y%m%d}", munic_res=f"32{i:04}")
        for i, birth_date in enumerate(birth_dates, start=1)
    ]
    row_counts = []
    original_materialize = linkage.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(linkage, "materialize", materialize_and_count)
    counts_df = patients_by_disease(spark, data_dir_with(raw_sih=rows))
    assert sorted_rows(counts_df, "n_stays", "n_patients", "n_undecided") == [
        (300, 300, 0)
    ]
    assert sum(row_counts) == 300


def test_high_cardinality_field_adds_one_shuffle_join(spark, data_dir_with, setting):
    data_dir = data_dir_with(
        raw_sih=[make_stay(i, i + 1, cnes=str(i)) for i in range(400)]
    )
    setting(joins.BROADCAST_LIMIT_CONFIG_KEY, "10000")
    with patch.object(joins, "_salt_hot_keys", wraps=joins._salt_hot_keys) as salt_spy:
        linked_df = link_patient_records(spark, data_dir)
    assert [call.args[2] for call in salt_spy.call_args_list] == [
        ["route"],
        ["stay_id"],
    ]
    assert [flag for _, flag in sorted_rows(linked_df, "n_aih", "is_undecided")] == [
        False
    ] + [True] * 399
