from __future__ import annotations

import pytest

from burdenmart.operators import ranking
from burdenmart.plans.ingest import reissues
from tests.builders import make_admission, make_df, number
from tests.comparing import assert_same_rows, sorted_rows


@pytest.mark.parametrize("n_words", [1, 500_000])
def test_duplicate_keys_are_never_classified_as_unique(spark, monkeypatch, n_words):
    monkeypatch.setattr(ranking, "_FILTER_WORDS", n_words)
    keys = [*range(300), *range(30), None, None]
    df = make_df(spark, "key int", [(key,) for key in keys])
    unique_df, candidates_df = ranking.split_duplicate_candidates(df, ["key"])
    assert set() < {key for (key,) in unique_df.collect()} <= set(range(30, 300))
    assert_same_rows(unique_df.union(candidates_df), df)


def test_upsert_ranks_only_staged_records_with_duplicate_keys(
    spark, data_dir_with, monkeypatch
):
    rows = [make_admission(n_aih=number(serial)) for serial in range(1, 101)]
    rows.append(make_admission(n_aih=number(1), val_tot="200"))
    ranked_row_counts = []

    def best_per_key_spy(df, *args):
        ranked_row_counts.append(df.count())
        return ranking.best_per_key(df, *args)

    monkeypatch.setattr(reissues, "best_per_key", best_per_key_spy)
    data_dir = data_dir_with(raw_sih=rows, sih_landing=[], sih_files=[])
    current_df = reissues.upsert_admissions(spark, data_dir)
    assert sorted_rows(current_df, "gross_cost") == [(100,)] * 99 + [(200,)]
    assert sum(ranked_row_counts) == 2
