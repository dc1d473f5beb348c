from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from burdenmart.operators import rows
from tests.builders import make_df
from tests.comparing import sorted_rows


def test_select_existing_uses_requested_order_and_skips_missing_columns(spark):
    df = make_df(spark, "B int, extra int, A int", [(2, 9, 1)])
    selected_df = rows.select_existing(df, ["a", "missing", "b"])
    assert (selected_df.columns, sorted_rows(selected_df)) == (["a", "b"], [(1, 2)])


def test_filter_any_prefix_allows_only_optional_columns_to_be_missing(spark):
    df = make_df(
        spark,
        "main string, other string",
        [("C34", None), ("K35", "C34"), (None, None)],
    )

    def get_matching_rows(df):
        return sorted_rows(
            rows.filter_any_prefix(df, "main", ["other"], ["C34"]), "main"
        )

    assert get_matching_rows(df) == [("C34",), ("K35",)]
    assert get_matching_rows(df.drop("other")) == [("C34",)]
    with pytest.raises(AnalysisException):
        get_matching_rows(make_df(spark, "other string", []))


def test_only_null_keys_are_dropped(spark):
    df = make_df(spark, "key string", [("",), (None,)])
    assert sorted_rows(rows.drop_null_keys(df, ["key"])) == [("",)]


def test_year_and_age_limits_are_inclusive(spark):
    values = [(2010, 35), (2011, 34), (2021, 36), (2022, None)]
    df = make_df(spark, "nu_ano int, nu_idade int", values)
    assert sorted_rows(rows.filter_years(df, 2011, 2021), "nu_ano") == [
        (2011,),
        (2021,),
    ]
    assert sorted_rows(rows.filter_min_age(df, 35), "nu_idade") == [(35,), (36,)]


def test_only_listed_sentinels_and_nulls_are_dropped(spark):
    df = make_df(spark, "v string", [("...",), ("-",), (None,), ("5",)])
    assert sorted_rows(rows.drop_sentinels(df, "v", ["..."])) == [("-",), ("5",)]


def test_load_timestamp_is_constant_within_batch(spark):
    batch_df = spark.range(1000, numPartitions=4)
    assert (
        rows.add_load_timestamp(batch_df).select("data_carga").distinct().count() == 1
    )
    loaded_at = datetime(2020, 1, 2, 3, 4)
    assert rows.add_load_timestamp(batch_df, loaded_at).first().data_carga == loaded_at


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a int, b int", [(1, 2)])
    second_df = make_df(spark, "b int", [(2,)])
    assert sorted_rows(rows.union_batches([first_df, first_df, second_df])) == [
        (1, 2),
        (1, 2),
        (None, 2),
    ]


def test_members_are_deduplicated_after_decoding(spark):
    df = make_df(spark, "code string", [("a",), ("A",), (None,), (None,)])
    assert sorted_rows(rows.distinct_members(df, {"label": F.upper("code")})) == [
        ("A",),
        (None,),
    ]


def test_count_values_in_one_pass_counts_each_grouping_set(spark):
    df = make_df(
        spark, "a string, b string", [("x", None), ("x", ""), (None, ""), ("x", "")]
    )
    ab_counts_df, a_counts_df = rows.count_values_in_one_pass(df, [["a", "b"], ["a"]])
    assert sorted_rows(ab_counts_df) == [("x", "", 2), ("x", None, 1), (None, "", 1)]
    assert (a_counts_df.columns, sorted_rows(a_counts_df)) == (
        ["a", "n_rows"],
        [("x", 3), (None, 1)],
    )


def test_count_rows_by_predicate_returns_total_and_matching_counts(spark):
    df = make_df(spark, "file int, n int", [(1, 5), (1, None), (2, 0)])
    assert sorted_rows(
        rows.count_rows_by_predicate(df, ["file"], kept=F.col("n") > 0)
    ) == [(1, 2, 1), (2, 1, 0)]


def test_periods_sort_numerically(spark):
    periods = [(2010, 12), (2011, 2), (2011, 10)]
    df = make_df(spark, "nu_ano int, nu_mes int", reversed(periods))
    assert rows.sort_periods(df).collect() == periods
