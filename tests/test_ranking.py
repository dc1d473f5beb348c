from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from burdenmart.operators import ranking
from tests.builders import make_df
from tests.comparing import sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_dense_ranks_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 5, rng.randint(0, 200)]) for _ in range(900)]
    df = make_df(spark, "value int", [(value,) for value in values])
    expected_order = [*sorted(set(values) - {None}, reverse=True), None]
    ranked_rows = ranking.add_dense_rank(
        df, "rank", [F.desc_nulls_last("value")]
    ).collect()
    assert len(ranked_rows) == len(values)
    assert all(rank == expected_order.index(value) + 1 for value, rank in ranked_rows)


def test_surrogate_keys_are_independent_of_row_order_and_partitioning(spark):
    members = [(f"{code:03}", label) for code in range(100) for label in ("a", None)]
    df = make_df(spark, "code string, label string", members)
    expected = [(key, *member) for key, member in enumerate(members, start=11)]
    for shuffled_df in (df.repartition(7), df.orderBy(F.desc("code"))):
        assert (
            sorted_rows(
                ranking.add_surrogate_key(shuffled_df, "sk", df.columns, start=11)
            )
            == expected
        )


def test_add_surrogate_key_handles_empty_input(spark):
    keyed_df = ranking.add_surrogate_key(
        make_df(spark, "code string", []), "sk", ["code"]
    )
    assert (keyed_df.dtypes, keyed_df.count()) == (
        [("sk", "bigint"), ("code", "string")],
        0,
    )


def test_value_ranks_match_brute_force_counts(spark):
    rng = random.Random(2)
    values = [rng.choice([10, rng.randint(-50, 50)]) for _ in range(500)]
    rows = [(rng.choice("aab"), value) for value in values]
    ranks_df = ranking.compute_value_ranks(
        make_df(spark, "g string, x int", rows), ["g"], "x", 10
    )
    groups = {name: [x for g, x in rows if g == name] for name in "ab"}
    assert sorted_rows(ranks_df) == [
        (
            g,
            x,
            groups[g].count(x),
            sum(other < x for other in groups[g]),
            len(groups[g]),
        )
        for g, x in sorted(set(rows))
    ]


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng = random.Random(3)
    groups = {
        size: sorted(rng.randint(-30, 30) for _ in range(size)) for size in range(1, 40)
    }
    df = make_df(
        spark, "g int, x int", [(g, x) for g, values in groups.items() for x in values]
    )
    quantiles = {"third": Fraction(1, 3), "median": Fraction(1, 2), "top": Fraction(1)}
    assert sorted_rows(ranking.exact_quantiles(df, ["g"], "x", quantiles, 7)) == [
        (
            n,
            n,
            *(values[math.ceil(quantile * n) - 1] for quantile in quantiles.values()),
        )
        for n, values in groups.items()
    ]


def test_with_previous_year_requires_consecutive_years(spark):
    rows = [
        (None, 2011, 1),
        (None, 2012, None),
        (None, 2013, 3),
        (None, 2015, 5),
        ("a", 2012, 9),
    ]
    df = make_df(spark, "g string, nu_ano int, n int", rows)
    assert sorted_rows(ranking.with_previous_year(df, ["g"], ["n"])) == [
        ("a", 2012, 9, None),
        (None, 2011, 1, None),
        (None, 2012, None, 1),
        (None, 2013, 3, None),
        (None, 2015, 5, None),
    ]


def test_best_per_key_returns_whole_row_and_ranks_nulls_last(spark):
    rows = [("a", None, "z"), ("a", 2, None), ("a", 1, "y"), ("b", None, None)]
    df = make_df(spark, "key string, rank int, note string", rows)
    assert sorted_rows(ranking.best_per_key(df, ["key"], ["rank"])) == [
        rows[1],
        rows[3],
    ]
