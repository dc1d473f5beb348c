from __future__ import annotations

import random

import numpy as np
import pytest

from burdenmart.operators.graph import connected_components, find_roots
from burdenmart.operators.linear import multiply, solve_fixed_point
from tests.builders import make_df
from tests.comparing import sorted_rows


def test_find_roots_resolves_long_chains(spark):
    edges = [
        (0, None),
        *((node, node - 1) for node in range(1, 70)),
        (100, None),
        (201, 200),
    ]
    assert sorted_rows(find_roots(make_df(spark, "node int, parent int", edges))) == [
        *((node, 0, node) for node in range(70)),
        (100, 100, 0),
        (201, 200, 1),
    ]


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(3)
    path = rng.sample(range(300, 360), 60)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (700, 700),
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == sorted(expected)


def solve(spark, matrix, constant, **options):
    entries = [(j, i, weight) for (i, j), weight in np.ndenumerate(matrix) if weight]
    matrix_df = make_df(spark, "source int, target int, weight double", entries)
    vector_df = make_df(spark, "key int, value double", enumerate(constant))
    solution_df = solve_fixed_point(
        vector_df, lambda x: multiply(matrix_df, x), 1e-12, **options
    )
    return [value for _, value in sorted_rows(solution_df)]


def test_solver_converges_on_nearly_singular_system(spark):
    rng = np.random.default_rng(4)
    matrix = rng.random((12, 12))
    matrix *= (1 - 1e-6) / matrix.sum(axis=0)
    constant = rng.normal(size=12)
    expected = np.linalg.solve(np.eye(12) - matrix, constant)
    assert solve(spark, matrix, constant) == pytest.approx(expected, rel=1e-8)


def test_zero_constant_yields_zero_solution(spark):
    assert solve(spark, np.full((2, 2), 0.1), [0.0, 0.0]) == [0.0, 0.0]


def test_solver_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError):
        solve(spark, 0.9 * np.eye(6, k=1), np.ones(6), max_iterations=2)
