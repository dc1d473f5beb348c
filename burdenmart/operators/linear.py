"""Sparse linear algebra on DataFrames.

A vector has the columns (key, value) and a matrix (source, target, weight); missing entries are 0.
Vectors and matrices stay distributed: only inner products are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.session import materialize

# A predicted squared residual below this fraction of its previous value is numerical noise.
_MIN_RESIDUAL_REDUCTION = 1e-12


def multiply(
    matrix: DataFrame, vector: DataFrame, plus: DataFrame | None = None
) -> DataFrame:
    """Compute the matrix-vector product, summed by target, and add the optional vector `plus`."""
    terms = vector.join(matrix, F.col("key") == F.col("source")).select(
        F.col("target").alias("key"), (F.col("value") * F.col("weight")).alias("value")
    )
    if plus is not None:
        terms = terms.unionByName(plus)
    return terms.groupBy("key").agg(F.sum("value").alias("value"))


def transpose(matrix: DataFrame) -> DataFrame:
    """Transpose a matrix by swapping its source and target columns."""
    return matrix.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight"
    )


def solve_fixed_point(
    constant: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 100,
) -> DataFrame:
    """Solve x = constant + step(x), where `step` is a linear contraction.

    `constant` must have a row for every key. Uses the generalised conjugate residual method
    (Eisenstat, Elman and Schultz, 1983): each iteration applies `step` once and then minimises the
    residual over all search directions so far. It converges in about ten iterations where plain
    fixed-point iteration needs hundreds. Stops once the residual norm is at most `tolerance` times
    the norm of `constant`, and raises ArithmeticError if that takes more than `max_iterations`.
    """
    empty_array = F.array().cast("array<double>")
    state = constant.select(
        "key",
        F.lit(0.0).alias("solution"),
        F.col("value").alias("residual"),
        empty_array.alias("directions"),
        empty_array.alias("effects"),
    )
    gram = np.zeros((max_iterations, max_iterations))
    threshold = None
    for iteration in range(max_iterations):
        state = materialize(_add_direction(state, step))
        size = iteration + 1
        squared_residual, gram_row, rhs = _inner_products(state, size)
        threshold = squared_residual * tolerance**2 if threshold is None else threshold
        if squared_residual <= threshold:
            break
        gram[iteration, :size] = gram[:size, iteration] = gram_row
        weights = _solve_least_squares(gram[:size, :size], rhs)
        state = state.withColumns(
            {
                "solution": F.col("solution")
                + _linear_combination("directions", weights),
                "residual": F.col("residual") - _linear_combination("effects", weights),
            }
        )
        new_squared_residual = squared_residual - weights @ (
            2 * rhs - gram[:size, :size] @ weights
        )
        if (
            max(abs(new_squared_residual), squared_residual * _MIN_RESIDUAL_REDUCTION)
            <= threshold
        ):
            break
    else:
        raise ArithmeticError(
            f"no solution within {tolerance} after {max_iterations} iterations"
        )
    return state.select("key", F.col("solution").alias("value"))


def _add_direction(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Append the residual r to the search `directions` and r - step(r) to `effects`."""
    step_result = step(state.select("key", F.col("residual").alias("value")))
    effect = F.col("residual") - F.zeroifnull("value")
    return state.join(step_result, "key", "left").select(
        "key",
        "solution",
        "residual",
        F.array_append("directions", F.col("residual")).alias("directions"),
        F.array_append("effects", effect).alias("effects"),
    )


def _inner_products(
    state: DataFrame, size: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the squared residual norm, the latest Gram matrix row and the right-hand side.

    The last two hold each effect's inner product with the latest effect and with the residual.
    """
    effects = [F.get("effects", index) for index in range(size)]
    residual = F.col("residual")
    squared_residual, gram_row, rhs = state.agg(
        F.zeroifnull(F.sum(residual * residual)),
        F.array(*(F.sum(effect * effects[-1]) for effect in effects)),
        F.array(*(F.sum(effect * residual) for effect in effects)),
    ).first()
    return squared_residual, np.array(gram_row), np.array(rhs)


def _solve_least_squares(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations, rescaling because vector norms span many orders of magnitude."""
    norms = np.sqrt(np.diag(gram))
    scaled_gram = gram / np.outer(norms, norms)
    return np.linalg.lstsq(scaled_gram, rhs / norms, rcond=1e-13)[0] / norms


def _linear_combination(vectors: str, weights: np.ndarray) -> Column:
    return sum(
        F.get(vectors, index) * float(weight) for index, weight in enumerate(weights)
    )
