"""Sparse rule ensembles (Friedman and Popescu, 2008) that compile into column expressions.

Small boosted trees propose rules: every path from a root is a conjunction of thresholds. A logistic
regression with a lasso penalty then weighs the rules and leaves most of them out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_BINS = 128
_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 4
_FEATURE_FRACTION = 0.6
_NEWTON_STEPS = 50
_MAX_SWEEPS = 200
_TOLERANCE = 1e-5


@dataclass(frozen=True, order=True)
class Condition:
    """`feature` > `threshold` if `above`, else `feature` <= `threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate on a struct column or a dict of arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of label 1 are `intercept` plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """The chance of label 1 as a plain expression over a struct of the features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.03,
) -> RuleEnsemble:
    """Fit to labels of 0 and 1. The lasso's weight on the mean loss is `penalty` / sqrt(rows).

    Without both labels there is nothing to tell apart, and the chance is their smoothed share.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(set(labels)) < 2:
        return RuleEnsemble(prior, {})
    proposed = sorted(
        set(_generate_candidate_rules(features, labels, prior, trees, depth))
    )
    by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(proposed, key=len):
        by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(by_coverage.values())
    design = np.column_stack(
        [labels >= 0, *(_evaluate_rule(rule, features) for rule in rules)]
    )
    intercept, *weights = fit_lasso_logistic(
        design, labels, penalty / math.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """The weights that minimise mean log loss + `penalty` × their absolute sum.

    `design` is boolean and its first column, the intercept, is not penalised. Each Newton step
    solves the penalised quadratic model by coordinate descent, and is halved until it helps.
    """
    _, first, pattern = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    rows = design[first].astype(np.float64)
    share = np.bincount(pattern) / len(labels)
    positive_share = np.bincount(pattern, labels) / len(labels)
    penalties = np.append(0.0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        odds = rows @ weights
        return (
            share @ np.logaddexp(0, odds)
            - positive_share @ odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        chance = _sigmoid(rows @ weights)
        gradient = rows.T @ (share * chance - positive_share)
        hessian = (rows.T * (share * np.maximum(chance * (1 - chance), 1e-9))) @ rows
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        before = objective(weights)
        while objective(weights + step) > before:
            step /= 2
        weights = weights + step
        if before - objective(weights) < _TOLERANCE * before:
            break
    return weights


def _coordinate_descent(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    weights, gradient = start.copy(), gradient.copy()
    for _ in range(_MAX_SWEEPS):
        previous = weights.copy()
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            curvature = hessian[index, index]
            pull = curvature * weights[index] - gradient[index]
            shrunk = (
                math.copysign(max(abs(pull) - penalties[index], 0), pull) / curvature
            )
            gradient += hessian[index] * (shrunk - weights[index])
            weights[index] = shrunk
        if np.abs(weights - previous).max() < _TOLERANCE:
            break
    return weights


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
) -> Iterator[Rule]:
    """Boost trees, each on a random half of the rows and some features; yield their paths."""
    random = np.random.default_rng(0)
    cuts = {name: _candidate_thresholds(values) for name, values in features.items()}
    bins = {
        name: np.searchsorted(cuts[name], values) for name, values in features.items()
    }
    odds = np.full(len(labels), prior)
    for _ in range(trees):
        chance = _sigmoid(odds)
        residual, curvature = labels - chance, chance * (1 - chance)
        names = random.permutation(list(features))[
            : math.ceil(_FEATURE_FRACTION * len(features))
        ]
        nodes = [((), random.permutation(len(labels))[: (len(labels) + 1) // 2])]
        while nodes:
            path, rows = nodes.pop()
            splits = [
                (
                    *_find_best_split(
                        bins[name][rows], residual[rows], curvature[rows]
                    ),
                    name,
                )
                for name in (names.tolist() if len(path) < depth else ())
            ]
            gain, cut, name = max(splits, default=(0.0, 0, ""))
            if gain <= 0:
                step = (
                    _LEARNING_RATE * residual[rows].sum() / (curvature[rows].sum() + 1)
                )
                odds += step * _evaluate_rule(path, features)
                continue
            for above in (False, True):
                longer = _add_condition(
                    path, Condition(name, above, float(cuts[name][cut]))
                )
                nodes.append((longer, rows[(bins[name][rows] > cut) == above]))
                yield longer


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Midpoints between neighbouring values: evenly spaced in rank, and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    widest = np.argsort(-np.diff(distinct), kind="stable")[: _NUM_BINS // 8]
    return np.union1d(midpoints[:: len(midpoints) // _NUM_BINS + 1], midpoints[widest])


def _find_best_split(
    bins: np.ndarray, residual: np.ndarray, curvature: np.ndarray
) -> tuple[float, int]:
    """The greatest second-order gain of a split, and its cut; of equal ones, the middle cut."""
    count = np.cumsum(np.bincount(bins))
    slope = np.cumsum(np.bincount(bins, residual))
    bend = np.cumsum(np.bincount(bins, curvature))
    gain = (
        slope**2 / (bend + 1)
        + (slope[-1] - slope) ** 2 / (bend[-1] - bend + 1)
        - slope[-1] ** 2 / (bend[-1] + 1)
    )
    gain[np.minimum(count, count[-1] - count) < _MIN_LEAF_ROWS] = 0
    best = np.flatnonzero(gain == gain.max())
    return float(gain.max()), int(best[len(best) // 2])


def _add_condition(path: Rule, condition: Condition) -> Rule:
    """A path with one more condition, which replaces a looser bound on the same side."""
    side = (condition.feature, condition.above)
    return tuple(
        sorted([condition, *(old for old in path if (old.feature, old.above) != side)])
    )


def _evaluate_rule(rule: Sequence[Condition], features):
    return (
        reduce(and_, (condition.holds(features) for condition in rule))
        if rule
        else True
    )


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -odds))
