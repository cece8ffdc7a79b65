"""Unregularised logistic regression for a small number of features, robust to feature scale and outliers.

Newton's method is scale-invariant, whereas a gradient method relies on standardisation, where one outlier can
make the other values indistinguishable. Each iteration runs a single aggregation that evaluates several step
sizes as a line search. All rows contribute to the loss used to select the step, but rows with saturated correct
predictions are excluded from the gradient and Hessian. Otherwise an outlier would dominate the Hessian indefinitely.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Line search step sizes, in order of preference when losses tie.
STEP_SIZES = (32, 1, 4, 2, 1 / 4, 1 / 64)
MAX_ITERATIONS = 100
SATURATED_LOG_ODDS = 20
LOG_ODDS_TOLERANCE = 1e-4
_LOSS_TOLERANCE = 1e-13


class _LossEvaluation(NamedTuple):
    """The loss at ``weights``, with its gradient and Hessian (``curvature``) for features divided by ``scale``.

    ``reach`` is each feature's maximum absolute value over the unsaturated rows.
    """

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    scale: np.ndarray
    reach: np.ndarray

    def newton_step(self, free_mask: Sequence[bool]) -> np.ndarray:
        sqrt_diag = np.sqrt(np.diag(self.curvature))
        active = np.flatnonzero(np.array(free_mask) & (sqrt_diag > 1e-100))
        sqrt_diag = sqrt_diag[active]
        step = np.zeros(len(self.weights))
        scaled_hessian = self.curvature[np.ix_(active, active)] / np.outer(
            sqrt_diag, sqrt_diag
        )
        step[active] = (
            np.linalg.lstsq(
                scaled_hessian, -self.gradient[active] / sqrt_diag, rcond=1e-12
            )[0]
            / sqrt_diag
        )
        return step / self.scale

    def is_unchanged_by(self, step: np.ndarray) -> bool:
        """Check whether ``step`` is within tolerance. False while ``scale`` still reflects a newly excluded outlier."""
        return (
            np.abs(step) @ self.reach < LOG_ODDS_TOLERANCE
            and (_scale_factors(self.reach) > 1e-50 * self.scale).all()
        )


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> np.ndarray:
    """Minimise the log loss and return the intercept followed by one weight per feature. ``df`` must not be empty."""
    num_weights = len(features) + 1
    max_abs = df.agg(*[F.max(F.abs(name)) for name in features]).first()
    (current,) = _evaluate_candidates(
        df, features, label, [np.zeros(num_weights)], np.array([1.0, *max_abs])
    )
    feature_masks = [[True] * len(features)]
    for _ in range(MAX_ITERATIONS):
        steps = [current.newton_step([True, *mask]) for mask in feature_masks]
        if current.is_unchanged_by(steps[0]):
            break
        candidates = [
            current.weights + step_size * step
            for step in steps
            for step_size in STEP_SIZES
        ]
        evaluations = _evaluate_candidates(
            df, features, label, [*candidates, current.weights], current.reach
        )
        min_loss = np.nanmin([candidate.loss for candidate in evaluations])
        previous, current = current, next(
            candidate
            for candidate in evaluations
            if candidate.loss <= min_loss + _LOSS_TOLERANCE
        )
        if previous.is_unchanged_by(current.weights - previous.weights):
            if len(feature_masks) > 1:
                break
            # An outlier may block updates to one weight, so from now on try a step for every subset of features.
            feature_masks = list(product([True, False], repeat=len(features)))
    return current.weights


def _scale_factors(max_abs: np.ndarray) -> np.ndarray:
    return np.where(max_abs > 0, max_abs, 1.0)


def _evaluate_candidates(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    candidates: Sequence[np.ndarray],
    max_abs: np.ndarray,
) -> list[_LossEvaluation]:
    scale = _scale_factors(max_abs)
    inputs = ["1D", *features]
    scaled_inputs = [
        f"({name} / {factor}D)" for name, factor in zip(inputs, scale.tolist())
    ]
    sign = f"(2 * {label} - 1)"
    margin = f"{sign} * ({' + '.join(f'weights[{i}] * {name}' for i, name in enumerate(inputs))})"
    index_pairs = list(combinations_with_replacement(range(len(inputs)), 2))

    def sql_array(terms) -> str:
        return f"array({', '.join(terms)})"

    candidates_sql = sql_array(
        sql_array(f"double('{weight}')" for weight in weights.tolist())
        for weights in candidates
    )
    stats_df = (
        df.selectExpr(
            *features, label, f"posexplode({candidates_sql}) AS (candidate, weights)"
        )
        .selectExpr("*", f"{margin} AS margin")
        .selectExpr(
            "*", f"if(margin < {SATURATED_LOG_ODDS}, 1 / (1 + exp(margin)), 0D) AS miss"
        )
        .groupBy("candidate")
        .agg(
            expr("avg(log1p(exp(-abs(margin))) + greatest(-margin, 0))"),
            expr(
                sql_array(f"avg(-{sign} * miss * {value})" for value in scaled_inputs)
            ),
            expr(
                sql_array(
                    f"avg(miss * (1 - miss) * {scaled_inputs[i]} * {scaled_inputs[j]})"
                    for i, j in index_pairs
                )
            ),
            expr(sql_array(f"max(if(miss > 0, abs({name}), 0D))" for name in inputs)),
        )
    )
    evaluations = []
    for index, loss, gradient, hessian_entries, new_max_abs in sorted(
        stats_df.collect()
    ):
        hessian = np.zeros((len(inputs), len(inputs)))
        for (i, j), value in zip(index_pairs, hessian_entries):
            hessian[i, j] = hessian[j, i] = value
        evaluations.append(
            _LossEvaluation(
                candidates[index],
                loss,
                np.array(gradient),
                hessian,
                scale,
                np.array(new_max_abs),
            )
        )
    return evaluations
