"""Shared training utilities for small models: bounded deterministic sampling and an Adam optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def sample_by_hash(df: DataFrame, key: str, limit: int, total_rows: int) -> DataFrame:
    """Sample at most ``limit`` of ``total_rows`` rows by taking the smallest hashes of the unique ``key`` column."""
    if total_rows <= limit:
        return df
    uniform_hash = xxhash64(lit("sample"), key) / 2.0**64 + 0.5
    # Prefilter so that the final sort does not receive ``limit`` rows from every partition.
    return (
        df.filter(uniform_hash <= (2 * limit + 100) / total_rows)
        .orderBy(uniform_hash, key)
        .limit(limit)
    )


def minimise_with_adam(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    learning_rates: Sequence[float],
    steps: int,
) -> list[np.ndarray]:
    """Run full-batch Adam with one learning rate per array, decaying linearly over the second half of training."""
    params = [array.copy() for array in initial_params]
    first_moments = [np.zeros_like(array) for array in initial_params]
    second_moments = [np.zeros_like(array) for array in initial_params]
    for step in range(1, steps + 1):
        lr_scale = min(1.0, 2 * (steps + 1 - step) / steps)
        for param, gradient, m, v, lr in zip(
            params, gradient_fn(*params), first_moments, second_moments, learning_rates
        ):
            m += 0.1 * (gradient - m)
            v += 0.05 * (gradient**2 - v)
            param -= (
                lr
                * lr_scale
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.95**step)) + 1e-8)
            )
    return params
