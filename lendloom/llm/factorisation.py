"""A second-order factorisation machine (Rendle, ICDM 2010) on binary features.

An example's logit is the sum of a bias, a weight for each active feature, and the dot product of the factor
vectors for each pair of active features. Examples use a CSR layout: ``features`` holds the concatenated feature
indices of all examples, and ``offsets`` marks the boundaries between examples.
"""

from dataclasses import dataclass

import numpy as np

from lendloom.llm.batches import lengths_to_offsets, sum_segments
from lendloom.llm.fitting import minimise_with_adam

# Learning rates for the bias, weights and factors.
LEARNING_RATES = (0.3, 0.3, 0.05)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int = 150,
    ) -> "FactorisationMachine":
        """Minimise the regularised log loss over ``n_features`` features, with factor vectors of length ``rank``.

        Each weight's prior scale is proportional to the feature's log odds ratio (Wang and Manning, ACL 2012). Factors
        are regularised in proportion to their gradient noise, so they stay near zero unless there is a real interaction.
        The factor penalty is logarithmic, so shrinkage weakens as a factor grows.
        """
        example_indices = np.repeat(np.arange(len(labels)), np.diff(offsets))[
            np.argsort(features, kind="stable")
        ]
        feature_offsets = lengths_to_offsets(
            np.bincount(features, minlength=n_features)
        )

        def sum_by_feature(example_values: np.ndarray) -> np.ndarray:
            return sum_segments(
                example_values.astype(np.float32).take(example_indices), feature_offsets
            )

        positive_rate = (labels.sum() + 1) / (len(labels) + 2)
        prior_log_odds = np.log([positive_rate / (1 - positive_rate)])
        positives = sum_by_feature(labels)
        negatives = sum_by_feature(1 - labels)
        log_odds_ratios = (
            np.log(
                (positives + 4 * positive_rate) / (negatives + 4 * (1 - positive_rate))
            )
            - prior_log_odds
        )
        weight_decay = 0.5 / np.maximum(log_odds_ratios**2, 0.1)
        factor_decay = 0.5 * np.sqrt(positives + negatives + 10)

        def compute_gradients(
            bias: np.ndarray, weights: np.ndarray, factors: np.ndarray
        ) -> list[np.ndarray]:
            logits, factor_sums = cls(bias, weights, factors)._forward(
                features, offsets
            )
            errors = _sigmoid(logits) - labels
            weight_grads = sum_by_feature(errors)
            factor_grads = np.array(
                [sum_by_feature(errors * sums) for sums in factor_sums]
            ).reshape(factors.shape)
            effective_decay = factor_decay / (1 + 3 * (factors**2).sum(axis=0))
            return [
                errors.sum(keepdims=True),
                weight_grads + weight_decay * weights,
                factor_grads + (effective_decay - weight_grads) * factors,
            ]

        initial_params = [
            prior_log_odds,
            np.zeros(n_features),
            np.random.default_rng(0).normal(0, 0.01, (rank, n_features)),
        ]
        return cls(
            *minimise_with_adam(
                compute_gradients, initial_params, LEARNING_RATES, steps
            )
        )

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(features, offsets)[0])

    def factor_sums(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the per-example sum of factors for each latent dimension."""
        return self._forward(features, offsets)[1]

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return logits and factor sums in linear time, by squaring the sums and subtracting self-interactions."""
        adjusted_weights = self.weights - (self.factors**2).sum(axis=0) / 2
        parameters = np.vstack([adjusted_weights, self.factors], dtype=np.float32)
        linear_terms, *factor_sums = (
            sum_segments(row.take(features), offsets) for row in parameters
        )
        return (
            self.bias + linear_terms + sum(sums**2 for sums in factor_sums) / 2,
            factor_sums,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
