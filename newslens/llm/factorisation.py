"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple, Self

import numpy as np

from newslens.models.arrays import sparse_product

LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-3
# Interaction terms are unstable on out-of-distribution rows, so regularise them more to favour the linear weights.
FACTOR_DECAY = 2e-2


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``height`` rows. Each (row, column) pair is unique."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int


@dataclass(frozen=True, eq=False)
class FactorisationMachine:
    """A binary classifier with linear weights and factorised pairwise interactions.

    The logit is ``sum(weights[i] x[i]) + sum(factors[i] . factors[j] x[i] x[j] for i < j)``. A constant feature
    provides the bias term.
    """

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SparseMatrix, np.ndarray]],
        features: int,
        rank: int,
        steps: int,
    ) -> Self:
        """Minimise the regularised log loss with Adam, cycling through mini-batches of rows and their 0/1 labels.

        If ``batches`` is empty, the model predicts a probability of 0.5 for every row.
        """
        parameters = np.zeros((features, 1 + rank))
        if batches:
            parameters[:, 1:] = np.random.default_rng(0).normal(
                0, 0.01, (features, rank)
            )
        model = cls(parameters[:, 0], parameters[:, 1:])
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        decay = np.array([WEIGHT_DECAY, *[FACTOR_DECAY] * rank])
        for step, (x, labels) in zip(range(1, steps + 1), cycle(batches)):
            gradient = model.gradient(x, labels) + decay * parameters
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = (
                LEARNING_RATE
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
        return model

    def probabilities(self, x: SparseMatrix) -> np.ndarray:
        """Predict each row's probability of class 1, in time linear in the number of stored entries."""
        return self._probabilities(x, sparse_product(*x, self.factors))

    def _probabilities(self, x: SparseMatrix, factor_sums: np.ndarray) -> np.ndarray:
        """Compute probabilities, evaluating the pairwise interactions as (square of sum - sum of squares) / 2."""
        squares = x.values**2 * (self.factors**2).sum(axis=1)[x.columns]
        unary_terms = np.bincount(
            x.rows, x.values * self.weights[x.columns] - squares / 2, x.height
        )
        return (1 + np.tanh((unary_terms + (factor_sums**2).sum(axis=1) / 2) / 2)) / 2

    def gradient(self, x: SparseMatrix, labels: np.ndarray) -> np.ndarray:
        """Return the mean log loss gradient, one row per feature, with respect to its weight and then its factors."""
        factor_sums = sparse_product(*x, self.factors)
        num_features = len(self.weights)
        entry_grads = (
            x.values
            * ((self._probabilities(x, factor_sums) - labels) / x.height)[x.rows]
        )
        gradient = sparse_product(
            x.columns,
            x.rows,
            entry_grads,
            num_features,
            np.column_stack([np.ones(x.height), factor_sums]),
        )
        gradient[:, 1:] -= (
            self.factors
            * np.bincount(x.columns, entry_grads * x.values, num_features)[:, None]
        )
        return gradient
