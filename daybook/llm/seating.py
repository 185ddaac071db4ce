"""Gibbs sampling of the table count for each dish in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts, so the counts are sampled directly,
with the arrangements marginalised out (Gasthaus and Teh, 2010). For ``c`` customers, the probability of ``t``
tables is proportional to ``S(c, t) * weight ** t``. ``S`` is the generalised Stirling number for the
discount, and ``weight`` is the unnormalised probability of a new table serving the dish.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from daybook.llm.vectors import find_run_starts

# Stirling numbers are precomputed up to this customer count. Larger counts use a saddle-point approximation.
MAX_TABULATED_CUSTOMERS = 128


class TableSampler:
    def __init__(self, discount: float) -> None:
        self.discount = discount
        self._log_stirling = log_stirling(MAX_TABULATED_CUSTOMERS, discount)

    def draw(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count for each dish and chain, given each dish's customer count and per-chain ``weights``."""
        weights = np.maximum(weights, np.finfo(float).tiny)
        table_counts = np.ones(weights.shape, np.int64)
        is_large = customer_counts > MAX_TABULATED_CUSTOMERS
        table_counts[is_large] = self._draw_crowded(
            customer_counts[is_large, None], weights[is_large], rng
        )

        dish_indexes = np.flatnonzero(~is_large)[
            np.argsort(customer_counts[~is_large].astype(np.uint8), kind="stable")
        ]
        log_weights = np.log(weights.take(dish_indexes, axis=0))
        uniform_samples = rng.random((len(dish_indexes), weights.shape[1]))
        for start, end in pairwise(
            [*find_run_starts(customer_counts[dish_indexes]), len(dish_indexes)]
        ):
            count = customer_counts[dish_indexes[start]]
            scores = np.multiply.outer(
                np.arange(count, dtype=float), log_weights[start:end]
            )
            scores += self._log_stirling[count, 1 : count + 1, None, None]
            scores = np.exp(scores - scores.max(axis=0)).cumsum(axis=0)
            table_counts[dish_indexes[start:end]] = 1 + (
                scores < uniform_samples[start:end] * scores[-1]
            ).sum(axis=0)
        return table_counts

    def draw_alike(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample like ``draw``, but with per-chain ``customer_counts`` and one weight shared by all dishes in a chain.

        The CDFs for each customer count are offset and concatenated, so one ``searchsorted`` samples all dishes.
        """
        table_counts = np.ones_like(customer_counts)
        is_large = customer_counts > MAX_TABULATED_CUSTOMERS
        table_counts[is_large] = self._draw_crowded(
            customer_counts[is_large], weights[np.nonzero(is_large)[1]], rng
        )
        offsets = np.arange(MAX_TABULATED_CUSTOMERS)
        for chain, weight in enumerate(weights):
            scores = self._log_stirling[1:, 1:] + offsets * np.log(weight)
            scores = np.exp(scores - scores.max(axis=1, keepdims=True)).cumsum(axis=1)
            stacked_cdfs = (scores / scores[:, -1:] + offsets[:, None]).ravel()
            dish_indexes = np.flatnonzero(
                (customer_counts[:, chain] > 1) & ~is_large[:, chain]
            )
            cdf_indexes = np.searchsorted(
                stacked_cdfs,
                customer_counts[dish_indexes, chain] - rng.random(len(dish_indexes)),
            )
            table_counts[dish_indexes, chain] += cdf_indexes % MAX_TABULATED_CUSTOMERS
        return table_counts

    def _draw_crowded(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for large customer counts, using the saddle-point mean and variance.

        The saddle point ``1 - slack`` solves ``weight * (1 - slack) * slack ** (discount - 1) = customer_counts - 1``.
        A high-variance distribution is approximately normal. A low-variance one is concentrated near one end of
        its range and is sampled as a binomial.
        """
        discount = self.discount
        other_customers = customer_counts - 1
        low = np.full(weights.shape, -700.0)
        high = np.zeros(weights.shape)
        for _ in range(60):
            mid = (low + high) / 2
            exceeds_target = np.log(weights) + np.log(-np.expm1(mid)) + (
                discount - 1
            ) * mid > np.log(other_customers)
            low = np.where(exceeds_target, mid, low)
            high = np.where(exceeds_target, high, mid)
        slack = np.exp(low)
        mean = weights / discount * -np.expm1(discount * low)
        std = np.sqrt(
            np.maximum(mean - other_customers * slack / (1 - discount * (1 - slack)), 0)
        )
        normal_samples = np.rint(rng.normal(mean, std))
        binomial_samples = rng.binomial(
            other_customers, np.minimum(mean / other_customers, 1)
        )
        return 1 + np.clip(
            np.where(std > 3, normal_samples, binomial_samples), 0, other_customers
        ).astype(np.int64)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for all c and t up to ``max_customers``.

    In the recurrence, each new customer either joins an existing table or starts a new one.
    """
    log_values = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_values[1, 1] = 0.0
    for count in range(1, max_customers):
        previous_row = log_values[count, 1 : count + 1]
        log_values[count + 1, 1 : count + 1] = previous_row + np.log(
            count - discount * np.arange(1, count + 1)
        )
        log_values[count + 1, 2 : count + 2] = np.logaddexp(
            log_values[count + 1, 2 : count + 2], previous_row
        )
    return log_values
