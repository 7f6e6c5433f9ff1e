"""Gibbs sampling steps for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on a seating arrangement only through the table count of each dish, so only those counts are sampled.
With ``c`` customers at ``t`` tables per dish and ``T`` tables in total, the posterior is proportional to

    Gamma(strength / discount + T) * product over dishes of S(c, t) * (discount * parent probability) ** t,

where the generalised Stirling number ``S(c, t)`` sums over the ways to seat ``c`` customers at ``t`` tables. The first
factor is the integral of an unnormalized gamma density. Conditioned on an auxiliary concentration sampled using that
density (the ``appetite`` column), a restaurant's dishes are independent and can be resampled in parallel across
executors.
"""

from __future__ import annotations

import numpy as np
from numpy.random import Generator

from forgelake.llm.arrays import group_indices_by_key

# Maximum customers per dish for exact sampling. Larger counts use a saddle-point approximation.
EXACT_CUSTOMERS = 256


def sample_concentrations(
    tables: np.ndarray, discount: float, strength: float, rng: Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary concentration given its table count."""
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    """Sample each dish's table count. Its rate is the auxiliary concentration times the parent probability."""
    tables = np.minimum(customers, 1)
    log_stirling = _log_stirling(discount)
    for count, indices in group_indices_by_key(
        np.minimum(customers, EXACT_CUSTOMERS + 1)
    ):
        if count > EXACT_CUSTOMERS:
            tables[indices] = _sample_approx_table_counts(
                customers[indices], rates[indices], discount, rng
            )
        elif count > 1:
            log_weights = log_stirling[count, 1 : count + 1, None] + np.arange(count)[
                :, None
            ] * np.log(rates[indices])
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[indices] += (
                cumulative < rng.random(len(indices)) * cumulative[-1]
            ).sum(axis=0)
    return tables


def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)``. Each new customer opens a table or joins one with weight ``c - t * discount``."""
    log_s = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    log_s[1, 1] = 0.0
    for count in range(1, EXACT_CUSTOMERS):
        tables = np.arange(1, count + 1)
        log_s[count + 1, tables] = log_s[count, tables] + np.log(
            count - tables * discount
        )
        log_s[count + 1, tables + 1] = np.logaddexp(
            log_s[count + 1, tables + 1], log_s[count, tables]
        )
    return log_s


def _sample_approx_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    """Sample from a binomial around the expected table count, in time independent of the number of customers.

    Seating arrangements have the generating function ``exp(rate / discount * (1 - (1 - z) ** discount))``. Bisection
    finds the ``gap = 1 - z`` at which the expected customer count is ``customers - 1``. The exponent at that point is
    the expected table count for those customers.
    """
    trials = customers - 1
    low = np.full(len(trials), -700.0)
    high = np.zeros(len(trials))
    for _ in range(50):
        gap = np.exp(mid := (low + high) / 2)
        exceeds_target = rates * (1 - gap) > trials * gap ** (1 - discount)
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    return 1 + rng.binomial(
        trials, np.minimum(rates / discount * (1 - gap**discount) / trials, 1)
    )
