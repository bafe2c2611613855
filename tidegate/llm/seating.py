"""Gibbs sampling step for the Pitman-Yor Chinese restaurant process (CRP), vectorized over dishes.

All customers of a dish are resampled jointly, conditioned on the rest of their restaurant.
Predictions depend on a seating arrangement only through its table count, so that count is sampled
directly. For ``c`` customers, the unnormalized probability of ``t`` tables is

    S(c, t) * prod((strength + discount * (other_tables + j)) * parent_prob for j in range(t))

where the generalised Stirling number ``S`` sums over all arrangements with ``t`` tables (Teh, "A
Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
"""

from dataclasses import dataclass

import numpy as np

from tidegate.llm.arrays import split_by_weight

# Above this many customers, a dish's table count is sampled from a normal approximation.
_MAX_EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYor:
    """A Pitman-Yor process, parameterized by discount and strength (concentration)."""

    discount: float = 0.8
    strength: float = 10.0

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return a dish's probability given its counts, restaurant totals and parent probability."""
        backoff = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff) / (
            self.strength + total_customers
        )

    def reseat(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_prob: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count of each dish. Every dish must have at least one customer."""
        tables = np.ones(len(customers), np.int64)
        log_stirling = self._log_stirling()
        size_buckets = np.frexp(customers - 1)[1]
        for bucket in range(1, _MAX_EXACT_CUSTOMERS.bit_length()):
            max_tables = 2**bucket
            members = np.flatnonzero(size_buckets == bucket)
            for batch in split_by_weight(np.full(len(members), max_tables), 2**16):
                dishes = members[batch]
                total_tables = other_tables[dishes] + np.arange(max_tables)[:, None]
                log_terms = np.log(
                    (self.strength + self.discount * total_tables) * parent_prob[dishes]
                )
                log_weights = (
                    np.cumsum(log_terms, axis=0)
                    + log_stirling[1 : max_tables + 1, customers[dishes]]
                )
                cum_weights = np.cumsum(
                    np.exp(log_weights - log_weights.max(axis=0)), axis=0
                )
                tables[dishes] += (
                    cum_weights < rng.random(len(dishes)) * cum_weights[-1]
                ).sum(axis=0)
        large = np.flatnonzero(customers > _MAX_EXACT_CUSTOMERS)
        mean, std = self._normal_limit(
            customers[large], other_tables[large], parent_prob[large]
        )
        tables[large] = np.clip(np.rint(rng.normal(mean, std)), 1, customers[large])
        return tables

    def _log_stirling(self) -> np.ndarray:
        """Build a lookup table of ``log S(c, t)``, indexed by ``[t, c]``."""
        log_s = np.full((_MAX_EXACT_CUSTOMERS + 1, _MAX_EXACT_CUSTOMERS + 1), -np.inf)
        log_s[1, 1] = 0
        for c in range(1, _MAX_EXACT_CUSTOMERS):
            t = np.arange(1, c + 1)
            log_s[t, c + 1] = log_s[t, c] + np.log(c - self.discount * t)
            log_s[1:, c + 1] = np.logaddexp(log_s[1:, c + 1], log_s[:-1, c])
        return log_s

    def _normal_limit(
        self, customers: np.ndarray, other_tables: np.ndarray, parent_prob: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the mean and standard deviation of the table count.

        Uses the saddle point of the weights' generating function, found by bisection.
        """
        discount = self.discount
        low = np.full(len(customers), -600.0)
        high = np.zeros(len(customers))
        for _ in range(50):
            log_gap = (low + high) / 2
            saddle_point = -np.expm1(log_gap)
            rate = customers * np.exp((1 - discount) * log_gap) / saddle_point
            mean = -rate * np.expm1(discount * log_gap) / discount
            new_table_weight = self.strength + discount * (other_tables + mean)
            too_high = rate > new_table_weight * parent_prob
            low = np.where(too_high, low, log_gap)
            high = np.where(too_high, log_gap, high)
        gap = np.exp(log_gap)
        variance = np.maximum(
            mean - customers * gap / (gap + (1 - discount) * saddle_point), 0
        )
        # Each additional table makes the next one more likely, which increases the variance.
        variance /= np.maximum(1 - variance * discount / new_table_weight, 0.1)
        return mean + 1 - mean / customers, np.sqrt(variance)
