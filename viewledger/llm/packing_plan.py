"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is a list of lengths that fit in one sequence. The LP finds the mixture of
configurations that covers the demand for every length with the fewest sequences. It is solved by
multiplicative weights. Every length has a weight, stored in log space as its price. A knapsack
dynamic program finds the highest-value configurations at those prices, each iteration uses a
mixture of the optimal and near-optimal ones, and each weight is multiplied by a power of its
length's demand-to-supply ratio. The optimality tolerance shrinks with each iteration.

Randomized rounding samples configurations for half of the sequences, then the LP is solved again
for the residual demand. After each rounding, best-fit decreasing also packs the remainder into a
complete plan. The plan with the fewest sequences is returned, and the search stops early once waste
is negligible. Runtime depends on the capacity and on the logarithm of the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# Tolerance schedules, as fractions of a sequence: for a cold start, and after each rounding.
_INITIAL_TOLERANCES = np.geomspace(1 / 20, 1 / 8000, 80)
_REFINEMENT_TOLERANCES = np.geomspace(1 / 2000, 1 / 8000, 8)
# Exponent of the demand-to-supply ratio in each weight update, and the cap on that ratio.
_LEARNING_RATE, _GREATEST_RATIO = 0.6, 8.0
# Fraction of each weight update carried into the next iteration.
_MOMENTUM = 0.6
# Maximum number of configurations sampled per rounding. This bounds the plan size.
_DRAWS = 4096
# Stop once a plan is within this fraction of the lower bound implied by the token count.
_NEGLIGIBLE_WASTE = 1e-4


def plan_packing(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to pack all pieces.

    `histogram[n]` counts the pieces of length n, from 0 to the capacity. The plan is deterministic
    for a given histogram.
    """
    capacity = len(histogram) - 1
    demand = histogram.astype(np.int64)
    plan = +Counter({(capacity,): int(demand[capacity])})
    demand[capacity] = 0
    lower_bound = -(-int(histogram @ np.arange(capacity + 1)) // capacity)
    prices = np.linspace(0, 1, capacity + 1)
    tolerances = _INITIAL_TOLERANCES
    rng, best_plan = np.random.default_rng(0), None
    while demand.any():
        sampled = _round_solution(solve(demand, prices, tolerances), demand, rng)
        plan.update(sampled)
        candidate = best_fit(demand, plan)
        best_plan = min(best_plan or candidate, candidate, key=Counter.total)
        if not sampled or best_plan.total() <= lower_bound * (1 + _NEGLIGIBLE_WASTE):
            break
        tolerances = _REFINEMENT_TOLERANCES
    return best_plan or plan


@dataclass(frozen=True)
class FractionalSolution:
    """A fractional LP solution: `sequences` in total, each filled by a series of random choices.

    `choices[space, i]` is the probability of adding `lengths[i]` to a sequence with that much free
    space. One minus the row sum is the probability of closing the sequence.
    """

    lengths: np.ndarray
    choices: np.ndarray
    sequences: float


def solve(
    demand: np.ndarray, prices: np.ndarray, tolerances: Iterable[float]
) -> FractionalSolution:
    """Run one multiplicative weights iteration per tolerance, updating `prices` in place."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    required = demand[lengths].astype(np.float64)
    velocity = 0
    for tolerance in tolerances:
        choices = _choice_probabilities(
            lengths, prices[lengths], required / required.mean(), capacity, tolerance
        )
        supply = np.maximum(_expected_piece_counts(lengths, choices), 1e-30)
        n_sequences = (required @ lengths) / (supply @ lengths)
        ratios = np.clip(
            required / (n_sequences * supply), 1 / _GREATEST_RATIO, _GREATEST_RATIO
        )
        velocity = _MOMENTUM * velocity + _LEARNING_RATE * np.log(ratios)
        prices[lengths] += tolerance * velocity
    return FractionalSolution(lengths, choices, n_sequences)


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the optimal unbounded knapsack value for every size from 0 to `capacity`."""
    best = np.zeros(capacity + 1)
    for length, price in zip(lengths.tolist(), prices.tolist()):
        # Binary decomposition: repeated doubling covers any number of pieces of this length.
        while length <= capacity:
            np.maximum(best[length:], best[:-length] + price, out=best[length:])
            length, price = 2 * length, 2 * price
    return best


def best_fit(
    demand: np.ndarray, plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Return `plan` extended with the pieces in `demand`, using best-fit decreasing."""
    capacity = len(demand) - 1
    by_space = defaultdict(list)
    for configuration, count in plan.items():
        by_space[capacity - sum(configuration)].append((configuration, count))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            space = next(
                (space for space in range(length, capacity) if by_space[space]),
                capacity,
            )
            configuration, count = (
                by_space[space].pop() if space < capacity else ((), remaining)
            )
            per_bin = min(space // length, remaining)
            n_filled = min(count, remaining // per_bin)
            by_space[space - per_bin * length].append(
                (configuration + (length,) * per_bin, n_filled)
            )
            if configuration and n_filled < count:
                by_space[space].append((configuration, count - n_filled))
            remaining -= n_filled * per_bin
    result = Counter()
    for entries in by_space.values():
        for configuration, count in entries:
            result[configuration] += count
    return result


def _choice_probabilities(
    lengths: np.ndarray,
    prices: np.ndarray,
    relative_demand: np.ndarray,
    capacity: int,
    tolerance: float,
) -> np.ndarray:
    """Compute a softmax over choices, penalizing value lost relative to the knapsack optimum."""
    best = (knapsack(lengths, prices, capacity) / tolerance).astype(np.float32)
    padded = np.append(np.full(capacity, -np.inf, np.float32), best)
    scores = sliding_window_view(padded, capacity + 1)[capacity - lengths]
    scores += (prices / tolerance + np.log(relative_demand)).astype(np.float32)[:, None]
    scores -= best
    # Flush negligible probabilities to zero to avoid slow subnormal arithmetic.
    scores[scores < -40] = -np.inf
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0) + np.exp(-best)
    return np.ascontiguousarray(scores.T)


def _expected_piece_counts(lengths: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Return the expected number of pieces of each length in one sequence."""
    visit_probs = np.zeros(len(choices), np.float64)
    visit_probs[-1] = 1
    feasible_counts = lengths.searchsorted(np.arange(len(choices)), "right")
    expected_counts = np.zeros(len(lengths))
    for space in range(len(choices) - 1, 0, -1):
        if visit_probs[space]:
            n_feasible = feasible_counts[space]
            flow = visit_probs[space] * choices[space, :n_feasible]
            visit_probs[space - lengths[:n_feasible]] += flow
            expected_counts[:n_feasible] += flow
    return expected_counts


def _round_solution(
    solution: FractionalSolution, demand: np.ndarray, rng: np.random.Generator
) -> Counter[Configuration]:
    """Sample configurations for half of the sequences, capped by and deducted from `demand`."""
    n_samples = int(np.clip(solution.sequences / 2, 1, _DRAWS))
    max_count = max(1, int(solution.sequences / 2 / n_samples))
    cdf = solution.choices.cumsum(axis=1)
    lengths = solution.lengths.tolist()
    sampled = Counter()
    draw_uniform = partial(rng.random, dtype=np.float32)
    for _ in range(n_samples):
        space, pieces = len(cdf) - 1, Counter()
        while (i := cdf[space].searchsorted(draw_uniform(), "right")) < len(lengths):
            pieces[lengths[i]] += 1
            space -= lengths[i]
        available = min(
            (int(demand[length]) // n for length, n in pieces.items()), default=0
        )
        if count := min(max_count, available):
            sampled[tuple(sorted(pieces.elements(), reverse=True))] += count
            for length, n in pieces.items():
                demand[length] -= count * n
    return sampled
