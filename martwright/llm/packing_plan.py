"""Compute a bin-packing plan from a histogram of piece lengths. The runtime does not grow with the counts.

A configuration is a multiset of lengths that fits in one sequence. The LP relaxation minimizes the number of sequences,
allowing fractional configurations, while covering every length's count. It is solved with multiplicative weights
(Young, 2001): each length's price decreases as it is covered, and a knapsack finds the highest-value configuration.
"""

import bisect
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]

_PRICING_CALLS = 16_000
_MAX_STEPS_PER_LENGTH = 400
_PRICED_LENGTHS = 12
_LEARNING_RATE = 0.1
_LONG_PIECE_PREMIUM = 0.1


def find_best_configuration(prices: np.ndarray, lengths: np.ndarray) -> Configuration:
    """Return the highest-value configuration with any number of ``lengths`` and at most one piece of another length.

    ``prices`` has an entry for each length from 0 to the capacity. The filler piece allows a sequence to be filled
    exactly even when ``lengths`` has few entries.
    """
    capacity = len(prices) - 1
    best_values = np.maximum.accumulate(prices)
    choices = []
    for length in lengths.tolist():
        for exponent in range((capacity // length).bit_length()):
            size = length << exponent
            candidate_values = best_values[:-size] + prices[length] * 2**exponent
            choices.append((length, size, candidate_values > best_values[size:]))
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
    free_space, selected = capacity, []
    for length, size, is_better in reversed(choices):
        if free_space >= size and is_better[free_space - size]:
            selected += [length] * (size // length)
            free_space -= size
    if filler_length := int(prices[: free_space + 1].argmax()):
        selected.append(filler_length)
    return tuple(sorted(selected, reverse=True))


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return the fractional number of sequences per configuration, fully covering every length.

    Each step solves the knapsack over the lengths with the highest price per token, then uses that configuration until
    one of its lengths gains a fixed fraction of its count. Fewer distinct lengths allow smaller steps.
    """
    lengths, counts = np.array(sorted(histogram.items())).T
    n_steps = min(max(_PRICING_CALLS / len(lengths), 1), _MAX_STEPS_PER_LENGTH)
    learning_rate = _LEARNING_RATE * np.sqrt(n_steps)
    coverage = np.zeros(len(lengths))
    prices = np.zeros(capacity + 1)
    solution = defaultdict(float)
    # Price per token. Long pieces start at a higher price because they are harder to place later.
    weights = 1 + _LONG_PIECE_PREMIUM * lengths / capacity
    while len(active_idx := np.flatnonzero(weights)):
        prices[lengths] = weights * lengths
        if len(active_idx) > _PRICED_LENGTHS:
            active_idx = np.sort(
                np.argpartition(weights, -_PRICED_LENGTHS)[-_PRICED_LENGTHS:]
            )
        config = find_best_configuration(prices, lengths[active_idx])
        length_idx, multiplicities = np.unique(
            np.searchsorted(lengths, config), return_counts=True
        )
        fractions = multiplicities / counts[length_idx]
        step_size = (
            np.minimum(1 / n_steps, 1 - coverage[length_idx]) / fractions
        ).min()
        solution[config] += step_size
        coverage[length_idx] += step_size * fractions
        weights[length_idx] *= np.exp(-learning_rate * step_size * fractions) * (
            coverage[length_idx] < 1 - 1e-9
        )
    return solution


def _pack_best_fit(
    partial_plan: Counter, remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Add the remaining pieces to the plan using best-fit decreasing, opening new sequences as needed."""
    bins_by_space = defaultdict(list, {capacity: [((), sum(remaining.values()))]})
    for config, n_sequences in partial_plan.items():
        bins_by_space[capacity - sum(config)].append((config, n_sequences))
    free_spaces = sorted(bins_by_space)
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            free_space = free_spaces[bisect.bisect_left(free_spaces, length)]
            config, n_sequences = bins_by_space[free_space].pop()
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // per_sequence)
            n_pieces -= n_filled * per_sequence
            if n_filled < n_sequences:
                bins_by_space[free_space].append((config, n_sequences - n_filled))
            if not bins_by_space[free_space]:
                free_spaces.remove(free_space)
            if not bins_by_space[free_space - per_sequence * length]:
                bisect.insort(free_spaces, free_space - per_sequence * length)
            bins_by_space[free_space - per_sequence * length].append(
                (config + (length,) * per_sequence, n_filled)
            )
    plan = Counter()
    for free_space in set(bins_by_space) - {capacity}:
        for config, n_sequences in bins_by_space[free_space]:
            plan[tuple(sorted(config, reverse=True))] += n_sequences
    return plan


def _round_relaxation(
    solution: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> Counter:
    """Round down each configuration's sequence count, then pack the remaining pieces using best fit."""
    remaining = Counter(histogram)
    partial_plan = Counter()
    for config, usage in solution.items():
        multiplicities = Counter(config)
        if n_sequences := min(
            int(usage + 1e-6),
            *(remaining[length] // count for length, count in multiplicities.items()),
        ):
            partial_plan[config] = n_sequences
            remaining.subtract(
                {
                    length: count * n_sequences
                    for length, count in multiplicities.items()
                }
            )
    return _pack_best_fit(partial_plan, remaining, capacity)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, such that every piece has exactly one position."""
    if not histogram:
        return {}
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"A piece has 1 to {capacity} tokens.")
    solution = solve_relaxation(histogram, capacity)
    # The solver's last steps have few lengths to choose from, so repacking their underfilled sequences often helps.
    mean_fill = sum(length * count for length, count in histogram.items()) / sum(
        solution.values()
    )
    well_filled = {
        config: usage for config, usage in solution.items() if sum(config) >= mean_fill
    }
    plan = min(
        (
            _round_relaxation(candidate, histogram, capacity)
            for candidate in (solution, well_filled)
        ),
        key=Counter.total,
    )
    return dict(sorted(plan.items()))
