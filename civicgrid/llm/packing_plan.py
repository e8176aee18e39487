"""Bin packing planner: compute how many sequences to fill with each combination of piece lengths.

This is the configuration linear program of Gilmore and Gomory (1961): minimise the number of
sequences while covering the demand for every length. Each length has a dual price, measured in
sequences. A configuration's usage grows exponentially with the total price of its pieces, and
multiplicative updates raise the price of under-covered lengths and lower that of over-covered ones.
New configurations come from a knapsack table over the prices (column generation). The fractional
solution is rounded, and the remaining pieces are placed by best-fit decreasing.

The input is a histogram, so time and memory depend on the capacity and not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import chain

import numpy as np

# The (piece length, piece count) pairs of one sequence, in descending order of length.
type Configuration = tuple[tuple[int, int], ...]

# One temperature per round: the reduced cost, in sequences, that divides a configuration's usage
# by e.
TEMPERATURES = np.geomspace(0.02, 0.0005, 12)
UPDATES_PER_ROUND = 80
# The final rounds add no configurations, so that the solution can converge.
SETTLING_ROUNDS = 3
DRAWS_PER_LENGTH = 3
# Knapsack choices whose values differ by about this much are treated as tied.
TIE_TOLERANCE = 0.0005
# A configuration's initial usage and pruning threshold, as fractions of its maximum possible usage.
TRIAL_SHARE, NEGLIGIBLE_SHARE = 0.02, 0.001
# Thresholds for rounding up fractional counts. The plan with the fewest sequences is selected.
ROUNDING_THRESHOLDS = (0.1, 0.5, 1.0)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering exactly the given pieces."""
    if not histogram:
        return Counter()
    solution = solve_relaxation(histogram, capacity)
    plans = (
        pack_best_fit(*_round_solution(solution, histogram, threshold), capacity)
        for threshold in ROUNDING_THRESHOLDS
    )
    return min(plans, key=Counter.total)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Approximate the LP relaxation's fractional sequence counts, starting from a best-fit plan."""
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths], float)
    prices = lengths / capacity
    rng = np.random.default_rng(0)
    solution = dict(pack_best_fit(Counter(), histogram, capacity))
    for round_index, temperature in enumerate(TEMPERATURES):
        configs = list(solution)
        if round_index < len(TEMPERATURES) - SETTLING_ROUNDS:
            # Cap each price at 1 / n, where n pieces of that length fit in one sequence.
            capped_prices = np.minimum(prices, 1 / (capacity // lengths))
            candidates = _price_configurations(
                lengths, demand, capped_prices, capacity, rng
            )
            configs = list(dict.fromkeys([*configs, *candidates]))

        config_index = np.repeat(
            np.arange(len(configs)), [len(config) for config in configs]
        )
        length, n_pieces = np.array(list(chain.from_iterable(configs)), float).T.copy()
        length_index = np.searchsorted(lengths, length)
        max_usage = np.full(len(configs), np.inf)
        np.minimum.at(max_usage, config_index, demand[length_index] / n_pieces)
        initial_usage = np.concatenate(
            [list(solution.values()), TRIAL_SHARE * max_usage[len(solution) :]]
        )

        for _ in range(UPDATES_PER_ROUND):
            config_values = np.bincount(config_index, n_pieces * prices[length_index])
            usage = initial_usage * np.exp(
                np.clip((config_values - 1) / temperature, -60, 60)
            )
            coverage = (
                np.bincount(length_index, n_pieces * usage[config_index], len(lengths))
                / demand
            )
            prices = prices * np.maximum(coverage, 1e-12) ** -temperature
        (active_indices,) = (
            usage >= NEGLIGIBLE_SHARE * max_usage * min(1, (usage / max_usage).max())
        ).nonzero()
        solution = {configs[i]: float(usage[i]) for i in active_indices}
    return solution


def build_knapsack_table(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the best unbounded knapsack value for each size up to ``capacity``.

    ``lengths`` must be sorted in ascending order.
    """
    best_values = np.zeros(capacity + 1)
    for size, n_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right")
    ):
        best_values[size] = (
            prices[:n_fitting] + best_values[size - lengths[:n_fitting]]
        ).max(initial=0)
    return best_values


def _price_configurations(
    lengths: np.ndarray,
    demand: np.ndarray,
    prices: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
) -> list[Configuration]:
    """For each length, sample configurations that contain it and have near-maximal value.

    Backtracks through the knapsack table. Near ties are sampled in proportion to each length's
    token count in the corpus; otherwise every configuration would use the same few lengths.
    """
    best_values = build_knapsack_table(lengths, prices, capacity)
    samples_per_length = max(DRAWS_PER_LENGTH, 256 // len(lengths))
    samples = [
        [length] for length in lengths.tolist() for _ in range(samples_per_length)
    ]
    pending_by_space = defaultdict(list)
    for pieces in samples:
        pending_by_space[capacity - pieces[0]].append(pieces)
    token_counts = demand * lengths
    for free_space in range(capacity - 1, lengths[0] - 1, -1):
        if pending := pending_by_space.pop(free_space, None):
            n_fitting = np.searchsorted(lengths, free_space, "right")
            loss = (
                best_values[free_space]
                - prices[:n_fitting]
                - best_values[free_space - lengths[:n_fitting]]
            )
            cum_weights = np.cumsum(
                token_counts[:n_fitting] * np.exp(-loss / TIE_TOLERANCE)
            )
            sampled_lengths = lengths[
                np.searchsorted(cum_weights, rng.random(len(pending)) * cum_weights[-1])
            ]
            for pieces, length in zip(pending, sampled_lengths.tolist()):
                pieces.append(length)
                pending_by_space[free_space - length].append(pieces)
    return [_to_configuration(Counter(pieces)) for pieces in samples]


def _to_configuration(piece_counts: Mapping[int, int]) -> Configuration:
    return tuple(sorted(piece_counts.items(), reverse=True))


def _round_solution(
    solution: Mapping[Configuration, float],
    histogram: Mapping[int, int],
    threshold: float,
) -> tuple[Counter[Configuration], dict[int, int]]:
    """Round sequence counts without exceeding demand; return the plan and the unassigned pieces."""
    plan, unassigned = Counter(), dict(histogram)
    floors = [(config, int(usage)) for config, usage in solution.items() if usage >= 1]
    fractions = {config: usage % 1 for config, usage in solution.items()}
    to_round_up = [
        config for config, fraction in fractions.items() if fraction >= threshold
    ]
    to_round_up.sort(key=fractions.get, reverse=True)
    for config, requested in [
        *sorted(floors, reverse=True),
        *((config, 1) for config in to_round_up),
    ]:
        if allocated := min(
            requested, *(unassigned[length] // n_pieces for length, n_pieces in config)
        ):
            plan[config] += allocated
            for length, n_pieces in config:
                unassigned[length] -= allocated * n_pieces
    return plan, unassigned


def pack_best_fit(
    plan: Counter[Configuration], unassigned: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add the ``unassigned`` pieces, longest first, to the fullest sequences they fit in."""
    groups = sorted(
        (
            capacity - sum(length * n_pieces for length, n_pieces in config),
            config,
            n_sequences,
        )
        for config, n_sequences in [*plan.items(), ((), sum(unassigned.values()))]
    )
    for length, remaining in sorted(unassigned.items(), reverse=True):
        while remaining:
            free_space, config, n_sequences = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            new_config = _to_configuration(
                Counter(dict(config)) + Counter({length: per_sequence})
            )
            insort(groups, (free_space - per_sequence * length, new_config, n_filled))
            if n_filled < n_sequences:
                insort(groups, (free_space, config, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    final_plan = Counter()
    for _, config, n_sequences in groups:
        if config:
            final_plan[config] += n_sequences
    return final_plan
