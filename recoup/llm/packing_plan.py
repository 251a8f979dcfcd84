"""Plan a bin packing from a histogram of chunk lengths (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are represented by a single run, so time and memory depend on the capacity and the
number of groups rather than on the number of chunks.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The configuration search stops once it is provably within this relative gap of the optimum.
RELATIVE_GAP = 1e-3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Run:
    """A run of ``count`` sequences, each holding ``lengths[n]`` chunks of length ``n``."""

    count: int
    lengths: Counter[int]

    @property
    def used(self) -> int:
        return sum(length * copies for length, copies in self.lengths.items())

    def part(self, count: int, length: int = 0, copies: int = 0) -> "Run":
        """Return a run of ``count`` of these sequences, each with ``copies`` extra chunks of the given ``length``."""
        return Run(count, self.lengths + Counter({length: copies}))


def find_best_plan(
    length_counts: dict[int, int], capacity: int, groupings: Sequence[tuple[int, float]]
) -> list[Run]:
    """Try each ``(groups, small_fraction)`` pair and return the plan with the fewest sequences.

    Stops early once a plan is within ``RELATIVE_GAP`` of the lower bound.
    """
    lower_bound = -(
        -sum(length * count for length, count in length_counts.items()) // capacity
    )
    plans = {}
    for groups, small_fraction in groupings:
        runs = plan_runs(length_counts, capacity, groups, small_fraction)
        plans.setdefault(sum(run.count for run in runs), runs)
        if min(plans) <= lower_bound * (1 + RELATIVE_GAP):
            break
    return plans[min(plans)]


def plan_runs(
    length_counts: dict[int, int], capacity: int, groups: int, small_fraction: float
) -> list[Run]:
    """Plan sequences that together hold exactly ``length_counts[n]`` chunks of each length ``n``.

    Chunks longer than ``small_fraction`` of the capacity are split into ``groups`` groups of equal cardinality,
    rounded up within each group, and packed by a linear programme (LP) over the few resulting sizes. The rounded
    sizes are then replaced by actual lengths. Small chunks, and any left over from rounding down the fractional
    LP solution, are added by best-fit decreasing.
    """
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if small_fraction * capacity < length < capacity
    }
    groups_by_size = build_linear_groups(large_counts, groups)
    sizes = list(groups_by_size)
    demands = [sum(count for _, count in groups_by_size[size]) for size in sizes]
    runs = []
    for configuration, count in find_optimal_configurations(
        np.array(sizes), np.array(demands, float), capacity
    ):
        runs += _fill_slots(
            count, [groups_by_size[size] for size in np.repeat(sizes, configuration)]
        )
    remaining = Counter(length_counts)
    for run in runs:
        remaining.subtract(
            {length: copies * run.count for length, copies in run.lengths.items()}
        )
    return best_fit_decreasing(runs, +remaining, capacity)


def build_linear_groups(
    length_counts: dict[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Return each group's (length, count) pairs, keyed by its rounded size (the maximum length in the group)."""
    cardinality = -(-sum(length_counts.values()) // groups)
    groups_by_size = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            assigned = min(count, free_slots)
            groups_by_size[size].append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return groups_by_size


def find_optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the cutting-stock LP and return each configuration (copies per size) with its count, rounded down.

    Uses the simplex method with column generation from a knapsack subproblem (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    basis = _build_greedy_basis(sizes, demands, capacity)
    basis_inverse = np.linalg.inv(basis)
    # Perturb the solution slightly so that degenerate pivots do not stall the simplex method.
    solution = np.maximum(basis_inverse @ demands, 0) + np.random.default_rng(
        0
    ).uniform(1e-6, 2e-6, len(sizes))
    lower_bound = sizes @ demands / capacity
    while solution.sum() > lower_bound * (1 + RELATIVE_GAP):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_problem(sizes, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        lower_bound = max(lower_bound, solution.sum() / candidate_values.max())
        while candidate_values.max() > 1 + RELATIVE_GAP / 2:
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(solution), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            basis[:, leaving], basis_inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
            candidate_values = candidates @ basis_inverse.sum(axis=0)
    return [
        (column.astype(int), int(count))
        for column, count in zip(basis.T, solution, strict=True)
        if count >= 1
    ]


def _build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis of one configuration per size, each filled largest first and used until a demand is met."""
    remaining, columns = dict(enumerate(demands)), []
    while remaining:
        column, free_space = np.zeros(len(sizes)), capacity
        for index in remaining:
            column[index], free_space = divmod(free_space, sizes[index])
        used_indices = np.flatnonzero(column)
        count, exhausted_index = min(
            (remaining[index] / column[index], index) for index in used_indices
        )
        for index in used_indices:
            remaining[index] -= count * column[index]
        del remaining[exhausted_index]
        columns.append(column)
    return np.column_stack(columns)


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem and return, for each size, the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in np.flatnonzero(dual_prices > _TOLERANCE):
        size, price = sizes[index], dual_prices[index]
        while size <= capacity:
            value_with_item = best_value[:-size] + price
            last_item[size:][value_with_item > best_value[size:] + _TOLERANCE] = index
            np.maximum(best_value[size:], value_with_item, out=best_value[size:])
            size, price = 2 * size, 2 * price
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        added_items = last_item[free_space[unfilled]]
        configurations[unfilled, added_items] += 1
        free_space[unfilled] -= sizes[added_items]
    return configurations


def _fill_slots(count: int, slot_queues: list[deque[tuple[int, int]]]) -> list[Run]:
    """Fill each slot of ``count`` sequences with actual chunk lengths, consuming the queue of that slot's group."""
    runs = [Run(count, Counter())]
    for queue in slot_queues:
        next_runs = []
        for run in runs:
            needed = run.count
            while needed and queue:
                length, available = queue.popleft()
                assigned = min(needed, available)
                next_runs.append(run.part(assigned, length, 1))
                needed -= assigned
                if available > assigned:
                    queue.appendleft((length, available - assigned))
            if needed:
                next_runs.append(run.part(needed))
        runs = next_runs
    return [run for run in runs if run.lengths]


def best_fit_decreasing(
    runs: list[Run], length_counts: dict[int, int], capacity: int
) -> list[Run]:
    """Add each chunk, longest first, to the fullest sequence it fits in, or to a new sequence if there is none."""
    runs_by_free_space: list[list[Run]] = [[] for _ in range(capacity)]
    for run in runs:
        runs_by_free_space[capacity - run.used].append(run)
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if runs_by_free_space[space]
                ),
                capacity,
            )
            run = (
                runs_by_free_space[free_space].pop()
                if free_space < capacity
                else Run(remaining, Counter())
            )
            copies = min(free_space // length, remaining)
            count = min(run.count, remaining // copies)
            runs_by_free_space[free_space - copies * length].append(
                run.part(count, length, copies)
            )
            if count < run.count and run.lengths:
                runs_by_free_space[free_space].append(run.part(run.count - count))
            remaining -= count * copies
    return [run for bucket in runs_by_free_space for run in bucket]
