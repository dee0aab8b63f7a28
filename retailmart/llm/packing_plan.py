"""Build a bin-packing plan from a length histogram, whose size is bounded by the capacity.

Uses linear grouping (Fernandez de la Vega and Lueker, 1981). Large lengths are rounded up to a few
sizes, for which a linear program (LP) finds the best mix of *configurations*, or ways to fill one
sequence. The actual lengths are then assigned to those slots, and small ones are added by best fit.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Stop once the LP solution is provably within this relative gap of the optimum.
_MAX_OPTIMALITY_GAP = 5e-4
# Every basis is a feasible packing, so stopping a stalled search only wastes a little space.
_MAX_PRICING_ITERATIONS = 100
_TOLERANCE = 1e-9


class Lot(NamedTuple):
    """``count`` sequences with the same free space (``room``) and (length, piece count) pairs."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, n_pieces: int) -> "Lot":
        """Return ``count`` of these sequences, each with ``n_pieces`` more pieces of ``length``."""
        return Lot(
            self.room - length * n_pieces, count, (*self.contents, (length, n_pieces))
        )


def build_packing_plan(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Lot]:
    """Pack all pieces in a histogram. Lengths up to ``small_fraction * capacity`` skip the LP."""
    remaining = Counter(histogram)
    large_lengths = sorted(
        length for length in +remaining if small_fraction * capacity < length < capacity
    )
    lots = []
    if large_lengths:
        groups = build_linear_groups(large_lengths, remaining, n_groups)
        sizes = np.array([lengths[-1] for lengths in groups])
        demand = np.array(
            [sum(remaining[length] for length in lengths) for lengths in groups]
        )
        for configuration, count in zip(
            *solve_configuration_lp(sizes, demand, capacity)
        ):
            slots = [
                groups[group]
                for group in np.repeat(np.arange(len(sizes)), configuration)
            ]
            lots += _fill_slots(slots, int(count + 1e-6), remaining, capacity)
    return pack_best_fit_decreasing(lots, remaining, capacity)


def build_linear_groups(
    lengths: list[int], counts: Mapping[int, int], n_groups: int
) -> list[list[int]]:
    """Partition ascending lengths into groups of similar piece count, never splitting a length."""
    cum_counts = np.cumsum([counts[length] for length in lengths])
    ends = (
        np.unique(
            np.searchsorted(
                cum_counts * n_groups, cum_counts[-1] * np.arange(1, n_groups + 1)
            )
        )
        + 1
    )
    return [lengths[start:end] for start, end in zip([0, *ends], ends)]


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations and usage counts that meet the demand in the fewest sequences.

    Each configuration is a row of piece counts per size. Uses the revised simplex method with
    column generation (Gilmore and Gomory, 1961).
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))
    counts = demand.astype(float)

    def pivot(configuration: np.ndarray, direction: np.ndarray) -> int:
        """Swap a configuration into the basis by the ratio test and return the leaving index."""
        limiting = np.flatnonzero(direction > 1e-7)
        changed = np.flatnonzero(direction)
        leaving = limiting[np.argmin(counts[limiting] / direction[limiting])]
        step = counts[leaving] / direction[leaving]
        row = inverse[leaving] / direction[leaving]
        counts[:] = np.maximum(counts - step * direction, 0)
        inverse[changed] -= np.outer(direction[changed], row)
        basis[leaving], counts[leaving], inverse[leaving] = configuration, step, row
        return leaving

    # Warm-start near the optimum by filling sequences greedily until every size is exhausted.
    available = list(range(len(sizes)))[::-1]
    while available:
        fullest = _find_fullest_configuration(sizes.tolist(), available, capacity)
        available.remove(pivot(fullest, fullest))

    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ITERATIONS):
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        values = candidates @ prices
        lower_bound = max(lower_bound, counts.sum() / values.max())
        if counts.sum() <= lower_bound * (1 + _MAX_OPTIMALITY_GAP):
            break
        for configuration in candidates[np.argsort(-values)]:
            used = np.flatnonzero(configuration)
            direction = inverse[:, used] @ configuration[used]
            if direction.sum() > 1 + _TOLERANCE:
                pivot(configuration, direction)
    return basis, counts


def _find_fullest_configuration(
    sizes: list[int], available: list[int], capacity: int
) -> np.ndarray:
    """Take the largest ``available`` size and fill up by subset sum, preferring larger sizes."""
    free_space = capacity - sizes[available[0]]
    # Bit n of reachable[k] is set if pieces of the k largest sizes can sum to exactly n.
    reachable = [1]
    for group in available:
        reachable.append(reachable[-1])
        for _ in range(free_space // sizes[group]):
            reachable[-1] |= (reachable[-1] << sizes[group]) & ((2 << free_space) - 1)
    chosen, remainder = available[:1], reachable[-1].bit_length() - 1
    while remainder:
        chosen.append(
            available[
                bisect_left(reachable, 1, key=lambda bits: bits >> remainder & 1) - 1
            ]
        )
        remainder -= sizes[chosen[-1]]
    return np.bincount(chosen, minlength=len(sizes))


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-priced configuration containing each size (unbounded knapsack)."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    # Capacities that differ by less than the smallest size are independent, so solve them together.
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        residual = capacities[:, None] - sizes[sizes <= capacities[-1]]
        gains = np.where(
            residual >= 0, value[residual] + prices[: residual.shape[1]], 0
        )
        value[capacities] = np.maximum(gains.max(axis=1), 0)
        choice[capacities] = np.where(value[capacities] > 0, gains.argmax(axis=1), -1)

    configurations = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(choice[free_space] >= 0)):
        added = choice[free_space[unfilled]]
        configurations[unfilled, added] += 1
        free_space[unfilled] -= sizes[added]
    return configurations


def _fill_slots(
    slots: list[list[int]], count: int, remaining: Counter, capacity: int
) -> list[Lot]:
    """Fill ``count`` sequences, giving each slot the longest ``remaining`` length in its group."""
    lots = []
    while count:
        chosen = Counter()
        for lengths in slots:
            chosen.update(
                [length for length in lengths if remaining[length] > chosen[length]][
                    -1:
                ]
            )
        if not chosen:
            break
        lot_size = min(
            count,
            *(remaining[length] // n_pieces for length, n_pieces in chosen.items()),
        )
        remaining.subtract(
            {length: lot_size * n_pieces for length, n_pieces in chosen.items()}
        )
        lots.append(
            Lot(capacity - sum(chosen.elements()), lot_size, tuple(chosen.items()))
        )
        count -= lot_size
    return lots


def pack_best_fit_decreasing(
    lots: list[Lot], remaining: Mapping[int, int], capacity: int
) -> list[Lot]:
    """Pack each remaining piece, longest first, into the fullest sequence that can hold it."""
    lots = sorted(lots)
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            best_fit_idx = bisect_left(lots, (length,))
            is_new = best_fit_idx == len(lots)
            lot = Lot(capacity, n_pieces) if is_new else lots.pop(best_fit_idx)
            # A sequence remains the best fit for this length until it runs out of space.
            per_sequence = min(lot.room // length, n_pieces)
            n_filled = min(lot.count, n_pieces // per_sequence)
            insort(lots, lot.extended(n_filled, length, per_sequence))
            if n_filled < lot.count and not is_new:
                insort(lots, lot._replace(count=lot.count - n_filled))
            n_pieces -= n_filled * per_sequence
    return lots
