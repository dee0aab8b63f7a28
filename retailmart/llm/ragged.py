"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of segment sizes."""

from collections.abc import Iterator

import numpy as np

# 2**64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_MAX_PAIR_BATCH_COST = 100_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` of all segments."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment as a signed 64-bit integer, wrapping on overflow."""
    totals = np.zeros(len(sizes), np.int64)
    totals[sizes > 0] = np.add.reduceat(
        values.astype(np.int64), offsets(sizes)[:-1][sizes > 0]
    )
    return totals


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def segment_argsort(values: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return indices that sort uint64 values within each segment. Segment ids must be ascending."""
    # Sorting one packed key is several times faster than sorting two, and is almost always correct.
    segment_bits = int(segment_ids.max(initial=1)).bit_length()
    order = np.argsort(
        segment_ids.astype(np.uint64) << (64 - segment_bits) | values >> segment_bits
    )
    sorted_values = values[order]
    if np.any(
        (sorted_values[1:] < sorted_values[:-1]) & (segment_ids[1:] == segment_ids[:-1])
    ):
        return np.lexsort((values, segment_ids))
    return order


def segment_unique(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, and the new segment sizes."""
    segment_ids = owners(sizes)
    values = values[segment_argsort(values, segment_ids)]
    is_first = run_start_mask(values, segment_ids)
    return values[is_first], segment_sums(is_first, sizes)


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``. An oversized item gets its own."""
    bounds = offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_forward_pairs(
    pair_counts: np.ndarray, cost: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index ``i`` with the next ``pair_counts[i]`` indices, in cost-bounded batches."""
    indices = np.flatnonzero(pair_counts)
    for batch in iter_weighted_slices(
        pair_counts[indices] * cost[indices], _MAX_PAIR_BATCH_COST
    ):
        left = indices[batch]
        yield np.repeat(left, pair_counts[left]), concat_ranges(
            left + 1, pair_counts[left]
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. ``roots`` maps elements to their set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
