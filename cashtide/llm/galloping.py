"""Sorted array intersection using galloping (exponential) search (Bentley and Yao, 1976)."""

import numpy as np

_LANE_LENGTH = 4


def intersect_sorted(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices, in each array, of the values common to two strictly increasing arrays.

    The search for each value of the shorter array resumes from the previous result, so the cost is linear in that
    array's length and logarithmic in the gaps. The array is split into short lanes, and each step is vectorized across them.
    """
    if len(left) > len(right):
        return intersect_sorted(right, left)[::-1]
    positions = np.empty(len(left), np.int64)
    positions[::_LANE_LENGTH] = np.searchsorted(right, left[::_LANE_LENGTH])
    for offset in range(1, _LANE_LENGTH):
        targets = left[offset::_LANE_LENGTH]
        positions[offset::_LANE_LENGTH] = galloping_search(
            right, targets, positions[offset - 1 :: _LANE_LENGTH][: len(targets)]
        )
    left_indices = np.flatnonzero(right.take(positions, mode="clip") == left)
    return left_indices, positions[left_indices]


def galloping_search(
    sorted_values: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each target's lower bound: the first index at or after its start whose value is not less than the target.

    The step size doubles while the probed value is below the target. Each search then retries its successful step
    sizes in decreasing order.
    """

    def advance(searches: np.ndarray, step: int) -> np.ndarray:
        probes = positions[searches] + (step - 1)
        advanced = searches[
            (probes < len(sorted_values))
            & (sorted_values.take(probes, mode="clip") < targets[searches])
        ]
        positions[advanced] += step
        return advanced

    positions = starts.copy()
    active_by_level = []
    active = np.arange(len(targets))
    while len(active := advance(active, 1 << len(active_by_level))):
        active_by_level.append(active)
    for level in reversed(range(len(active_by_level))):
        advance(active_by_level[level], 1 << level)
    return positions
