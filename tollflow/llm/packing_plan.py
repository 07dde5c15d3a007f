"""Plan which sizes to pack into a sequence, and how often, using only a size histogram.

The histogram has one entry per size up to the sequence capacity, so the cost is independent of
corpus size. The method follows Krell et al., "Efficient sequence packing without
cross-contamination" (2021).
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# The solver needs a few steps per size. If it stops early, the remaining items are packed greedily.
_STEPS_PER_SIZE = 10


class Pack(NamedTuple):
    """A packing pattern (item count per size) shared by ``repeats`` sequences."""

    sizes: Counter[int]
    repeats: int


def plan_packs(histogram: np.ndarray, depth: int) -> list[Pack]:
    """Return packs with exactly ``histogram[size]`` slots for each size from 1 to the last index.

    The last index is the sequence capacity. Combinations of up to ``depth`` sizes that fill it are
    weighted to match the histogram as closely as possible; remaining items are packed by best fit.
    """
    remaining = histogram.tolist()
    packs = []
    combinations = np.array(
        list(
            _iter_size_combinations(
                len(remaining) - 1, depth, len(remaining) - 1, remaining
            )
        ),
        int,
    )
    if len(combinations):
        scale = histogram.max()
        repeats = scale * non_negative_least_squares(combinations, histogram / scale)
        for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            sizes = Counter(size for size in combinations[index].tolist() if size)
            available = (remaining[size] // copies for size, copies in sizes.items())
            if count := min(round(repeats[index]), *available):
                packs.append(Pack(sizes, count))
                for size, copies in sizes.items():
                    remaining[size] -= count * copies
    return packs + _pack_best_fit_decreasing(remaining)


def _iter_size_combinations(
    space: int, depth: int, max_size: int, counts: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield descending combinations of observed sizes that sum to ``space``, padded with 0."""
    if space == 0:
        yield (0,) * depth
    elif depth:
        for size in range(min(space, max_size), (space - 1) // depth, -1):
            if counts[size]:
                for rest in _iter_size_combinations(
                    space - size, depth - 1, size, counts
                ):
                    yield (size, *rest)


def non_negative_least_squares(
    combinations: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the non-negative combination weights that best fit the ``target`` histogram.

    Uses the Lawson-Hanson active-set method. The inverse of the normal equations is updated
    incrementally as combinations enter and leave the active set, rather than recomputed.
    """
    active, weights = np.empty(0, int), np.empty(0)
    inverse = np.empty((0, 0))

    def build_histogram(indices: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        item_weights = np.repeat(coefficients, combinations.shape[1])
        counts = np.bincount(combinations[indices].ravel(), item_weights, len(target))
        return np.append(0.0, counts[1:])

    def compute_dot_products(
        indices: np.ndarray | slice, histogram: np.ndarray
    ) -> np.ndarray:
        return np.append(0.0, histogram[1:])[combinations[indices].T].sum(axis=0)

    for _ in range(_STEPS_PER_SIZE * len(target)):
        gradient = compute_dot_products(
            slice(None), target - build_histogram(active, weights)
        )
        entering = int(gradient.argmax())
        column = build_histogram(np.array([entering]), np.ones(1))
        gram_column = compute_dot_products(active, column)
        direction = np.append(inverse @ gram_column, -1.0)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if gradient[entering] <= _TOLERANCE or schur_complement <= _TOLERANCE:
            break
        inverse = np.pad(inverse, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        weights = np.append(weights, 0.0)
        while (solution := inverse @ compute_dot_products(active, target)).min() < 0:
            infeasible = np.flatnonzero(solution < 0)
            step_limits = weights[infeasible] / (
                weights[infeasible] - solution[infeasible]
            )
            leaving = infeasible[step_limits.argmin()]
            keep_mask = np.arange(len(active)) != leaving
            inverse -= np.outer(
                inverse[leaving], inverse[leaving] / inverse[leaving, leaving]
            )
            weights = weights + step_limits.min() * (solution - weights)
            active = active[keep_mask]
            weights = weights[keep_mask]
            inverse = inverse[keep_mask][:, keep_mask]
        weights = solution
    return np.bincount(active, weights, len(combinations))


def _pack_best_fit_decreasing(counts: list[int]) -> list[Pack]:
    """Pack items in bulk, largest first, into the fullest sequences that have enough space."""
    capacity = len(counts) - 1
    packs_by_space: dict[int, list[Pack]] = defaultdict(list)
    packs_by_space[capacity].append(Pack(Counter(), sum(counts)))
    for size in range(capacity, 0, -1):
        remaining = counts[size]
        while remaining:
            space = next(
                space for space in range(size, capacity + 1) if packs_by_space[space]
            )
            sizes, repeats = packs_by_space[space].pop()
            copies = min(space // size, remaining)
            used = min(repeats, remaining // copies)
            packs_by_space[space - copies * size].append(
                Pack(sizes + Counter({size: copies}), used)
            )
            if used < repeats:
                packs_by_space[space].append(Pack(sizes, repeats - used))
            remaining -= used * copies
    return [pack for space in range(capacity) for pack in packs_by_space[space]]
