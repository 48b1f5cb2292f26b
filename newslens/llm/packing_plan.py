"""Plan sequence layouts from a length histogram using non-negative least squares (Krell et al., 2021).

Time and memory depend only on the window size, not on the number of pieces in the histogram.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """The piece lengths in a sequence, and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_layouts(
    histogram: np.ndarray, depth: int = 3, num_bins: int = 256
) -> tuple[list[Layout], list[Layout]]:
    """Return the solved and residual layouts, which together use each piece in ``histogram[length]`` exactly once.

    The window size is the histogram's last index. Lengths are rounded into about ``num_bins`` evenly spaced bins, and
    every combination of up to ``depth`` bins that fills the window is a column of the least-squares problem.
    """
    available = histogram.astype(np.int64)
    window = len(histogram) - 1
    bin_width = math.ceil(window / num_bins)
    length_to_bin = (np.arange(window + 1) + bin_width // 2) // bin_width
    demand = np.bincount(length_to_bin, available)
    combinations = np.array(
        list(_combinations(length_to_bin[window], depth, length_to_bin[window]))
    )
    combinations = combinations[
        ((demand[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    repeats = np.rint(solve_repeats(combinations, demand)).astype(np.int64)
    solved = []
    for index in np.flatnonzero(repeats):
        bins = [
            np.flatnonzero(length_to_bin == bin_id)
            for bin_id in combinations[index]
            if bin_id
        ]
        solved += _assign_exact_lengths(bins, int(repeats[index]), available)
    return solved, list(_pack_greedily(available))


def drop_wasteful_layouts(
    layouts: list[Layout],
    window: int,
    max_padding: float,
    short_sequences: bool = False,
) -> tuple[list[Layout], Counter]:
    """Return the layouts to keep and, by length, the number of unpacked pieces that should be split to fit instead.

    Some length distributions pack poorly in any combination, e.g. when most pieces are just over half a window. The
    most padded layouts are dropped until the padding, allowing for one partly filled final sequence, is within
    ``max_padding``. With ``short_sequences``, power-of-two lengths are not padded, so that allowance is not needed.
    """

    def get_padding(layout: Layout) -> int:
        size = sum(layout.lengths)
        return 0 if short_sequences and size.bit_count() == 1 else window - size

    retained = sorted(layouts, key=get_padding)
    unpacked = Counter()
    total_tokens = sum(sum(lengths) * repeats for lengths, repeats in retained)
    padding = sum(get_padding(layout) * layout.repeats for layout in retained)
    while padding > (0 if short_sequences else window - 1) + max_padding * (
        total_tokens + padding
    ):
        layout = retained.pop()
        padding -= get_padding(layout) * layout.repeats
        unpacked.update(
            {
                length: count * layout.repeats
                for length, count in Counter(layout.lengths).items()
            }
        )
    return retained, unpacked


def powers_of_two(total: int) -> list[int]:
    """Return the distinct powers of two that sum to ``total``, in descending order."""
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


def _combinations(total: int, depth: int, max_value: int) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing ``depth``-tuples of values up to ``max_value`` summing to ``total``; 0 means no piece."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min(total, max_value), math.ceil(total / depth) - 1, -1):
        yield from (
            (first, *rest) for rest in _combinations(total - first, depth - 1, first)
        )


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best match each bin's ``demand``, using Lawson-Hanson NNLS.

    Squared errors are weighted by ``1 / (demand + 1)`` so that rare lengths are not over-allocated to fit common ones.
    The active-set method selects at most one combination per bin, which makes its counts robust to rounding.
    """
    weights = np.append(0, 1 / (demand[1:] + 1))
    slots = np.ascontiguousarray(combinations.T)
    norms = np.sqrt(weights[slots].sum(axis=0))
    tolerance = 1e-6 * math.sqrt(weights @ demand**2)
    selected = np.zeros(0, int)
    bin_usage = np.zeros((0, len(demand)))
    gram = np.zeros((0, 0))
    counts = np.zeros(0)
    for _ in range(10 * len(demand)):
        gains = (weights * (demand - counts @ bin_usage))[slots].sum(axis=0) / norms
        if gains.max(initial=0) <= tolerance:
            break
        selected = np.append(selected, gains.argmax())
        counts = np.append(counts, 0)
        bin_usage = np.vstack(
            [bin_usage, np.bincount(combinations[selected[-1]], minlength=len(demand))]
        )
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = bin_usage @ (weights * bin_usage[-1])
        while (
            (optimum := np.linalg.solve(gram, bin_usage @ (weights * demand))) < 0
        ).any():
            # Step towards the unconstrained optimum until a count reaches zero, then drop that combination.
            step_sizes = np.divide(
                counts,
                counts - optimum,
                out=np.full(len(optimum), np.inf),
                where=optimum < 0,
            )
            keep_mask = np.arange(len(optimum)) != step_sizes.argmin()
            counts = np.maximum(counts + step_sizes.min() * (optimum - counts), 0)[
                keep_mask
            ]
            selected = selected[keep_mask]
            bin_usage = bin_usage[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        counts = optimum
    return np.bincount(selected, counts, minlength=len(combinations))


def _allocate_layout(
    lengths: list[int], max_repeats: float, available: np.ndarray
) -> Layout:
    """Repeat a layout as often as possible, up to ``max_repeats``, deducting its pieces from ``available`` in place."""
    required = Counter(lengths)
    repeats = int(
        min(
            max_repeats,
            *(available[length] // count for length, count in required.items()),
        )
    )
    np.subtract.at(available, lengths, repeats)
    return Layout(tuple(sorted(lengths, reverse=True)), repeats)


def _assign_exact_lengths(
    bins: list[np.ndarray], repeats: int, available: np.ndarray
) -> Iterator[Layout]:
    """Yield layouts with an exact length from each bin, fullest first, until ``repeats`` is reached or none fit."""
    while repeats:
        grid = np.ix_(*[lengths[available[lengths] > 0] for lengths in bins])
        totals = sum(grid)
        feasible = totals < len(available)
        for axis in grid:
            feasible &= available[axis] >= sum(axis == other for other in grid)
        if not feasible.any():
            return
        best_index = np.unravel_index(np.argmax(totals * feasible), totals.shape)
        layout = _allocate_layout(
            [int(axis.flat[i]) for axis, i in zip(grid, best_index)], repeats, available
        )
        repeats -= layout.repeats
        yield layout


def _pack_greedily(available: np.ndarray) -> Iterator[Layout]:
    """Pack pieces longest first, but complete a sequence as soon as one or two pieces can fill it exactly."""
    while available.any():
        remaining = available.copy()
        lengths = []
        capacity = len(available) - 1
        while len(candidates := np.flatnonzero(remaining[: capacity + 1])):
            complements = capacity - candidates
            exact_fits = candidates[
                (complements == 0)
                | (remaining[complements] > (complements == candidates))
            ]
            length = int(
                exact_fits[-1] if lengths and len(exact_fits) else candidates[-1]
            )
            lengths.append(length)
            remaining[length] -= 1
            capacity -= length
        yield _allocate_layout(lengths, math.inf, available)
